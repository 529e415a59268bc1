"""Test the built-in queries against pure Python reference implementations on the sample tables."""

import base64
import hashlib
import zlib
from collections import Counter

import pyarrow.parquet
import pytest

from siloscope.llm import queries
from tests.llm.corpora import to_multiset
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_language_model import reference_ngram_scores
from tests.llm.test_quality import reference_quality_metrics
from tests.llm.test_similarity_joins import reference_near_duplicate_groups
from tests.llm.test_suffix_dedup import reference_substring_dedup
from tests.llm.test_url_filter import reference_url_verdict


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir.replace("sf0.01", "sf0.001")


def read(folder, table_name, *columns):
    table = pyarrow.parquet.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def sample(folder):
    return read(folder, "documents", "doc_id", "text", "source")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_language_model_scores(spark, folder, sample):
    expected = sorted(
        reference_ngram_scores(sample, lambda doc_id: fold(doc_id, 7) != 2, 3)
    )
    actual = sorted(queries.language_model_scores(spark, folder).collect())
    assert [row[:7] for row in actual] == [pytest.approx(row) for row in expected]


def test_repeated_passages(spark, folder, sample):
    expected = (
        (doc_id, n_bytes, n_bytes - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, n_bytes, spans, deduplicated in reference_substring_dedup(
            sample, 400
        )
    )
    assert to_multiset(
        queries.repeated_passages(spark, folder).collect()
    ) == to_multiset(expected)


def test_source_mix_usage(spark, folder):
    usage = queries.source_mix_usage(spark, folder).collect()
    word_counts = Counter()
    for row in usage:
        word_counts[row.source, row.target] += row.taken
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in word_counts.items()
    )
    assert sum(target for _, target in word_counts) == pytest.approx(
        1.5 * sum(row.size for row in usage)
    )


def test_archived_pages(spark, folder, tmp_path):
    pages = read(folder, "pages", "page_id", "url", "html")
    pages += [
        (-1, None, pages[0][2]),
        (9001, "u", None),
        (9002, "u", ""),
        (9003, "u", pages[0][2]),
    ]
    columns = dict(zip(("page_id", "url", "html"), map(list, zip(*pages))))
    pyarrow.parquet.write_table(pyarrow.table(columns), tmp_path / "pages.parquet")

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        original_id = min(
            n for n, _, other_html in pages if (other_html or "") == (html or "")
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *record_fields,
        )

    assert to_multiset(
        row[:5] for row in queries.archived_pages(spark, tmp_path).collect()
    ) == to_multiset(build_expected_row(*p) for p in pages)


def test_benchmark_contamination(spark, folder, sample):
    expected = (
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, _, item_ids in reference_contamination(
            sample, read(folder, "benchmark", "item_id", "text"), 10
        )
    )
    assert to_multiset(
        queries.benchmark_contamination(spark, folder).collect()
    ) == to_multiset(expected)


def test_url_verdicts(spark, folder):
    actual = sorted(queries.url_verdicts(spark, folder).collect())
    for row, page in zip(
        actual, sorted(read(folder, "pages", "page_id", "url")), strict=True
    ):
        *fields, verdict = reference_url_verdict(*page, queries.SITE_RULES)
        assert row[:5] == (*fields, "block" if row.pattern else verdict) and not (
            row.rule and row.pattern
        )


def test_near_duplicate_components(spark, folder, sample):
    expected = (
        (row[0], len(shingle_set), sample[canonical_index][0])
        for row, shingle_set, canonical_index in zip(
            sample, *reference_near_duplicate_groups(sample, 3, 90)
        )
    )
    assert to_multiset(
        row[:3] for row in queries.near_duplicate_components(spark, folder).collect()
    ) == to_multiset(expected)


def test_quality_scores(spark, data_dir):
    labels = dict(read(data_dir, "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (fold(row.doc_id, 4) == 2)
        and row.predicted == (row.score >= 0.7)
        for row in scores
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_quality_verdicts(spark, data_dir):
    labels = dict(read(data_dir, "labels", "doc_id", "quality"))
    verdicts = queries.quality_verdicts(spark, data_dir).collect()
    expected = (
        reference_quality_metrics(*row)
        for row in read(data_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(row[:7] for row in verdicts) == to_multiset(expected)
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in verdicts
        if not row.base_failed and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) and not any(
        row.kept and row.base_failed for row in verdicts
    )
