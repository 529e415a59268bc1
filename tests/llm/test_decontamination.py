"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict

import pytest

from siloscope.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    lower_ascii,
    generate_text,
    uses_python_udf,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_contamination(rows, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(tokens) - window + 1, min(len(tokens), 1))):
            item_ids_by_ngram[tokens[start : start + window]].add(item_id)
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text, _ in rows):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[tokens[start : start + length]]
        yield doc_id, len(tokens), len(matched_positions), tuple(
            sorted(matched_positions)
        ), tuple(sorted(matched_ids - {None}))


def collect_contamination(contamination_df):
    return to_multiset(
        (
            *row[:3],
            tuple(position for span in row.spans for position in range(*span)),
            tuple(row.item_ids),
        )
        for row in contamination_df.collect()
    )


@pytest.fixture(scope="module")
def items(rows):
    rng = random.Random(3)
    tokenized_docs = [
        tokens for _, text, _ in rows if len(tokens := tokenize(text)) > 30
    ]
    excerpts = [
        ", ".join(tokens[rng.randrange(20) :][: rng.randrange(3, 25)])
        for tokens in tokenized_docs[::4]
    ]
    padded_excerpts = [
        f"{generate_text(rng, 6)} {excerpt} {generate_text(rng, 6)}"
        for excerpt in excerpts[::2]
    ]
    texts = [
        *excerpts[1::2],
        *padded_excerpts,
        None,
        "",
        "?!",
        "one",
        "LA " * 12,
        " ".join(tokenized_docs[-7][-10:]),
    ]
    return [*enumerate(texts), (0, texts[0]), (None, " ".join(tokenized_docs[2][:11]))]


@pytest.mark.parametrize("session", ["spark", "large"])
def test_contamination_matches_reference_on_edge_cases(request, rows, items, session):
    spark = request.getfixturevalue(session)
    actual_df = find_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )
    assert collect_contamination(actual_df) == to_multiset(
        reference_contamination(rows, items, 10)
    )
    assert not uses_python_udf(actual_df)


@pytest.mark.parametrize(("window", "gram"), [(10, 2), (7, 7)])
def test_hash_ties_do_not_drop_matches(spark, window, gram):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(40))), None) for n in range(150)
    ]
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(6, 16)))) for n in range(12)
    ]
    actual_df = find_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), window, gram
    )
    assert collect_contamination(actual_df) == to_multiset(
        reference_contamination(rows, items, window)
    )


def test_drop_contaminated_preserves_clean_rows(large, docs, rows, items):
    clean_rows = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row, result in zip(rows, reference_contamination(rows, items, 10))
        if not result[2]
    ]
    assert 0 < len(clean_rows) < len(rows)
    assert to_multiset(
        drop_contaminated(docs, table(large, items, ITEMS_SCHEMA)).collect()
    ) == to_multiset(clean_rows)


def test_handles_empty_documents_or_benchmark(large, docs, no_docs, rows, items):
    assert (
        find_contamination(no_docs, table(large, items, ITEMS_SCHEMA)).collect() == []
    )
    assert collect_contamination(
        find_contamination(docs, table(large, [], ITEMS_SCHEMA))
    ) == to_multiset(reference_contamination(rows, [], 10))
