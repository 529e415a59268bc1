"""Test suffix-array substring deduplication against brute-force sliding-window counts."""

from collections import Counter
from itertools import chain, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siloscope.llm.kernels.suffix_sort import random_hash_functions, sort_suffixes
from siloscope.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import to_multiset, table


def reference_substring_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text, _ in rows]
    window_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), deduplicated


def collect_dedup_results(docs, *args):
    results = remove_repeated_passages(docs, *args).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


@pytest.mark.parametrize(
    ("length", "excerpts_per_sort"), [(400, 4096), (400, 6), (12, 300)]
)
def test_substring_dedup_matches_reference_on_edge_cases(
    docs, rows, length, excerpts_per_sort
):
    assert collect_dedup_results(docs, length, excerpts_per_sort) == to_multiset(
        reference_substring_dedup(rows, length)
    )


def test_match_requires_min_length_within_one_document(large):
    texts = ["abcd", "efgh", "cdefg", "1abcde2", "3abcde4", "zzzzzz", "yyyyy"]
    deduplicated = {
        row[0]: row[3]
        for row in collect_dedup_results(
            table(large, [(n, text, None) for n, text in enumerate(texts)]), 5
        )
    }
    assert [deduplicated[n] for n in range(len(texts))] == [
        b"abcd",
        b"efgh",
        b"cdefg",
        b"12",
        b"34",
        b"",
        b"yyyyy",
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert not collect_dedup_results(no_docs)


def build_suffix_array(text, hash_functions):
    starts = np.arange(len(text))
    return sort_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        starts * 0 + len(text),
        starts * 0,
        hash_functions,
    )


@settings(deadline=None, max_examples=60)
@given(st.text("ab\0", min_size=1, max_size=60).map(str.encode))
def test_suffix_sort_is_exact_despite_initial_hash_collisions(text):
    suffix_array, lcp_array = build_suffix_array(
        text, chain([(1, 2), (2, 3), (3, 7)], random_hash_functions())
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    for previous, current, lcp in zip(suffix_array, suffix_array[1:], lcp_array[1:]):
        assert text[previous : previous + lcp] == text[current : current + lcp]
        assert text[previous : previous + lcp + 1] != text[current : current + lcp + 1]


def test_suffix_sort_raises_when_all_hash_functions_collide():
    with pytest.raises(ValueError, match="collided"):
        build_suffix_array(b"acegacegca", [(1, 2)])
