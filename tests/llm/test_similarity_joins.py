"""Test the line and document similarity joins against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from siloscope.llm.jaccard_join import (
    cheapest_matches,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from siloscope.llm.kernels.overlap import TokenSets
from siloscope.llm.line_dedup import remove_similar_lines
from siloscope.llm.set_join import TILE_POSTINGS_SETTING, verified
from siloscope.llm.steps import stored
from siloscope.session import overriding
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    make_near_duplicate,
    meets_jaccard_threshold,
    lower_ascii,
    generate_text,
    table,
    split_words,
)
from tests.support import sum_shuffle_metric
from tests.test_components import reference_connected_components


def by_id(row):
    return row[0] is None, row[0]


def reference_line_dedup(rows, threshold_percent):
    seen_token_sets = []
    for doc_id, text, source in sorted(rows, key=by_id):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            tokens = set(split_words(lower_ascii(line)))
            candidates = (
                other
                for other in seen_token_sets
                if len(other) < 3 * len(tokens) < 9 * len(other)
            )
            if not any(
                meets_jaccard_threshold(tokens, other, threshold_percent)
                for other in candidates
            ):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        yield doc_id, None if text is None else "\n".join(retained_lines), source, len(
            lines
        ), len(lines) - len(retained_lines)


@pytest.mark.parametrize(
    ("session", "percent"), [("large", 80), ("spark", 80), ("spark", 50)]
)
def test_line_dedup_matches_reference_on_edge_cases(request, rows, session, percent):
    actual = remove_similar_lines(
        table(request.getfixturevalue(session), rows), percent / 100
    ).collect()
    assert to_multiset((*row[:3], *row[-2:]) for row in actual) == to_multiset(
        reference_line_dedup(rows, percent)
    )
    assert {row[3:-2] for row in actual} == {
        tuple(name for name in CONFLICTING_COLUMN_NAMES if name != "n_removed")
    }


def test_line_dedup_compares_against_removed_lines_with_inclusive_threshold(spark):
    lines = ["a b c d", "A b c d e", "a b c d e f", "a b c x", "", "d c b a"]
    (row,) = remove_similar_lines(table(spark, [(1, "\n".join(lines), None)])).collect()
    assert (row.text, row.n_lines, row.n_removed) == ("a b c d\na b c x\n", 6, 3)


def test_rare_token_postings_are_batched_for_shuffle(spark, monkeypatch):
    rng, shuffle_record_counts = random.Random(6), []

    def stored_spy(df):
        if "unfinished" in df.columns:
            shuffle_record_counts.append(
                sum_shuffle_metric(df, "shuffleRecordsWritten")
            )
        return stored(df)

    monkeypatch.setattr("siloscope.llm.line_dedup.stored", stored_spy)
    remove_similar_lines(
        table(spark, [(n, generate_text(rng, 100), None) for n in range(1_000)])
    )
    assert 0 < sum(shuffle_record_counts) < 1_000


def test_hashes_differing_only_in_low_bits_remain_distinct():
    hashes = np.array([3, 1, 3, 2, 1 << 63, 1, 2, 1], np.uint64)
    lengths = np.array([4, 0, 4])
    token_sets = TokenSets.of(hashes, lengths, counts=np.array([9, 2, 2, 1]))
    assert (token_sets.vocabulary.tolist(), token_sets.sizes.tolist()) == (
        [1, 2, 3, 1 << 63],
        [3, 0, 3],
    )
    assert token_sets.vocabulary[token_sets.tokens].tolist() == [2, 3, 1, 1 << 63, 2, 1]


def shingles(text, width):
    tokens = split_words(lower_ascii(text))
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    )


def reference_near_duplicate_groups(rows, width, threshold_percent):
    """Return each row's shingle set and the index of its group's canonical (lowest-ID) row."""
    shingle_sets = [shingles(text, width) for _, text, _ in rows]
    candidate_pairs = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if len(shingle_sets[a]) < 3 * len(shingle_sets[b]) < 9 * len(shingle_sets[a])
    )
    groups = reference_connected_components(
        len(rows),
        (
            (a, b)
            for a, b in candidate_pairs
            if meets_jaccard_threshold(
                shingle_sets[a], shingle_sets[b], threshold_percent
            )
        ),
    )
    return shingle_sets, [
        min(group, key=lambda n: (by_id(rows[n]), n)) for group in groups
    ]


@pytest.mark.parametrize(
    ("session", "width", "percent"),
    [("large", 3, 90), ("spark", 3, 90), ("spark", 1, 75)],
)
def test_near_duplicate_groups_match_connected_components_on_edge_cases(
    request, rows, session, width, percent
):
    actual = near_duplicate_groups(
        table(request.getfixturevalue(session), rows), width, percent / 100
    ).collect()
    expected = (
        (row[0], len(shingle_set), rows[canonical_index][0])
        for row, shingle_set, canonical_index in zip(
            rows, *reference_near_duplicate_groups(rows, width, percent)
        )
    )
    assert to_multiset(row[:3] for row in actual) == to_multiset(expected)


def test_drop_near_duplicates_preserves_one_row_per_group(docs, rows):
    _, canonical_indexes = reference_near_duplicate_groups(rows, 5, 80)
    assert to_multiset(drop_near_duplicates(docs).collect()) == to_multiset(
        (*rows[n], *CONFLICTING_COLUMN_NAMES) for n in set(canonical_indexes)
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(large, rows):
    rows = [(n, text, source) for n, (_, text, source) in enumerate(rows)]
    class_by_shingles = {shingles(text, 2): n for n, text, _ in reversed(rows)}
    pairs_df, members_df = find_similar_pairs(table(large, rows), 2, 0.8)
    expected = (
        sorted((class_by_shingles[a], class_by_shingles[b]))
        for a, b in combinations(class_by_shingles, 2)
        if meets_jaccard_threshold(a, b, 80)
    )
    assert to_multiset(pairs_df.collect()) == to_multiset(expected)
    class_ids = {
        n: class_by_shingles[shingles(text, 2)] if split_words(text) else n
        for n, text, _ in rows
    }
    assert {row.doc_id: row.class_id for row in members_df.collect()} == class_ids


@pytest.mark.parametrize("operator", [remove_similar_lines, near_duplicate_groups])
def test_large_near_duplicate_group_verifies_few_pairs_per_document(
    spark, monkeypatch, operator
):
    rng, pair_counts = random.Random(4), []
    original = generate_text(rng, 150, 500)

    def verify_pairs_spy(join, blocks, pairs):
        pair_counts.append(pairs.count())
        return verified(join, blocks, pairs)

    monkeypatch.setattr(f"{operator.__module__}.verified", verify_pairs_spy)
    with overriding(spark, {TILE_POSTINGS_SETTING: "200"}):
        operator(
            table(
                spark,
                [
                    (n, make_near_duplicate(rng, original, 1), None)
                    for n in range(2_000)
                ],
            )
        )
    assert 1_000 < sum(pair_counts) < 10 * 2_000


def test_prefix_is_extended_only_when_it_reduces_verifications():
    token_sets = TokenSets(
        np.arange(200, dtype=np.uint64), np.arange(200), np.array([100, 100])
    )
    skewed_frequencies = [2] * 11 + [10_000] * 89
    uniform_frequencies = [500] * 100
    skewed_matches, uniform_matches = cheapest_matches(
        token_sets, np.array(skewed_frequencies + uniform_frequencies), Fraction(9, 10)
    )
    assert skewed_matches == 1 < uniform_matches


@pytest.mark.parametrize("operator", [remove_similar_lines, near_duplicate_groups])
def test_empty_input_returns_no_rows(no_docs, operator):
    assert operator(no_docs).collect() == []
