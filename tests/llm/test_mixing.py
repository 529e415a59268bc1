"""Test that source mixing meets its targets, respects the repeat limit and matches its usage report."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from siloscope.llm.kernels.permutation import permute
from siloscope.llm.mixing import SourceMix, MixSettings, allocate_capped_targets
from siloscope.llm.queries import source_weights
from siloscope.llm.steps import stored
from tests.llm.corpora import to_multiset, generate_text, table, split_words
from tests.support import get_executed_plan, sum_shuffle_metric

SETTINGS = MixSettings(budget=1.5, max_repeats=2, block_words=32, shard_blocks=50)


def test_allocation_redistributes_excess_from_capped_sources():
    assert allocate_capped_targets([10, 50, 100, 0], [5, 2, 1, 5], 1.5, 2) == [
        20,
        100,
        120,
        0,
    ]
    assert allocate_capped_targets([100, 100, 7], [2, 1, 0], 0.5, 1) == [
        69,
        Fraction(69, 2),
        0,
    ]
    assert allocate_capped_targets([3, 4], [1, 1], 9, 2) == [6, 8]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000])
def test_permutation_is_bijective(size):
    indexes = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    first, second = (
        permute(indexes, sizes, np.full(size + 1, key, np.uint64)).tolist()
        for key in (1, 99)
    )
    assert sorted(first) == indexes.tolist() and first[-1] == size
    assert size < 16 or first != second != indexes.tolist()


def test_each_source_meets_its_target_on_edge_cases(docs, rows):
    usage = SourceMix(docs, source_weights, SETTINGS).usage().collect()
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in usage
    ) == to_multiset((n, len(split_words(t)), s) for n, t, s in rows)
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    sources = ["", "Books", "web", "é", None]
    sizes = [
        sum(row.size for row in usage if row.source == source) for source in sources
    ]
    for source, size, target in zip(
        sources, sizes, allocate_capped_targets(sizes, [5, 2, 1, 5, 2], 1.5, 2)
    ):
        source_rows = [row for row in usage if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, float(target))
        }
        assert sum(row.taken for row in source_rows) == round(target)


def test_blocks_match_usage_report_regardless_of_partitioning(spark, large):
    rows = [
        (n, " \n".join(f"{n}:{position}" for position in range(n % 90)), "ab"[n % 2])
        for n in range(300)
    ]
    usage = (
        SourceMix(table(spark, rows[::-1]).coalesce(1), {"a": 3, "b": 2}, SETTINGS)
        .usage()
        .collect()
    )
    blocks = (
        SourceMix(table(large, rows), {"a": 3, "b": 2}, SETTINGS).blocks().collect()
    )

    word_counts = Counter(word for block in blocks for word in split_words(block.text))
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == +Counter({r.doc_id: r.taken for r in usage})
    assert set(word_counts.values()) == {1, 2}
    assert all(block.n_words == len(split_words(block.text)) for block in blocks)
    assert all(
        {int(word.split(":")[0]) for word in split_words(block.text)}
        == set(block.doc_ids)
        for block in blocks
    )
    assert sum(block.n_words != 32 for block in blocks) <= 4
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    source_a_counts = Counter(
        block.shard for block in blocks if block.source == "a" and block.shard < 10
    )
    assert len(set(source_a_counts.values())) > 1 and all(
        15 < count < 45 for count in source_a_counts.values()
    )


def test_input_and_mixed_text_are_each_shuffled_once(large):
    rng = random.Random(5)
    rows = [(n, generate_text(rng, 3_000), "ab"[n % 2]) for n in range(20)]
    blocks = SourceMix(
        stored(table(large, rows)),
        {"a": 1, "b": 1},
        MixSettings(budget=1.5, max_repeats=2),
    ).blocks()
    assert (
        2.4
        < sum_shuffle_metric(blocks, "dataSize")
        / sum(len(text.encode()) for _, text, _ in rows)
        < 2.8
    )


def test_mix_includes_all_rows_with_null_or_duplicate_ids(large):
    rows = [
        (1, "a b c", "x"),
        (1, "a b c", "x"),
        (1, "a b c", None),
        (1, "d e", "x"),
        (None, "f", "x"),
    ]
    rows += [(None, "f", "x"), (None, "g h i j k", None), (2, None, "x")]
    settings = MixSettings(budget=2, max_repeats=2, block_words=2, shard_blocks=3)
    blocks = (
        SourceMix(table(large, rows), {"x": 1, None: 1}, settings).blocks().collect()
    )
    expected = [
        (source, word) for _, text, source in rows for word in split_words(text)
    ]
    assert to_multiset(
        (block.source, word) for block in blocks for word in split_words(block.text)
    ) == to_multiset(2 * expected)


def test_only_sources_table_is_broadcast(spark, rows):
    plan = get_executed_plan(
        SourceMix(table(spark, rows), source_weights, SETTINGS).usage()
    )
    assert (
        plan.count("BroadcastExchange") == 1 and "BroadcastHashJoin [source_key" in plan
    )


def test_empty_input_returns_empty_mix(no_docs):
    mix = SourceMix(no_docs, source_weights, SETTINGS)
    assert mix.usage().collect() == mix.blocks().collect() == []
