"""Tests for connected components against a set-merging reference implementation."""

import random

from siloscope.operators.components import EDGES_PER_TASK_SETTING, connected_components
from siloscope.session import overriding, create_small_dataframe
from tests.support import values


def reference_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components


def test_finds_chain_and_star_components_spanning_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[-1], leaf) for leaf in nodes[160:280]),
    ]
    with overriding(spark, {EDGES_PER_TASK_SETTING: "60"}):
        components_df = connected_components(
            create_small_dataframe(spark, edges, "a BIGINT, b BIGINT")
        )
    expected_roots = enumerate(map(min, reference_connected_components(300, edges)))
    assert values(components_df, "node", "root") == [
        (node, root) for node, root in expected_roots if node != root
    ]
