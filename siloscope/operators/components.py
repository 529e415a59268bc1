"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import sys
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, pmod, xxhash64

from siloscope.operators.skew import salted_join
from siloscope.sources.scratch import materialize

EDGES_PER_TASK_SETTING = "spark.siloscope.taskLinks"
_DEFAULT_EDGES_PER_TASK = 1_000_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with two long columns. Root nodes get no output row. Each iteration hash-partitions the
    edges into groups of bounded size, replaces each group with star graphs centred on its local roots, and then applies
    pointer jumping. The edge count never grows and long chains halve, so few iterations are needed. The edges of a
    high-degree node are partitioned by their other endpoint to avoid skew.
    """
    edges_per_task = int(
        links.sparkSession.conf.get(
            EDGES_PER_TASK_SETTING, str(_DEFAULT_EDGES_PER_TASK)
        )
    )
    links = materialize(
        links.select(
            greatest(*links.columns).alias("node"), least(*links.columns).alias("root")
        )
    )
    for iteration in count():
        num_groups = max(1, -(-links.count() // edges_per_task))
        # Initially a node may have any number of smaller neighbours; after that, at most one per group.
        partition_keys = (
            ("node", "root") if iteration == 0 else ("node", lit(iteration))
        )
        partitioned = links.withColumn(
            "group", pmod(xxhash64(*partition_keys), num_groups)
        )
        stars = materialize(
            partitioned.groupBy("group").applyInArrow(
                _find_local_components, "node long, root long"
            )
        )
        if num_groups == 1:
            return stars
        parents = (
            stars.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .withColumnRenamed("node", "root")
        )
        with_parents = materialize(salted_join(stars, parents, "root", "node", "left"))
        links = with_parents.select("node", coalesce("parent", "root").alias("root"))
        convergence = with_parents.groupBy("node").agg(
            (F.count("*") + F.count("parent") > 1).alias("unsettled")
        )
        if convergence.filter("unsettled").isEmpty():
            return links


def _find_local_components(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots_differ := roots[endpoints[0]] != roots[endpoints[1]]).any():
        endpoints = roots[endpoints[:, roots_differ]]
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes[non_root_indices], "root": nodes[roots[non_root_indices]]}
    )
