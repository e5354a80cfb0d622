"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit, min_by, xxhash64

from orrery.operators.groups import transform_by_group_size
from orrery.operators.kernels import (
    find_component_roots,
    find_forest_roots,
    rebatch_by_group,
)
from orrery.sources.folders import written

EDGES_FOR_ONE_TASK = 200_000


def connected_components(edges_df: DataFrame, seed: int = 0) -> DataFrame:
    """Label each ``node`` of the ``a``-``b`` edges with a representative node as its ``component``.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours,
    contracting even a path graph by a constant factor (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Labels are composed as the recursion unwinds,
    so a giant component never becomes a hot key. Once at most ``EDGES_FOR_ONE_TASK`` edges remain,
    they are processed in a single task.
    """
    undirected_df = edges_df.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges_df = written(undirected_df.distinct())
    if edges_df.count() <= EDGES_FOR_ONE_TASK:
        return _find_components_in_one_task(edges_df)
    endpoint = explode(array("a", "b"))
    neighbours_df = edges_df.withColumn("node", endpoint).withColumn(
        "neighbour", endpoint
    )
    leaders_df = written(
        neighbours_df.groupBy("node").agg(
            min_by("neighbour", xxhash64(lit(seed), "neighbour")).alias("leader")
        )
    )
    contracted_df = (
        edges_df.join(leaders_df.toDF("a", "leader_a"), "a")
        .join(leaders_df.toDF("b", "leader_b"), "b")
        .selectExpr("leader_a AS a", "leader_b AS b")
    )
    components_df = connected_components(contracted_df, seed + 1).withColumnRenamed(
        "node", "leader"
    )
    labelled_df = leaders_df.join(components_df, "leader", "left")
    return written(
        labelled_df.select("node", coalesce("component", "leader").alias("component"))
    )


def _find_components_in_one_task(edges_df: DataFrame) -> DataFrame:
    def label_components(batches):
        endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
        if endpoints:
            nodes, indexes = np.unique(
                np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
            )
            roots = find_component_roots(len(nodes), [tuple(indexes.reshape(2, -1))])
            yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    return edges_df.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )


def follow_to_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` and depth (``steps``) of each ``node`` with a ``parent`` in a forest.

    Uses pointer jumping: each iteration extends every unresolved path with the path that starts at
    its endpoint.
    """
    paths_df = written(
        links.selectExpr("node", "parent AS root", "1 AS steps", "true AS open")
    )
    while not paths_df.filter("open").isEmpty():
        next_paths_df = paths_df.toDF("root", "next_root", "next_steps", "next_open")
        extended_df = (
            paths_df.filter("open")
            .join(next_paths_df, "root", "left")
            .selectExpr(
                "node",
                "nvl(next_root, root) AS root",
                "steps + nvl(next_steps, 0) AS steps",
                "nvl(next_open, false) AS open",
            )
        )
        paths_df = written(paths_df.filter("NOT open").unionByName(extended_df))
    return paths_df.drop("open")


def find_roots_by_group(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`follow_to_roots`, for forests where no edge crosses groups defined by ``keys``.

    Small groups are resolved within tasks after a single shuffle, regardless of tree depth. Only
    oversized groups require iterative joins.
    """

    def resolve_batches(batches):
        for batch, _ in rebatch_by_group(batches, keys):
            roots, steps = find_forest_roots(
                batch["node"].to_numpy(), batch["parent"].to_numpy()
            )
            yield pa.record_batch(
                {"node": batch["node"], "root": roots, "steps": steps}
            )

    def resolve_partitions(df: DataFrame) -> DataFrame:
        schema = "node bigint, root bigint, steps int"
        return df.sortWithinPartitions(*keys).mapInArrow(resolve_batches, schema)

    return transform_by_group_size(
        links, keys, EDGES_FOR_ONE_TASK, resolve_partitions, follow_to_roots
    )
