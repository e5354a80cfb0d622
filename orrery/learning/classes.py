"""Cluster exported bodies into physical classes by mass and density."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    floor,
    lit,
    log10,
    stddev_pop,
    struct,
)

from orrery.functions.rules import violates_any_check
from orrery.model import FINAL_BODIES
from orrery.sources.tables import Source, read_table

CLASSES = 5
GRID_CELLS = 128
RESTARTS = 20

_AXES = ("log_mass", "log_density")
_MAX_REFINEMENTS = 100


def _fit_centroids(
    bins: np.ndarray, weights: np.ndarray, classes: int
) -> list[list[float]]:
    """Fit weighted k-means to histogram bins, keeping the best of several k-means++ restarts."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(bins[:, None] - centroids).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = bins[[rng.choice(len(bins), p=weights / weights.sum())]]
        while (
            len(centroids) < classes
            and (costs := weights * squared_distances(centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [centroids, bins[rng.choice(len(bins), p=costs / costs.sum())]]
            )
        for _ in range(_MAX_REFINEMENTS):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (np.unique(labels)[:, None] == labels) * weights
            centroids, previous = (
                member_weights @ bins / member_weights.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    candidates = (run_kmeans() for _ in range(RESTARTS))
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    ).tolist()


def _assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the index of the nearest centroid (``centre``) and the squared distance to it (``gap``)."""
    x, y = col("x"), col("y")
    squared_distances = array(
        [(x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in centroids]
    )
    return points.withColumn("gaps", squared_distances).selectExpr(
        "*",
        "array_min(gaps) AS gap",
        "int(array_position(gaps, array_min(gaps))) - 1 AS centre",
    )


def cluster_body_classes(
    spark: SparkSession, source: Source, classes: int = CLASSES
) -> DataFrame:
    """Assign each valid body a ``body_class``, with classes numbered by ascending mean log mass.

    Runs k-means on standardized log features in four scans. Spark aggregates the bodies into a
    fixed-size histogram, which makes restarts cheap, and then assigns every body to a cluster.
    """
    bodies = (
        read_table(spark, source, FINAL_BODIES)
        .filter(~violates_any_check(FINAL_BODIES))
        .select("id_corpo", log10("massa_corpo"), log10("densidade_corpo"))
        .toDF("id_corpo", *_AXES)
    )
    stat_exprs = (struct(F.min(a), F.max(a), avg(a), stddev_pop(a)) for a in _AXES)
    count, *axis_stats = bodies.agg(F.count("*"), *stat_exprs).first()
    if not count:
        return bodies.withColumn("body_class", lit(0))
    scaled_cols: list[Column] = []
    bin_cols: list[Column] = []
    for name, (low, high, mean, stddev) in zip(_AXES, axis_stats):
        scaled_cols.append((col(name) - mean) / stddev if low < high else lit(0.0))
        bin_cols.append(floor((col(name) - low) / (high - low or 1.0) * GRID_CELLS))
    points = bodies.withColumns(dict(zip("xy", scaled_cols)))

    bins = points.groupBy(bin_cols).agg(avg("x"), avg("y"), F.count("*"))
    histogram = np.array(sorted(bins.collect()), dtype=float)
    centroids = _fit_centroids(histogram[:, 2:4], histogram[:, 4], classes)

    # Distinct points can share a bin, leaving too few clusters. Seed new ones from the farthest point.
    while True:
        clusters = (
            _assign_clusters(points, centroids)
            .groupBy("centre")
            .agg(
                avg("log_mass").alias("weight"),
                F.max(struct("gap", "x", "y")).alias("worst"),
            )
            .collect()
        )
        farthest = max(row.worst for row in clusters)
        if len(clusters) == classes or farthest.gap == 0:
            break
        centroids = [
            *(centroids[index] for index in sorted(row.centre for row in clusters)),
            farthest[1:],
        ]
    ids_by_mass = [
        row.centre for row in sorted(clusters, key=lambda row: (row.weight, row.centre))
    ]
    body_class = array_position(lit(ids_by_mass), col("centre")) - 1
    return _assign_clusters(points, centroids).select(
        "id_corpo", *_AXES, body_class.cast("int").alias("body_class")
    )
