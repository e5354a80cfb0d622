"""Per-body trajectory summaries and merger lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, min_by

from orrery.functions.mechanics import distance_from_origin, magnitude, speed
from orrery.model import BODIES, ITERATION, RUN, SNAPSHOT, SNAPSHOTS
from orrery.operators.graphs import find_roots_by_group
from orrery.operators.lookup import Lookup
from orrery.operators.names import NameDictionary
from orrery.operators.ordering import reduce_in_order
from orrery.operators.proximity import find_nearest_within_radius
from orrery.operators.states import (
    BODY,
    current_states,
    partition_states_by_body,
    find_surviving_bodies,
)
from orrery.sources.folders import checkpointed
from orrery.sources.tables import Source, read_table, read_tables

ABSORPTION_METRES = 2e10


def trajectory_summary(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Return each body's lifetime, path length, max distance and speed, mass ratio and survival.

    Long trajectories are aggregated in segments of iterations, which are then merged in order.
    """
    snapshots, bodies = read_tables(spark, source, SNAPSHOTS, BODIES, run=run)
    start_columns = {
        "first_id": "id_corpo",
        "nome_corpo": "nome_corpo",
        "first_x": "pos_x",
        "first_y": "pos_y",
        "first_mass": "massa_corpo",
    }
    end_columns = {
        "last_iteration": ITERATION,
        "last_x": "pos_x",
        "last_y": "pos_y",
        "last_mass": "massa_corpo",
    }
    names = NameDictionary(bodies)
    states, reduction_levels = partition_states_by_body(bodies, names)
    segments = states.withColumns(
        {
            **{
                name: col(column)
                for name, column in (start_columns | end_columns).items()
            },
            "states": lit(1),
            "path_length": lit(0.0),
            "max_distance": distance_from_origin(),
            "max_speed": speed(),
        }
    )

    def compute_segment_gaps(window: WindowSpec) -> dict:
        deltas = (
            col(f"first_{axis}") - lag(f"last_{axis}").over(window) for axis in "xy"
        )
        return {"step": coalesce(magnitude(*deltas), lit(0.0))}

    merge_aggs = [
        *(min_by(name, ITERATION).alias(name) for name in start_columns),
        *(max_by(name, ITERATION).alias(name) for name in end_columns),
        F.sum("states").alias("states"),
        F.sum(col("path_length") + col("step")).alias("path_length"),
        F.max("max_distance").alias("max_distance"),
        F.max("max_speed").alias("max_speed"),
    ]
    trajectories = reduce_in_order(
        segments, BODY, ITERATION, reduction_levels, compute_segment_gaps, merge_aggs
    )
    survivors = checkpointed(
        find_surviving_bodies(bodies, snapshots, names)
    ).withColumn("survived", lit(True))
    return trajectories.join(survivors, BODY, "left").select(
        "first_id",
        RUN,
        "nome_corpo",
        "states",
        col(ITERATION).alias("first_iteration"),
        "last_iteration",
        "path_length",
        "max_distance",
        "max_speed",
        (col("last_mass") / col("first_mass")).alias("mass_ratio"),
        col("survived").isNotNull().alias("survived"),
    )


def _get_last_observations(bodies: DataFrame, names: NameDictionary) -> DataFrame:
    """Return each body's lowest state ``id`` and its last recorded iteration and position."""
    states, _ = partition_states_by_body(bodies, names)
    return states.groupBy(BODY).agg(
        F.min("id_corpo").alias("id"),
        F.max(ITERATION).alias("last_iteration"),
        *(max_by(f"pos_{axis}", ITERATION).alias(axis) for axis in "xy"),
    )


def merger_lineage(
    spark: SparkSession,
    source: Source,
    run: int | None = None,
    metres: float = ABSORPTION_METRES,
) -> DataFrame:
    """Trace each body that disappears during a run to the root of its merger chain.

    A body is assumed to have merged into the nearest one within ``metres`` that is present in its
    last snapshot and outlives it. Only snapshots containing such a last observation are searched,
    which is a small fraction of the snapshots in a long run.
    """
    bodies = read_table(spark, source, BODIES, run)
    names = NameDictionary(bodies)
    last_observations = checkpointed(_get_last_observations(bodies, names))
    run_ends = Lookup(
        last_observations.groupBy(RUN).agg(F.max("last_iteration").alias("run_end")),
        [RUN],
    )
    vanished_bodies = (
        run_ends.inner_join(last_observations)
        .filter("last_iteration < run_end")
        .withColumnRenamed("last_iteration", ITERATION)
    )

    snapshot_keys = Lookup(vanished_bodies.select(SNAPSHOT).distinct(), SNAPSHOT)
    candidates = (
        current_states(snapshot_keys.matching(bodies), names=names)
        .join(last_observations.drop("x", "y"), BODY)
        .filter(col("last_iteration") > col(ITERATION))
        .withColumnsRenamed({"pos_x": "x", "pos_y": "y"})
    )
    mergers = checkpointed(
        find_nearest_within_radius(
            vanished_bodies, candidates, SNAPSHOT, metres
        ).select(RUN, "id", "nearest")
    )
    absorbers = mergers.drop(RUN)
    edges = mergers.toDF(RUN, "node", "parent")
    roots = find_roots_by_group(edges, [RUN]).withColumnRenamed("node", "id")
    # A root has no absorber, so it either survived or disappeared without a detected merger.
    vanished_roots = Lookup(
        vanished_bodies.join(absorbers, "id", "left_anti").selectExpr("id AS root"),
        ["root"],
    )
    lineage = (
        last_observations.join(absorbers, "id", "left")
        .join(roots, "id", "left")
        .withColumn("root", coalesce("root", "id"))
    )
    return vanished_roots.flag(lineage, "lost").selectExpr(
        "id AS body_id",
        RUN,
        "last_iteration",
        "nearest AS absorbed_by",
        "root AS root_id",
        "nvl(steps, 0) AS mergers",
        "NOT lost AS root_survives",
    )
