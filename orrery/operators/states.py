"""Views of the fact table shared by reports and jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from orrery.model import BODIES, ITERATION, RUN, SNAPSHOT
from orrery.operators.constraints import find_orphans
from orrery.operators.groups import (
    Transform,
    transform_by_group_size,
    get_first_per_group,
    oversized_groups,
)
from orrery.operators.lookup import Lookup
from orrery.operators.names import NameDictionary
from orrery.operators.ordering import block_ladder
from orrery.session import run_concurrently

BODY = [RUN, "body"]

# Typical snapshots have up to about a thousand bodies. Far larger ones are split across tasks.
CROWDED_SNAPSHOT_ROWS = 8192

# Output column and SQL predicate for each count over the bodies of a final snapshot.
FINAL_COUNTS = {
    "qtd_corpos_finais": "true",
    "invalid_bodies": f"NOT ({' AND '.join(BODIES.checks.values())})",
    "invalid_masses": f"NOT ({BODIES.checks['chk_massa']})",
    "invalid_densities": f"NOT ({BODIES.checks['chk_densidade']})",
}


def get_last_iterations(snapshots: DataFrame, runs: Lookup | None = None) -> DataFrame:
    """Return the highest recorded iteration of each given run (all runs by default).

    The snapshot table is the source of truth: a final snapshot may be empty, and bodies may
    arrive for an iteration that was never recorded.
    """
    last_iterations = snapshots.groupBy(RUN).agg(F.max(ITERATION).alias(ITERATION))
    return last_iterations if runs is None else runs.matching(last_iterations)


def get_final_snapshot_keys(snapshots: DataFrame, runs: Lookup | None = None) -> Lookup:
    """Return :func:`get_last_iterations` as a lookup for fetching the final bodies."""
    return Lookup(get_last_iterations(snapshots, runs), SNAPSHOT)


def compute_final_stats(final_keys: Lookup, bodies: DataFrame) -> list[DataFrame]:
    """Return two DataFrames keyed by run: ``ultima_iteracao``, and ``FINAL_COUNTS`` where bodies exist."""
    count_exprs = (
        expr(f"count_if({predicate}) AS {name}")
        for name, predicate in FINAL_COUNTS.items()
    )
    counts = final_keys.matching(bodies.groupBy(SNAPSHOT).agg(*count_exprs))
    return [
        final_keys.rows.withColumnRenamed(ITERATION, "ultima_iteracao"),
        counts.drop(ITERATION),
    ]


def count_final_bodies(snapshots: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return ``ultima_iteracao`` and ``qtd_corpos_finais`` for every run that has a snapshot."""
    final_keys = get_final_snapshot_keys(snapshots)
    counts = final_keys.matching(bodies.groupBy(SNAPSHOT).count())
    return final_keys.rows.join(counts, SNAPSHOT, "left").select(
        RUN,
        col(ITERATION).alias("ultima_iteracao"),
        coalesce("count", lit(0)).alias("qtd_corpos_finais"),
    )


def find_missing_snapshots(bodies: DataFrame, snapshots: DataFrame) -> Lookup:
    """Return the snapshot keys referenced by bodies but missing from the snapshot table.

    Hundreds of bodies share a snapshot, so keys are deduplicated first to avoid shuffling bodies.
    """
    return Lookup(
        find_orphans(bodies.select(SNAPSHOT).distinct(), snapshots, SNAPSHOT), SNAPSHOT
    )


def recorded_bodies(bodies: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the bodies whose snapshot is in the snapshot table."""
    return find_missing_snapshots(bodies, snapshots).others(bodies)


def _get_valid_states_with_name_keys(
    bodies: DataFrame, names: NameDictionary | None = None
) -> DataFrame:
    return (names or NameDictionary(bodies)).with_keys(
        bodies.filter(col("massa_corpo") > 0)
    )


def find_surviving_bodies(
    bodies: DataFrame, snapshots: DataFrame, names: NameDictionary
) -> DataFrame:
    """Return the keys of bodies that have a positive-mass state in their run's final snapshot."""
    return (
        _get_valid_states_with_name_keys(
            get_final_snapshot_keys(snapshots).fetch(bodies), names
        )
        .select(BODY)
        .distinct()
    )


def current_states(
    bodies: DataFrame,
    within: Sequence[str] = SNAPSHOT,
    names: NameDictionary | None = None,
) -> DataFrame:
    """Filter to positive-mass states and deduplicate to each body's latest stored version.

    Adds ``body``, the name's collation key. Pass the ``names`` dictionary if one exists; it is
    required for rows that are not read directly from files.
    """
    return get_first_per_group(
        _get_valid_states_with_name_keys(bodies, names),
        [*within, "body"],
        desc("id_corpo"),
    )


def transform_per_snapshot(
    bodies: DataFrame, ordinary: Transform, crowded: Transform | None = None
) -> DataFrame:
    """Apply a per-snapshot transform to the current states, shuffling the fact table once.

    ``ordinary`` receives each snapshot in a single partition. Oversized snapshots stay distributed
    across partitions and go to ``crowded``, which defaults to ``ordinary``.
    """
    get_states = partial(current_states, names=NameDictionary(bodies))
    return transform_by_group_size(
        bodies,
        SNAPSHOT,
        CROWDED_SNAPSHOT_ROWS,
        small=lambda df: ordinary(get_states(df)),
        large=lambda df: (crowded or ordinary)(get_states(df)),
    )


def partition_states_by_body(
    bodies: DataFrame, names: NameDictionary
) -> tuple[DataFrame, list[Column]]:
    """Return the current states and the iteration block levels for reducing them per body.

    The states are partitioned and sorted for the first level, so the fact table is shuffled once.
    Only oversized snapshots, which may contain many duplicates, are deduplicated beforehand.
    """
    crowded, levels = run_concurrently(
        bodies.sparkSession,
        [
            partial(oversized_groups, bodies, SNAPSHOT, CROWDED_SNAPSHOT_ROWS),
            partial(block_ladder, bodies.select(SNAPSHOT).distinct(), [RUN], ITERATION),
        ],
    )
    keyed_df = _get_valid_states_with_name_keys(crowded.others(bodies), names)
    if crowded.size:
        keyed_df = keyed_df.unionByName(
            current_states(crowded.matching(bodies), names=names)
        )
    partition_keys = [*BODY, "_stretch"]
    partitioned_df = keyed_df.withColumn("_stretch", levels[0]).repartition(
        *partition_keys
    )
    states = get_first_per_group(
        partitioned_df, [*partition_keys, ITERATION], desc("id_corpo")
    )
    return states, [col("_stretch"), *levels[1:]]
