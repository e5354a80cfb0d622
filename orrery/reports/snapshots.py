"""Reports on the runs, snapshots and bodies in the run store.

Reports that accept ``run`` push the run filter down to every table scan.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from orrery.functions.mechanics import distance_from_origin, speed
from orrery.functions.text import collation_key
from orrery.model import (
    BODIES,
    ITERATION,
    REQUESTS,
    REVIEW_DATA_TABLES,
    RUN,
    RUN_STORE_TABLES,
    RUN_SUMMARY,
    RUNS,
    SNAPSHOT,
    SNAPSHOTS,
)
from orrery.operators.groups import rows_per_key
from orrery.operators.lookup import Lookup
from orrery.operators.names import NameDictionary
from orrery.operators.states import (
    BODY,
    count_final_bodies,
    get_final_snapshot_keys,
    recorded_bodies,
)
from orrery.session import run_concurrently
from orrery.sources.folders import checkpointed
from orrery.sources.tables import Source, has_summary, read_table, read_tables

LOOKUP_REQUEST = "CONSULTAR"


def _with_distance_and_speed(bodies: DataFrame) -> DataFrame:
    return bodies.withColumns(
        {"distancia_origem": distance_from_origin(), "velocidade_total": speed()}
    )


def _with_body_key(bodies: DataFrame) -> DataFrame:
    """Add the ``body`` collation key directly, for inputs too small to justify a dictionary scan."""
    return bodies.withColumn("body", collation_key("nome_corpo"))


def _sort_by_snapshot_and_body(keyed_bodies: DataFrame) -> DataFrame:
    return keyed_bodies.orderBy(*SNAPSHOT, "body", "id_corpo").drop("body")


def _read_lookup_keys(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read distinct ``columns`` values from lookup requests, dropping rows where any is null."""
    requests = read_table(spark, source, REQUESTS).filter(
        col("operacao") == LOOKUP_REQUEST
    )
    return requests.select(*columns).dropna().distinct()


def _format_trajectories(keyed_bodies: DataFrame) -> DataFrame:
    return keyed_bodies.orderBy(*BODY, ITERATION, "id_corpo").select(
        "id_corpo",
        *SNAPSHOT,
        "nome_corpo",
        "pos_x",
        "pos_y",
        distance_from_origin().alias("distancia_origem"),
    )


def snapshot_bodies(
    spark: SparkSession, source: Source, run: int, iteration: int
) -> DataFrame:
    """Return one snapshot's bodies sorted by name, with distance from the origin and speed."""
    bodies = read_table(spark, source, BODIES, run).filter(col(ITERATION) == iteration)
    return _with_distance_and_speed(_sort_by_snapshot_and_body(_with_body_key(bodies)))


def bodies_at_iteration(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bodies of every snapshot in the lookup requests, with distance and speed."""
    snapshot_lookup = Lookup(_read_lookup_keys(spark, source, *SNAPSHOT), SNAPSHOT)
    bodies = snapshot_lookup.fetch(
        read_table(spark, source, BODIES, within=snapshot_lookup.may_hold)
    )
    return _with_distance_and_speed(_sort_by_snapshot_and_body(_with_body_key(bodies)))


def trajectory(spark: SparkSession, source: Source, run: int, name: str) -> DataFrame:
    """Return one body's positions over a run, matching its name by collation key."""
    bodies = read_table(spark, source, BODIES, run)
    body_key = (
        spark.sql("VALUES (:name)", {"name": name})
        .select(collation_key("col1"))
        .first()[0]
    )
    return _format_trajectories(
        NameDictionary(bodies).with_keys(bodies).filter(col("body") == body_key)
    )


def body_trajectory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the positions over time of every body in the lookup requests."""
    requested_names = _read_lookup_keys(spark, source, RUN, "nome_corpo")
    requested_keys = checkpointed(
        requested_names.select(RUN, collation_key("nome_corpo").alias("body"))
    )
    # Name matching is expensive, so filter to the requested runs first.
    run_lookup = Lookup(requested_keys.select(RUN).distinct(), [RUN])
    bodies = run_lookup.fetch(
        read_table(spark, source, BODIES, within=run_lookup.may_hold)
    )
    keyed_bodies = NameDictionary(bodies).with_keys(bodies)
    return _format_trajectories(keyed_bodies.join(requested_keys, BODY, "left_semi"))


def name_spellings(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Return each spelling of a body name with its state count and the most common spelling.

    The most common spelling has the highest state count; ties go to the one that sorts first.
    """
    bodies = read_table(spark, source, BODIES, run)
    spelling_counts = checkpointed(
        _with_body_key(bodies.groupBy("nome_corpo").agg(count("*").alias("states")))
    )
    name_stats = spelling_counts.groupBy("body").agg(
        expr("min_by(nome_corpo, (-states, nome_corpo)) AS usual_spelling"),
        count("*").alias("spellings"),
    )
    return spelling_counts.join(name_stats, "body").drop("body")


def lookup_simulation(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per table in the run and review stores for each run in the lookup requests."""
    table_specs = (*RUN_STORE_TABLES, *REVIEW_DATA_TABLES)
    run_lookup = Lookup(_read_lookup_keys(spark, source, RUN), [RUN])
    table_names = [table.name for table in table_specs]
    tables = read_tables(spark, source, *table_specs, within=run_lookup.may_hold)
    row_counts = rows_per_key(dict(zip(table_names, tables)), RUN)
    requested_run_counts = run_lookup.rows.join(
        run_lookup.matching(row_counts), RUN, "left"
    ).fillna(0, table_names)
    return requested_run_counts.unpivot(RUN, table_names, "table_name", "row_count")


def simulation_history(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Return the bodies of every recorded snapshot, sorted by run, iteration and name."""
    snapshots, bodies = read_tables(spark, source, SNAPSHOTS, BODIES, run=run)
    actions = partial(NameDictionary, bodies), partial(
        recorded_bodies, bodies, snapshots
    )
    name_dictionary, recorded_states = run_concurrently(spark, actions)
    return _sort_by_snapshot_and_body(name_dictionary.with_keys(recorded_states))


def with_run_date(
    bodies: DataFrame, snapshots: DataFrame, runs: DataFrame
) -> DataFrame:
    """Keep bodies with a matching snapshot and run, and add the run date, distance and speed.

    Dates are joined to bodies on the snapshot key so that long runs do not cause skew.
    """
    dated_snapshots = snapshots.distinct().join(runs, RUN)
    return _with_distance_and_speed(
        bodies.join(dated_snapshots, SNAPSHOT).select(*BODIES.columns, "data_simulacao")
    )


def bodies_enriched(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Return all body states in recorded snapshots, with the run date, distance and speed.

    Bodies are shuffled once, or not at all if the dates can be broadcast or the store is bucketed.
    """
    runs, snapshots, bodies = read_tables(
        spark, source, RUNS, SNAPSHOTS, BODIES, run=run
    )
    date_lookup = Lookup(
        runs.select(RUN, "data_simulacao"), [RUN], stable=True, measure_text=True
    )
    if not date_lookup.is_broadcast:
        return with_run_date(bodies, snapshots, runs)
    dated_bodies = date_lookup.inner_join(recorded_bodies(bodies, snapshots))
    return _with_distance_and_speed(
        dated_bodies.select(*BODIES.columns, "data_simulacao")
    )


def final_bodies(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Return each run's final bodies with distance and speed, sorted by name if ``run`` is set."""
    snapshots, bodies = read_tables(spark, source, SNAPSHOTS, BODIES, run=run)
    final_states = get_final_snapshot_keys(snapshots).fetch(bodies)
    return _with_distance_and_speed(
        final_states
        if run is None
        else _sort_by_snapshot_and_body(_with_body_key(final_states))
    )


def final_body_count(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Count the bodies in the final snapshot of each run that has one, including archived runs.

    Uses the store's summary table when available, to avoid scanning snapshots and bodies.
    """
    if has_summary(spark, source):
        runs, summary = read_tables(spark, source, RUNS, RUN_SUMMARY, run=run)
        body_counts = summary.select(
            RUN, "ultima_iteracao", "qtd_corpos_finais"
        ).dropna()
    else:
        runs, *fact_tables = read_tables(
            spark, source, RUNS, SNAPSHOTS, BODIES, run=run, archived=True
        )
        body_counts = count_final_bodies(*fact_tables)
    return runs.select(RUN, "data_simulacao").join(body_counts, RUN)


def simulation_overview(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Return each run's header with the count and range of its recorded iterations."""
    runs, snapshots = read_tables(spark, source, RUNS, SNAPSHOTS, run=run)
    snapshot_stats = snapshots.groupBy(RUN).agg(
        count("*").alias("qtd_resultados_gerados"),
        F.min(ITERATION).alias("primeira_iteracao"),
        F.max(ITERATION).alias("ultima_iteracao"),
    )
    return runs.join(snapshot_stats, RUN, "left").fillna(0, ["qtd_resultados_gerados"])


def result_count(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Return the snapshot count for each run."""
    return simulation_overview(spark, source, run).select(
        RUN, "data_simulacao", col("qtd_resultados_gerados").alias("qtd_resultados")
    )


def simulation_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List all runs, including archived ones, with their snapshot and final body counts."""
    if has_summary(spark, source):
        runs, summary = read_tables(spark, source, RUNS, RUN_SUMMARY)
        runs = runs.join(summary.withColumnRenamed("snapshots", "qtd_resultados"), RUN)
    else:
        runs, snapshots, bodies = read_tables(
            spark, source, RUNS, SNAPSHOTS, BODIES, archived=True
        )
        snapshot_counts = snapshots.groupBy(RUN).agg(count("*").alias("qtd_resultados"))
        runs = runs.join(snapshot_counts, RUN, "left").join(
            count_final_bodies(snapshots, bodies), RUN, "left"
        )
    count_columns = ["qtd_resultados", "qtd_corpos_finais"]
    return (
        runs.select(*RUNS.columns, *count_columns)
        .drop("tempo_interacoes")
        .fillna(0, count_columns)
        .sort(RUN)
    )


def with_body_count(snapshots: DataFrame, bodies: DataFrame) -> DataFrame:
    """Add ``qtd_corpos``, the number of body rows in each snapshot (0 if it has none)."""
    body_counts = bodies.groupBy(SNAPSHOT).agg(count("*").alias("qtd_corpos"))
    return snapshots.join(body_counts, SNAPSHOT, "left").fillna(0, ["qtd_corpos"])


def bodies_per_iteration(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Return the body count for each snapshot of each run."""
    runs, snapshots, bodies = read_tables(
        spark, source, RUNS, SNAPSHOTS, BODIES, run=run
    )
    dated_snapshots = snapshots.join(runs.select(RUN, "data_simulacao"), RUN)
    return with_body_count(dated_snapshots, bodies).orderBy(SNAPSHOT)
