"""Multi-stage jobs that can be restarted safely after an interruption."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orrery.functions.clock import DEFAULT_NOW, RETENTION_DAYS
from orrery.model import (
    LOAD_RECORDS,
    EXPORT_HISTORY,
    FINAL_BODIES,
    RATINGS,
    REQUESTS,
    REVIEWED_RUNS,
    RUN,
    RUNS,
    Table,
)
from orrery.operators.changes import union_all
from orrery.plans.cascades import DELETE_REQUEST, delete_cascading
from orrery.plans.export import export_runs, export_waiting, open_for_export
from orrery.plans.loading import (
    NEW_BODY,
    NEW_RUN,
    NEW_SNAPSHOT,
    accepted,
    load_calls,
    has_record_type,
)
from orrery.plans.purge import purge
from orrery.plans.rating import apply_ratings
from orrery.reports.review import (
    aggregate_body_metrics,
    aggregate_rating_metrics,
    with_run_metrics,
)
from orrery.sources.store import (
    open_store,
    standalone_table_path,
    create_scratch_stores,
)
from orrery.sources.tables import read_validated_input, read_tables


def catch_up(
    spark: SparkSession, delivery: str, run_store: str, review_store: str, now: datetime
) -> DataFrame:
    """Load late-arriving snapshots and bodies, then export the pending runs.

    Restarts are idempotent: loaded records have receipts, and exported runs are no longer pending.
    """
    records = read_validated_input(spark, delivery, LOAD_RECORDS)
    load_calls(records.filter(has_record_type(NEW_SNAPSHOT, NEW_BODY)), run_store)
    outcomes = export_waiting(spark, run_store, review_store, now)
    return outcomes.fillna({"qtd_corpos_finais": 0}).select(
        RUN, "ultima_iteracao", "qtd_corpos_finais", "outcome"
    )


def run_nightly(
    spark: SparkSession,
    run_store: str,
    review_store: str,
    requests: str,
    now: datetime,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Export all runs, apply ratings, purge expired data and return the runs remaining in review.

    ``now`` identifies the nightly batch. Each stage commits it along with its tables, so a restart
    with the same ``now`` skips completed stages.
    """
    requests_df = read_validated_input(spark, requests, REQUESTS)
    stages = {
        "nightly_export": partial(export_runs, spark, run_store, review_store, now),
        "nightly_rating": partial(apply_ratings, requests_df, review_store, now),
        "nightly_purge": partial(purge, spark, review_store, now, days),
    }
    _, review = open_for_export(spark, run_store, review_store)
    for name, stage in stages.items():
        if review.marks.get(name) != now.isoformat():
            stage(marks={name: now.isoformat()})
    runs, bodies, ratings = read_tables(
        spark, review_store, REVIEWED_RUNS, FINAL_BODIES, RATINGS
    )
    return with_run_metrics(
        runs, aggregate_body_metrics(bodies), aggregate_rating_metrics(ratings)
    ).select(
        RUN,
        "data_importacao",
        "status_avaliacao",
        "qtd_corpos_registrados",
        "qtd_avaliacoes",
        "media_avaliacao",
    )


def load_and_export_pending(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Dry-run ``catch_up`` and return each pending run's outcome after loading the late rows."""
    return catch_up(
        spark,
        standalone_table_path(folder, LOAD_RECORDS),
        *create_scratch_stores(spark, folder),
        now,
    )


def nightly_cycle(
    spark: SparkSession,
    folder: str,
    now: datetime = DEFAULT_NOW,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Dry-run the nightly job and return the runs in review after export, rating and purge."""
    requests_path = standalone_table_path(folder, REQUESTS)
    return run_nightly(
        spark, *create_scratch_stores(spark, folder), requests_path, now, days
    )


def fresh_ids_after_removal(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Dry-run deleting the rows with the highest IDs and return the IDs then assigned to new rows.

    Deletes the latest run and those with delete requests, and purges the review store. Then uses
    the regular jobs to export all runs, apply the ratings and load the new runs.
    """
    run_store, review_store = create_scratch_stores(spark, folder)
    requests, records = read_tables(spark, folder, REQUESTS, LOAD_RECORDS)
    source = open_store(spark, run_store)
    delete_keys = requests.filter(col("operacao") == DELETE_REQUEST).select(RUN)
    delete_cascading(source, RUNS, delete_keys.union(source.read(RUNS).agg(F.max(RUN))))
    purge(spark, review_store, now, days=0)
    existing_events = open_store(spark, review_store).read(EXPORT_HISTORY)

    export_runs(spark, run_store, review_store, now)
    rating_results = apply_ratings(requests, review_store, now)
    new_runs = load_calls(records.filter(has_record_type(NEW_RUN)), run_store).filter(
        accepted(NEW_RUN)
    )
    source, review = open_for_export(spark, run_store, review_store)

    def select_ids(table: Table, df: DataFrame, source_id_column: str) -> DataFrame:
        id_columns = col(source_id_column).alias("source_id"), col(*table.key).alias(
            "new_id"
        )
        return df.select(lit(table.name).alias("table_name"), *id_columns)

    new_events = review.read(EXPORT_HISTORY).join(
        existing_events, EXPORT_HISTORY.key, "left_anti"
    )
    return union_all(
        [
            select_ids(EXPORT_HISTORY, new_events, RUN),
            select_ids(
                RATINGS,
                review.read(RATINGS).join(rating_results, RATINGS.key),
                "id_pedido",
            ),
            select_ids(RUNS, source.read(RUNS).join(new_runs, RUN), "id_carga"),
        ]
    )
