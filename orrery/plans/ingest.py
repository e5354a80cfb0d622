"""End-to-end ingestion: load calls, register each new run and export its predecessor for review.

The load and the exports are committed separately, in that order. Load receipts identify the rows
that arrived after a run's successor was created, so each export still sees its run as of the call
that created the successor.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orrery.functions.clock import DEFAULT_NOW
from orrery.model import LOAD_RECORDS, LEDGER, RUN, RUNS, SNAPSHOT
from orrery.operators.groups import rows_per_key
from orrery.operators.lookup import Lookup
from orrery.plans.export import register_and_export_predecessors, open_for_export
from orrery.plans.loading import (
    CREATIONS,
    LOAD_RECEIPTS,
    NEW_BODY,
    NEW_SNAPSHOT,
    accepted,
    load_calls,
)
from orrery.plans.receipts import read_receipts_since
from orrery.sources.folders import written_for_now
from orrery.sources.store import (
    open_store,
    standalone_table_path,
    create_scratch_stores,
)
from orrery.sources.tables import read_validated_input

_LAST_REGISTERED = "last_registered_creation"


def ingest_calls(
    calls: DataFrame, run_store: str, review_store: str, now: datetime
) -> DataFrame:
    """Load calls as one session, then register the runs they create and export their predecessors.

    Also processes runs that an interrupted job loaded but did not register. Returns one row per
    processed run creation, with the export ``outcome`` of its ``previous_run``.
    """
    with written_for_now(calls.sparkSession) as materialize:
        load_calls(calls, run_store, session=True, keep=materialize)
    source, review = open_for_export(calls.sparkSession, run_store, review_store)
    created_runs = source.read(CREATIONS)
    for store in (source, review):
        if _LAST_REGISTERED in store.marks:
            created_runs = created_runs.filter(col(RUN) > store.marks[_LAST_REGISTERED])
    latest_run = created_runs.agg(F.max(RUN)).first()[0]
    if latest_run is None:
        return created_runs.withColumn("outcome", lit(None).cast("string"))
    cutoffs = created_runs.selectExpr(f"previous_run AS {RUN}", "id_carga AS closed_by")
    late_rows = (
        Lookup(cutoffs, [RUN], stable=True)
        .inner_join(read_receipts_since(source, LOAD_RECEIPTS, created_runs))
        .filter("reason IS NULL AND id_carga > closed_by")
        .select(*SNAPSHOT, "id_corpo")
    )
    watermarks = {_LAST_REGISTERED: latest_run}
    return register_and_export_predecessors(
        source, review, created_runs, now, late=late_rows, marks=watermarks
    )


def ingest_delivery(
    spark: SparkSession, delivery: str, run_store: str, review_store: str, now: datetime
) -> DataFrame:
    """Load a folder of calls in order and export the predecessor of each new run.

    Returns one row per run with the id of the call that created it, its export outcome in this
    job, its ledger status, and the number of snapshots and bodies added by the delivery.
    """
    calls = read_validated_input(spark, delivery, LOAD_RECORDS)
    outcomes = ingest_calls(calls, run_store, review_store, now)
    store = open_store(spark, run_store)
    receipts = read_receipts_since(store, LOAD_RECEIPTS, calls).join(
        calls, "id_carga", "left_semi"
    )
    inserted = {
        "new_snapshots": receipts.filter(accepted(NEW_SNAPSHOT)),
        "new_bodies": receipts.filter(accepted(NEW_BODY)),
    }
    return (
        store.read(RUNS)
        .join(store.read(CREATIONS), RUN, "left")
        .join(outcomes.select(col("previous_run").alias(RUN), "outcome"), RUN, "left")
        .join(store.read(LEDGER), RUN, "left")
        .join(rows_per_key(inserted, RUN), RUN, "left")
        .fillna(0, list(inserted))
        .select(RUN, "id_carga", "outcome", "status_exportacao", *inserted)
    )


def ingest_and_export(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Dry-run a delivery as one session and return the resulting status of every run."""
    delivery = standalone_table_path(folder, LOAD_RECORDS)
    return ingest_delivery(spark, delivery, *create_scratch_stores(spark, folder), now)
