"""Delete runs from the review store once their retention period expires."""

from __future__ import annotations

import time
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, when

from orrery.functions.clock import DEFAULT_NOW, RETENTION_DAYS, retention_cutoff
from orrery.model import (
    CLOCK,
    EXPORT_HISTORY,
    FINAL_BODIES,
    FINAL_RESULTS,
    PURGE_LOG,
    RATINGS,
    REVIEW_STORE_TABLES,
    REVIEWED_RUNS,
    RUN,
    Field,
    Table,
)
from orrery.operators.changes import delete_where
from orrery.operators.constraints import conform_to_schema
from orrery.operators.files import repartition_by_layout, estimate_sorted_file_count
from orrery.operators.groups import rows_per_key
from orrery.operators.lookup import Lookup
from orrery.plans.ids import last_id, retire_ids
from orrery.reports.retention import is_expired
from orrery.session import run_concurrently
from orrery.sources.folders import checkpointed
from orrery.sources.store import (
    Transaction,
    Properties,
    Store,
    open_store,
    create_scratch_store,
)

PROTECTED_PURGE_LOG = Table(
    "protected_purge_log",
    (
        Field("id_log", "bigint"),
        Field("data_limpeza", "timestamp_ntz", default=CLOCK),
        Field("simulacoes_removidas", "bigint"),
        Field("resultados_removidos", "bigint"),
        Field("corpos_removidos", "bigint"),
        Field("dias_retencao", "int"),
    ),
    key=["id_log"],
)

# Tables to purge, keyed by the name of their deleted-row count column.
REMOVED = {
    "simulacoes_removidas": REVIEWED_RUNS,
    "resultados_removidos": FINAL_RESULTS,
    "corpos_removidos": FINAL_BODIES,
    "avaliacoes_removidas": RATINGS,
    "historicos_removidos": EXPORT_HISTORY,
}

# Consumers of the purge log depend on these exact messages.
_NOTHING_EXPIRED = "Nenhuma simulação antiga encontrada para remoção"
_PURGED = (
    "Limpeza executada com sucesso. Removidos: "
    "%s simulações, %s resultados, %s corpos, %s avaliações, %s históricos"
)


def _delete_matching_runs(change: Transaction, condition: Column) -> DataFrame:
    """Delete matching runs and compact all five tables. Return one row of deletion counts."""
    store = change.store
    expired_runs = Lookup(
        store.read(REVIEWED_RUNS).filter(condition).select(RUN), [RUN]
    )

    def rewrite_table(table: Table) -> None:
        rows = store.read(table)
        retained = (
            expired_runs.others(rows) if table.parent else delete_where(rows, condition)
        )
        file_count = estimate_sorted_file_count(
            store.spark, table, store.locations(table)
        )
        change.replace(
            table, repartition_by_layout(retained, table, file_count, sized_on=rows)
        )

    def count_deleted_rows() -> DataFrame:
        counts_per_run = rows_per_key(
            {name: store.read(table) for name, table in REMOVED.items()}, RUN
        )
        totals = expired_runs.matching(counts_per_run).agg(
            *(F.sum(name).alias(name) for name in REMOVED)
        )
        return checkpointed(totals.fillna(0))

    steps = (rewrite_table, partial(retire_ids, change)) if expired_runs.size else ()
    tasks = [partial(step, table) for step in steps for table in REMOVED.values()]
    deleted_counts, *_ = run_concurrently(store.spark, [count_deleted_rows, *tasks])
    change.write()
    return deleted_counts


def purge(
    spark: SparkSession,
    review_store: str,
    now: datetime,
    days: int = RETENTION_DAYS,
    protect: bool = False,
    marks: Properties | None = None,
) -> DataFrame:
    """Delete runs imported more than ``days`` days ago, with their child rows. Meant to run daily.

    Every purge is logged, even if nothing has expired. With ``protect``, runs under analysis or of
    scientific interest are retained and a separate log is used. The run store and its ledger are
    not modified, so a purged run is not exported again. Returns one summary row.
    """
    start_time = time.monotonic()
    store = open_store(spark, review_store)
    transaction = Transaction(store, marks, now=now)
    deleted_counts = _delete_matching_runs(transaction, is_expired(now, days, protect))
    log_table = PROTECTED_PURGE_LOG if protect else PURGE_LOG
    message = when(col("simulacoes_removidas") == 0, _NOTHING_EXPIRED)
    summary = deleted_counts.withColumns(
        {
            "data_limite": retention_cutoff(now, days),
            "id_log": lit(last_id(store, log_table) + 1).cast("bigint"),
            "observacoes": message.otherwise(format_string(_PURGED, *REMOVED)),
            "dias_retencao": lit(days),
            "tempo_execucao": lit(int(time.monotonic() - start_time)),
        }
    )
    log_entry = summary.withColumns(
        {
            "qtd_simulacoes_removidas": col("simulacoes_removidas"),
            "qtd_corpos_removidos": col("corpos_removidos"),
            "qtd_avaliacoes_removidas": col("avaliacoes_removidas"),
            "data_limite_remocao": col("data_limite"),
        }
    )
    transaction.append(
        log_table, conform_to_schema(log_entry, log_table, now)
    ).publish()
    return summary


def _dry_run(
    spark: SparkSession, folder: str, now: datetime, days: int, protect: bool = False
) -> tuple[DataFrame, Store]:
    root = create_scratch_store(spark, folder, REVIEW_STORE_TABLES)
    return purge(spark, root, now, days, protect), open_store(spark, root)


def purge_expired(
    spark: SparkSession,
    folder: str,
    now: datetime = DEFAULT_NOW,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Dry-run the purge and return deletions per table, the remaining run count and log entry."""
    summary, store = _dry_run(spark, folder, now, days)
    runs_left = store.read(REVIEWED_RUNS).select(count("*")).scalar()
    return summary.select(
        *REMOVED, "data_limite", runs_left.alias("runs_left"), "id_log", "observacoes"
    )


def purge_expired_protected(
    spark: SparkSession,
    folder: str,
    now: datetime = DEFAULT_NOW,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Dry-run the protected purge and return each run's remaining row count per table."""
    _, store = _dry_run(spark, folder, now, days, protect=True)
    count_columns = ("headers", "results", "bodies", "ratings", "history_rows")
    return rows_per_key(
        dict(zip(count_columns, map(store.read, REMOVED.values()))), RUN
    )
