"""Export status reports based on the export ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    max_by,
    min_by,
    when,
)

from orrery.functions.clock import DEFAULT_NOW, elapsed, timestamp_ntz_literal
from orrery.functions.text import message, percent
from orrery.model import (
    EXPORT_HISTORY,
    FAILURE,
    LEDGER,
    PARTIAL,
    PENDING,
    RUN,
    RUNS,
    SUCCESS,
)
from orrery.operators.ordering import add_row_numbers, with_preceding
from orrery.sources.tables import Source, read_table, read_tables

MAX_ATTEMPTS = 5
RETRY_WAIT_MINUTES = 60

_STATUS = "status_exportacao"
_LAST_ATTEMPT = "data_ultima_tentativa"
_RUN_IN_BRIEF = [RUN, "data_simulacao", "qtd_corpos_inicial"]
_STANDING = [
    _STATUS,
    _LAST_ATTEMPT,
    "num_tentativas",
    "qtd_corpos_finais",
    "mensagem_erro",
]


def _minutes_since_last_attempt(now: datetime) -> Column:
    return elapsed("minute", col(_LAST_ATTEMPT), timestamp_ntz_literal(now))


def is_retry_due(
    now: datetime,
    backoff: bool,
    max_attempts: int = MAX_ATTEMPTS,
    minutes: int = RETRY_WAIT_MINUTES,
) -> Column:
    """Return a predicate matching ledger rows that are due for a retry.

    With ``backoff``, rows with a null attempt count or last attempt time do not match.
    """
    is_failed = col(_STATUS) == FAILURE
    if not backoff:
        return is_failed
    return (
        is_failed
        & (col("num_tentativas") < max_attempts)
        & (_minutes_since_last_attempt(now) >= minutes)
    )


def find_runs_awaiting_export(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return runs that are pending, have a null status or are not ``registered`` in the ledger."""
    return (
        runs.join(ledger.withColumn("registered", lit(True)), RUN, "left")
        .filter(coalesce(_STATUS, lit(PENDING)) == PENDING)
        .fillna({"registered": False})
    )


def get_previous_runs(runs: DataFrame, size: int | None = None) -> DataFrame:
    """Return each run number with the next lower one as ``previous_run``. Pass ``size`` if known."""
    run_numbers = runs.select(RUN, col(RUN).alias("run"))
    with_previous = with_preceding(run_numbers, [], RUN, lasts=["run"], size=size)
    return with_previous.select(RUN, col("preceding_run").alias("previous_run"))


def previous_simulation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run with its predecessor, skipping gaps in the numbering.

    Creating a run marks the end of its predecessor.
    """
    return get_previous_runs(read_table(spark, source, RUNS))


def _read_ledger_with_runs(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    ledger, runs = read_tables(spark, source, LEDGER, RUNS, run=run)
    return ledger.join(runs, RUN)


def export_status(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Return the ledger rows of existing runs, joined with the run date."""
    return (
        _read_ledger_with_runs(spark, source, run)
        .select(RUN, "data_simulacao", *_STANDING)
        .orderBy(RUN)
    )


def pending_exports(spark: SparkSession, source: Source) -> DataFrame:
    """Return runs marked as pending in the ledger, sorted by their date string."""
    return (
        _read_ledger_with_runs(spark, source)
        .filter(col(_STATUS) == PENDING)
        .select(*_RUN_IN_BRIEF, _STATUS, "num_tentativas")
        .orderBy("data_simulacao", RUN)
    )


def unexported_simulations(spark: SparkSession, source: Source) -> DataFrame:
    """Return runs awaiting export, including those missing from the ledger."""
    return (
        find_runs_awaiting_export(*read_tables(spark, source, RUNS, LEDGER))
        .select(*_RUN_IN_BRIEF, "registered", _STATUS, "num_tentativas")
        .orderBy("data_simulacao", RUN)
    )


def failed_exports(
    spark: SparkSession, source: Source, newest_first: bool = False
) -> DataFrame:
    """Return failed exports and their errors, ranked by most attempts or, optionally, recency."""
    failures = (
        _read_ledger_with_runs(spark, source)
        .filter(col(_STATUS) == FAILURE)
        .select(RUN, "data_simulacao", "num_tentativas", "mensagem_erro", _LAST_ATTEMPT)
    )
    recency_order = [desc_nulls_last(_LAST_ATTEMPT), asc(RUN)]
    sort_order = (
        recency_order
        if newest_first
        else [desc_nulls_last("num_tentativas"), *recency_order]
    )
    return add_row_numbers(failures, sort_order, "position")


def recent_failures(spark: SparkSession, source: Source, limit: int = 5) -> DataFrame:
    """Return the latest export failures."""
    failures = read_table(spark, source, LEDGER).filter(col(_STATUS) == FAILURE)
    latest_failures = failures.orderBy(desc_nulls_last(_LAST_ATTEMPT), RUN).limit(limit)
    return latest_failures.select(RUN, *_STANDING)


def retry_candidates(
    spark: SparkSession, source: Source, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the retry queue, longest wait first, flagging the runs that are due under backoff."""
    return (
        read_table(spark, source, LEDGER)
        .filter(is_retry_due(now, backoff=False))
        .select(
            RUN,
            "num_tentativas",
            _LAST_ATTEMPT,
            _minutes_since_last_attempt(now).alias("minutes_waited"),
            is_retry_due(now, backoff=True).eqNullSafe(True).alias("due_with_backoff"),
        )
        .orderBy(_LAST_ATTEMPT, RUN)
    )


def export_status_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the ledger by status: row count, percentage of all rows and mean attempt count."""
    ledger = read_table(spark, source, LEDGER)
    by_status = ledger.groupBy(_STATUS).agg(
        count("*").alias("quantidade"), avg("num_tentativas").alias("media_tentativas")
    )
    percentage = percent(col("quantidade"), ledger.select(count("*")).scalar())
    return by_status.select(
        _STATUS, "quantidade", percentage.alias("percentual"), "media_tentativas"
    )


def export_success_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger's success rate. Runs skipped for too few bodies count as successes."""
    counts = read_table(spark, source, LEDGER).agg(
        count("*").alias("total"), count_if(col(_STATUS) == SUCCESS).alias("successes")
    )
    rate = percent(col("successes"), col("total"))
    return counts.withColumn("taxa_sucesso", message(rate, "%"))


def export_incidents(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Group each run's consecutive failed or partial exports into incidents.

    Each incident includes its last error and recovery time. Its events and the success that ends
    it have the same number of preceding successes, which serves as the grouping key. That running
    sum is computed in blocks, so a run with many events is not forced into a single task.
    """
    status = col(_STATUS)
    attempt_time = col("data_tentativa")
    events = read_table(spark, source, EXPORT_HISTORY, run)
    events = events.filter(status.isin(SUCCESS, FAILURE, PARTIAL))
    numbered_events = add_row_numbers(
        events, [RUN, attempt_time, "id_exportacao"], "position"
    )
    flagged_events = numbered_events.withColumn(
        "successes", (status == SUCCESS).cast("bigint")
    )
    incident_key = coalesce("preceding_successes", lit(0))
    failure_position = when(status != SUCCESS, col("position"))
    recovery_seconds = elapsed("second", col("started_at"), col("recovered_at"))
    aggregations = {
        "started_at": F.min(attempt_time),
        "attempts": count(failure_position),
        "partial_attempts": count_if(status == PARTIAL),
        "last_error": max_by("mensagem_erro", failure_position),
        "recovered_at": F.max(when(status == SUCCESS, attempt_time)),
    }
    first_event = min_by("id_exportacao", "position").alias("first_event")
    return (
        with_preceding(flagged_events, [], "position", sums=["successes"])
        .groupBy(RUN, incident_key)
        .agg(first_event, *(expr.alias(name) for name, expr in aggregations.items()))
        .filter("attempts > 0")
        .select(
            "first_event",
            RUN,
            *aggregations,
            recovery_seconds.alias("recovery_seconds"),
        )
    )
