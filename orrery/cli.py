"""Command-line interface with one subcommand per job or report, exposing its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from orrery.functions.clock import wall_clock
from orrery.learning import anomalies, calibration, classes, prediction, similarity
from orrery.model import (
    BODIES,
    LOAD_RECORDS,
    REQUESTS,
    REVIEW_STORE_TABLES,
    RUN,
    RUN_STORE_TABLES,
    RUN_SUMMARY,
    RUNS,
)
from orrery.physics import encounters, orbits, stability, totals, trajectories
from orrery.plans import (
    arranging,
    cascades,
    cycles,
    export,
    export_dry_runs,
    ingest,
    loading,
    migration,
    publishing,
    purge,
    queue,
    rating,
    reclaim,
    repairs,
    store_drills,
    upkeep,
)
from orrery.reports import (
    audits,
    ledger,
    monitoring,
    raters,
    retention,
    review,
    snapshots,
)
from orrery.session import build_session
from orrery.sources.store import open_store, retry_on_conflict
from orrery.streaming import jobs, monitors
from orrery.streaming.feeds import read_file_stream

_QUERY_MODULES = (
    *(snapshots, ledger, review, retention, monitoring, audits, raters),
    *(totals, orbits, encounters, trajectories, stability),
    *(calibration, similarity, prediction, classes, anomalies),
    *(
        loading,
        export_dry_runs,
        rating,
        purge,
        cascades,
        upkeep,
        repairs,
        cycles,
        publishing,
    ),
    *(ingest, queue, store_drills, jobs, monitors),
)

_STORED_TABLES = {
    table.name: table
    for table in (
        *RUN_STORE_TABLES,
        *REVIEW_STORE_TABLES,
        RUN_SUMMARY,
        migration.IMPORT_QUARANTINE,
        loading.LOAD_RECEIPTS,
        loading.LOAD_QUARANTINE,
        rating.RATING_RECEIPTS,
        rating.RATING_QUARANTINE,
        cascades.REFUSED_RENUMBERINGS,
        purge.PROTECTED_PURGE_LOG,
        *repairs.REPAIR_QUARANTINES.values(),
        queue.ANSWERS,
        jobs.HEADER_QUARANTINE,
        monitors.RUN_PROGRESS,
        monitors.THROUGHPUT,
    )
}


def sql(
    spark: SparkSession,
    source: str,
    query: str,
    now: datetime,
    camel_case: bool = False,
) -> DataFrame:
    """Run a SQL query over the ten tables and five views."""
    publishing.register_views(spark, source, now, camel_case)
    return spark.sql(query)


def show_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Read any table in a store, such as a quarantine table."""
    return open_store(spark, store).read(_STORED_TABLES[table])


def compact(
    spark: SparkSession, store: str, table: str, small_only: bool = False
) -> None:
    """Compact a table into fewer, larger files."""
    upkeep.compact_table(
        open_store(spark, store), _STORED_TABLES[table], small_only=small_only
    )


def update(
    spark: SparkSession, store: str, table: str, where: str, assign: Sequence[str]
) -> None:
    """Update rows matching a SQL predicate. Each assignment has the form column=expression."""
    pairs = (assignment.split("=", 1) for assignment in assign)
    values = {column.strip(): expr(expression) for column, expression in pairs}
    repairs.update_rows(
        open_store(spark, store), _STORED_TABLES[table], expr(where), values
    )


def delete_where(spark: SparkSession, store: str, table: str, where: str) -> None:
    """Delete rows matching a SQL predicate, cascading to all rows that reference them."""
    repairs.delete_rows(open_store(spark, store), _STORED_TABLES[table], expr(where))


def follow_calls(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    run_store: str,
    every: str | None = None,
) -> None:
    """Load snapshots and bodies from a file stream of load records."""
    records = read_file_stream(spark, inbox, LOAD_RECORDS)
    jobs.start_loading(records, checkpoint, run_store, every).awaitTermination()


def follow_sessions(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    run_store: str,
    review_store: str,
    now: datetime,
    every: str | None = None,
) -> None:
    """Create, load and export runs from a file stream of load records.

    With --every, the current time is used instead of --now.
    """
    records = read_file_stream(spark, inbox, LOAD_RECORDS)
    clock = wall_clock if every else lambda: now
    query = jobs.start_ingesting(
        records, checkpoint, run_store, review_store, clock, every
    )
    query.awaitTermination()


def follow_runs(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    run_store: str,
    review_store: str,
    every: str | None = None,
) -> None:
    """Export the predecessor of each run in a file stream of run headers."""
    headers = read_file_stream(spark, inbox, RUNS)
    query = jobs.start_exporting(
        headers, checkpoint, run_store, review_store, every=every
    )
    query.awaitTermination()


def follow_ratings(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    review_store: str,
    every: str | None = None,
) -> None:
    """Apply ratings from a file stream of requests."""
    requests = read_file_stream(spark, inbox, REQUESTS)
    jobs.start_rating(
        requests, checkpoint, review_store, every=every
    ).awaitTermination()


def follow_throughput(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    counts: str,
    every: str | None = None,
) -> DataFrame:
    """Count incoming load records by hour and record type."""
    records = read_file_stream(spark, inbox, LOAD_RECORDS)
    monitors.start_throughput(records, checkpoint, counts, every).awaitTermination()
    return monitors.read_throughput(spark, counts)


def follow_progress(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    store: str,
    every: str | None = None,
) -> DataFrame:
    """Track the progress of each run from a file stream of body states."""
    states = read_file_stream(spark, inbox, BODIES)
    monitors.start_progress(states, checkpoint, store, every).awaitTermination()
    return open_store(spark, store).read(monitors.RUN_PROGRESS)


JOBS = {
    "publish": publishing.publish,
    "import-sql": migration.import_scripts,
    "dump-sql": migration.write_scripts,
    "load": loading.load_delivery,
    "load-text": loading.load_text_delivery,
    "ingest": ingest.ingest_delivery,
    "export": export.export_runs,
    "export-new": export.export_predecessors,
    "export-waiting": export.export_waiting,
    "retry": export.retry_failed,
    "catch-up": cycles.catch_up,
    "rate": rating.rate_delivery,
    "purge": purge.purge,
    "nightly": cycles.run_nightly,
    "delete": cascades.delete_requested,
    "renumber": cascades.renumber_requested,
    "work-off": queue.work_off,
    "update": update,
    "delete-where": delete_where,
    "refresh": repairs.refresh_copies,
    "reset-and-retry": repairs.reset_and_retry,
    "repair": repairs.repair,
    "archive": upkeep.archive_settled,
    "restore": upkeep.restore_archived,
    "restore-requested": upkeep.restore_requested,
    "backfill": upkeep.backfill_physics,
    "compact": compact,
    "lay-out": arranging.lay_out,
    "summarise": arranging.summarise,
    "superseded": upkeep.superseded_files,
    "clean-up": reclaim.clean_up,
    "follow-calls": follow_calls,
    "follow-sessions": follow_sessions,
    "follow-runs": follow_runs,
    "follow-ratings": follow_ratings,
    "follow-throughput": follow_throughput,
    "follow-progress": follow_progress,
    "table": show_table,
    "sql": sql,
}


def _is_query_function(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    reads_tables = list(signature.parameters)[1:2] in (["source"], ["folder"])
    return reads_tables and signature.return_annotation is DataFrame


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover reports and dry runs: public functions that map a source or folder to a DataFrame."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if _is_query_function(function)
    }


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    types = {parameter.annotation, *typing.get_args(parameter.annotation)}
    if datetime in types:
        return {
            "type": datetime.fromisoformat,
            "default": wall_clock(),
            "help": "default: UTC now",
        }
    if bool in types:
        return {"action": "store_true"}
    kwargs = {
        "required": parameter.default is parameter.empty,
        "default": argparse.SUPPRESS,
    }
    if parameter.name == "table":
        return {**kwargs, "choices": _STORED_TABLES}
    if DataFrame in types:
        return {**kwargs, "type": int, "nargs": "+", "help": "run numbers"}
    if typing.get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    return {
        **kwargs,
        "type": next((type_ for type_ in (int, float) if type_ in types), str),
    }


def _add_command(subparsers, name: str, function: Callable) -> None:
    doc = inspect.getdoc(function)
    parser = subparsers.add_parser(name, help=doc.partition("\n")[0], description=doc)
    parser.set_defaults(function=function)
    for parameter in list(
        inspect.signature(function, eval_str=True).parameters.values()
    )[1:]:
        # ``marks`` passes progress between jobs, so it is not exposed as a CLI option.
        if parameter.name != "marks":
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(flag, **_argparse_kwargs(parameter))
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orrery", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a report, or a job as a dry run."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, function in queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function, output_path, num_rows = (
        options.pop(name) for name in ("function", "output", "show")
    )
    spark = build_session()
    if "runs" in options:
        run_ids = lit(options["runs"]).cast("array<bigint>")
        options["runs"] = spark.range(1).select(explode(run_ids).alias(RUN))
    result = retry_on_conflict(function, spark, **options)
    if result is None:
        return
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
