"""Load insert calls into the run store and quarantine those that violate a constraint."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from orrery.functions import rules
from orrery.model import (
    BODIES,
    LOAD_RECORDS,
    RUN,
    RUN_STORE_TABLES,
    RUNS,
    SNAPSHOT,
    SNAPSHOTS,
    Field,
    Table,
    as_nullable,
)
from orrery.operators.constraints import try_conform_to_schema
from orrery.operators.groups import Transform, without_repeats
from orrery.operators.lookup import Lookup
from orrery.operators.ordering import add_row_numbers
from orrery.operators.summary import refresh_run_summary
from orrery.plans.ids import id_watermark_key, last_id
from orrery.plans.receipts import REASON, read_receipts_since
from orrery.session import run_concurrently
from orrery.sources.folders import written
from orrery.sources.store import (
    Transaction,
    Properties,
    Store,
    get_table_layout,
    open_store,
    standalone_table_path,
    create_scratch_store,
)
from orrery.sources.tables import read_validated_input
from orrery.sources.text_files import CORRUPT_RECORD_COLUMN, read_csv_input

NEW_RUN = "SIMULACAO"
NEW_SNAPSHOT = "RESULTADO"
NEW_BODY = "CORPO"
TARGETS = {NEW_RUN: RUNS, NEW_SNAPSHOT: SNAPSHOTS, NEW_BODY: BODIES}

# When a call's types differ from the declared schema, its raw input is also kept as JSON.
_AS_SENT = as_nullable(
    *(Field(name, "string") for name in ("bad_column", "raw_value", "raw_call"))
)
LOAD_QUARANTINE = Table(
    "load_quarantine", (*LOAD_RECORDS.fields, REASON, *_AS_SENT), key=LOAD_RECORDS.key
)
LOAD_RECEIPTS = Table(
    "load_receipts",
    (
        Field("id_carga", "bigint"),
        Field("tipo", "string"),
        REASON,
        *as_nullable(*SNAPSHOTS.fields, Field("id_corpo", "bigint")),
    ),
    key=LOAD_RECORDS.key,
)

# For each run created in a session: the call that created it and the previous highest run number.
CREATIONS = Table(
    "run_creations",
    (
        Field(RUN, "bigint"),
        Field("id_carga", "bigint"),
        *as_nullable(Field("previous_run", "bigint")),
    ),
    key=[RUN],
)

_UNNUMBERED = "without a number"


class LoadRejectedError(ValueError):
    """Raised when a strict (``flawless``) load contains calls that violate a constraint."""


def has_record_type(*kinds: str) -> Column:
    return col("tipo").isin(*kinds)


def _cast_load_records(calls: DataFrame) -> DataFrame:
    """Cast calls to the declared schema and add ``_AS_SENT``. Unused arguments are not checked."""
    used_when = {
        "id_carga": lit(True),
        **dict.fromkeys(RUNS.columns, has_record_type(NEW_RUN)),
        **dict.fromkeys(BODIES.columns, has_record_type(NEW_BODY)),
        **dict.fromkeys(SNAPSHOT, has_record_type(NEW_SNAPSHOT, NEW_BODY)),
    }
    needs_cast = any(
        LOAD_RECORDS.types.get(name, dtype) != dtype for name, dtype in calls.dtypes
    )
    raw_call = when(col("id_carga").isNull() | needs_cast, to_json(struct("*")))
    corrupt_record = (
        col(CORRUPT_RECORD_COLUMN)
        if CORRUPT_RECORD_COLUMN in calls.columns
        else lit(None)
    )
    typed = try_conform_to_schema(
        calls,
        LOAD_RECORDS,
        used_when,
        raw_call.alias("raw_call"),
        corrupt_record.alias("line"),
    )
    return typed.withColumn("raw_value", coalesce("raw_value", "line")).drop("line")


def _build_value_checks(table: Table) -> list[tuple[str, Column]]:
    """Build the row-level (reason, condition) checks for a table with an auto-generated key."""
    non_key_fields = [field for field in table.fields if field.name not in table.key]
    return [
        *rules.field_violation_conditions(non_key_fields),
        (rules.NOT_POSITIVE, rules.violates_any_check(table)),
    ]


def _build_created_runs(calls: DataFrame, store: Store) -> DataFrame:
    """Build the ``CREATIONS`` rows for the calls that will be accepted as new runs."""
    valid = calls.filter(
        has_record_type(NEW_RUN) & rules.first_match(_build_value_checks(RUNS)).isNull()
    )
    first_new_run = last_id(store, RUNS) + 1
    max_stored_run = store.read(RUNS).agg(F.max(RUN)).first()[0]
    previous_run = when(col(RUN) > first_new_run, col(RUN) - 1).otherwise(
        lit(max_stored_run)
    )
    created = add_row_numbers(
        valid.select("id_carga").distinct(), ["id_carga"], RUN, first_new_run
    )
    return created.withColumn("previous_run", previous_run)


def _run_exists() -> Column:
    """Return whether a call's run is already stored or was created by an earlier call."""
    return coalesce("run_stored", col("created_by") < col("id_carga"), lit(False))


def _build_snapshot_lookup(
    calls: DataFrame, store: Store, created: DataFrame
) -> Lookup:
    """Build a lookup of whether, and from which call, each referenced snapshot and its run exist.

    ``opened_by`` is the id of the call that creates the snapshot. Comparing call ids against it is
    equivalent to applying the calls sequentially.
    """
    snapshot_call_id = when(has_record_type(NEW_SNAPSHOT), col("id_carga")).alias(
        "id_carga"
    )
    known_runs = store.read(RUNS).select(RUN, lit(True).alias("run_stored"))
    known_runs = known_runs.unionByName(
        created.select(RUN, col("id_carga").alias("created_by")),
        allowMissingColumns=True,
    )
    first_call = F.min(when(_run_exists(), col("id_carga"))).alias("first_call")
    references = (
        calls.select(*SNAPSHOT, snapshot_call_id)
        .distinct()
        .join(known_runs, RUN, "left")
    )
    lookup = Lookup(
        references.groupBy(*SNAPSHOT, *known_runs.columns[1:]).agg(first_call), SNAPSHOT
    )
    snapshots = store.read(SNAPSHOTS, archived=True, within=lookup.may_hold)
    stored = lookup.matching(snapshots).distinct().withColumn("stored", lit(True))
    opened_by = when(col("stored").isNull(), col("first_call"))
    snapshot_state = lookup.rows.join(stored, SNAPSHOT, "left")
    return Lookup(
        snapshot_state.withColumn("opened_by", opened_by).drop("first_call"), SNAPSHOT
    )


def _validate_load_records(
    calls: DataFrame, store: Store, created: DataFrame | None
) -> DataFrame:
    """Deduplicate calls and add ``reason``: the first violated constraint, or null if accepted.

    A call can reference a run from the same delivery only if that run is in ``created``.
    """
    created = calls.limit(0) if created is None else created
    call_id = col("id_carga")
    opened_by = col("opened_by")
    snapshot_exists = coalesce("stored", opened_by < call_id, lit(False))
    snapshot_checks = [
        *rules.field_violation_conditions(SNAPSHOTS.fields),
        (rules.NO_PARENT, ~_run_exists()),
        (rules.DUPLICATE_KEY, ~opened_by.eqNullSafe(call_id)),
    ]
    body_checks = [*_build_value_checks(BODIES), (rules.NO_PARENT, ~snapshot_exists)]
    reason = (
        when(col("raw_value").isNotNull(), rules.MALFORMED)
        .when(call_id.isNull(), rules.NULL_VALUE)
        .when(has_record_type(NEW_BODY), rules.first_match(body_checks))
        .when(has_record_type(NEW_SNAPSHOT), rules.first_match(snapshot_checks))
        .when(has_record_type(NEW_RUN), rules.first_match(_build_value_checks(RUNS)))
        .otherwise(rules.UNKNOWN_TYPE)
    )
    dedup_keys = ["id_carga", when(call_id.isNull(), col("raw_call"))]
    deduplicated, snapshot_lookup = run_concurrently(
        store.spark,
        [
            partial(without_repeats, calls, dedup_keys, "id_carga"),
            partial(_build_snapshot_lookup, calls, store, created),
        ],
    )
    enriched = snapshot_lookup.left_join(deduplicated)
    return enriched.select(*calls.columns, reason.alias("reason"))


def _with_new_ids(
    validated: DataFrame, store: Store, keep: Transform
) -> tuple[DataFrame, dict[str | None, int], Properties]:
    """Assign the next available ids to accepted runs and bodies, in call order.

    Also returns the number of accepted calls per record type, with rejected calls under ``None``,
    and the updated id watermarks for the store.
    """
    # Number all record types in one pass, then offset each type's contiguous range to its ids.
    type_order = array_position(lit(list(TARGETS)), col("accepted_as"))
    ranked = validated.withColumn("kind_order", type_order)
    validated = add_row_numbers(
        ranked, ["kind_order", "id_carga"], "position", keep=keep
    ).drop("kind_order")
    ranges = validated.groupBy("accepted_as").agg(F.min("position"), F.count("*"))
    last_id_tasks = [partial(last_id, store, table) for table in (RUNS, BODIES)]
    ranges, last_run_id, last_body_id = run_concurrently(
        store.spark, [ranges.collect, *last_id_tasks]
    )
    starts = {kind: start for kind, start, _ in ranges}
    counts = {kind: count for kind, _, count in ranges}

    def generate_ids(max_id: int, kind: str) -> Column:
        offset = max_id + 1 - starts.get(kind, 1)
        return when(col("accepted_as") == kind, col("position") + offset)

    id_columns = {
        RUN: coalesce(generate_ids(last_run_id, NEW_RUN), RUN),
        "id_corpo": generate_ids(last_body_id, NEW_BODY),
    }
    watermarks = {id_watermark_key(BODIES): last_body_id + counts.get(NEW_BODY, 0)}
    return validated.withColumns(id_columns).drop("position"), counts, watermarks


def load_calls(
    calls: DataFrame,
    run_store: str,
    flawless: bool = False,
    session: bool = False,
    keep: Transform = written,
) -> DataFrame:
    """Apply calls in id order and commit them as a single store version.

    Unused columns may be omitted, and any column may be a string: a value that cannot be cast
    rejects only its own call. Returns the calls not processed before, each with its rejection
    ``reason`` or its assigned ``num_simulacao`` or ``id_corpo``. With ``flawless``, any rejected
    call raises :class:`LoadRejectedError` and nothing is committed. With ``session``, a call may
    reference a run created earlier in the same batch, and new runs are recorded in ``CREATIONS``.
    ``keep`` materializes the result, by default until the application ends; long-running loops
    should pass the transform from ``folders.written_for_now``.
    """
    store = open_store(calls.sparkSession, run_store)
    calls = _cast_load_records(calls)
    new_calls = calls.join(
        read_receipts_since(store, LOAD_RECEIPTS, calls), "id_carga", "left_anti"
    )
    created = _build_created_runs(new_calls, store) if session else None
    kind = expr(
        f"if(id_carga IS NULL, '{_UNNUMBERED}', if(reason IS NULL, tipo, NULL))"
    )
    raw_call = when(col("reason").isNotNull(), col("raw_call"))
    validated = _validate_load_records(new_calls, store, created).withColumns(
        {"accepted_as": kind, "raw_call": raw_call}
    )
    validated, counts, watermarks = _with_new_ids(validated, store, keep)
    if flawless and (
        rejected_count := sum(counts[kind] for kind in counts.keys() - TARGETS)
    ):
        raise LoadRejectedError(f"{rejected_count} calls break a constraint")
    if counts:
        transaction = Transaction(store, watermarks)
        for kind in counts:
            table = TARGETS.get(kind, LOAD_QUARANTINE)
            rows = validated.filter(col("accepted_as").eqNullSafe(kind))
            if kind == _UNNUMBERED:
                # Calls without an id have no receipt, so reruns deduplicate them on the raw JSON.
                quarantined = store.read(table).filter("id_carga IS NULL")
                rows = rows.join(quarantined, "raw_call", "left_anti")
            transaction.append(
                table, get_table_layout(store.marks, table).gathered(rows)
            )
        if session and NEW_RUN in counts:
            transaction.append(CREATIONS, created)
        transaction.append(LOAD_RECEIPTS, validated.filter("id_carga IS NOT NULL"))
        refresh_run_summary(transaction, validated.filter("reason IS NULL")).publish()
    return validated.drop("accepted_as")


def load_delivery(
    spark: SparkSession, delivery: str, run_store: str, flawless: bool = False
) -> DataFrame:
    """Load a folder of insert calls into the run store and return the quarantined calls.

    Raises :class:`SchemaMismatch` listing every file with a missing or mistyped column. In that
    case nothing is committed or marked as processed, so the corrected folder loads in full.
    """
    return _select_quarantine_rows(
        load_calls(
            read_validated_input(spark, delivery, LOAD_RECORDS), run_store, flawless
        )
    )


def load_text_delivery(
    spark: SparkSession, delivery: str, run_store: str, flawless: bool = False
) -> DataFrame:
    """Load a folder of CSV calls and return the quarantined calls with their raw input."""
    return _select_quarantine_rows(
        load_calls(read_csv_input(spark, delivery, LOAD_RECORDS), run_store, flawless)
    )


def _select_quarantine_rows(loaded: DataFrame) -> DataFrame:
    return loaded.filter(col("reason").isNotNull()).select(LOAD_QUARANTINE.columns)


def accepted(kind: str) -> Column:
    """Return whether a validated call or receipt has the given record type and was accepted."""
    return has_record_type(kind) & col("reason").isNull()


def _dry_run(spark: SparkSession, folder: str, *kinds: str) -> tuple[DataFrame, Store]:
    root = create_scratch_store(
        spark, folder, {RUNS, *(TARGETS[kind] for kind in kinds)}
    )
    calls = read_validated_input(
        spark, standalone_table_path(folder, LOAD_RECORDS), LOAD_RECORDS
    )
    return load_calls(calls.filter(has_record_type(*kinds)), root), open_store(
        spark, root
    )


def load_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a full delivery and return each quarantined call with its rejection reason."""
    root = create_scratch_store(spark, folder, RUN_STORE_TABLES)
    load_delivery(spark, standalone_table_path(folder, LOAD_RECORDS), root)
    return (
        open_store(spark, root)
        .read(LOAD_QUARANTINE)
        .select("id_carga", "tipo", "reason")
    )


def load_simulations(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the calls that create runs and return each accepted call with its new run number."""
    loaded, _ = _dry_run(spark, folder, NEW_RUN)
    return loaded.filter(accepted(NEW_RUN)).select("id_carga", *RUNS.columns)


def load_results(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the snapshot inserts and return all snapshots, with the call id for new ones."""
    loaded, store = _dry_run(spark, folder, NEW_SNAPSHOT)
    new_snapshots = loaded.filter(accepted(NEW_SNAPSHOT)).select(*SNAPSHOT, "id_carga")
    return store.read(SNAPSHOTS).join(new_snapshots, SNAPSHOT, "left")


def load_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the snapshot and body inserts and return each accepted body with its new id."""
    loaded, _ = _dry_run(spark, folder, NEW_SNAPSHOT, NEW_BODY)
    return loaded.filter(accepted(NEW_BODY)).select("id_carga", *BODIES.columns)
