"""Cascading deletes and key updates across related tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from orrery.functions.rules import NULL_VALUE, first_match
from orrery.model import (
    REQUESTS,
    RUN,
    RUN_STORE_TABLES,
    RUNS,
    SUMMARY_SOURCE_TABLES,
    Field,
    Table,
    get_table_and_descendants,
    as_nullable,
)
from orrery.operators.changes import rekey, union_all
from orrery.operators.files import rewrite_touched
from orrery.operators.groups import Transform, oversized_groups, rows_per_key
from orrery.operators.lookup import Lookup
from orrery.operators.summary import refresh_run_summary
from orrery.plans.ids import retire_ids
from orrery.plans.receipts import REASON
from orrery.session import run_concurrently
from orrery.sources.folders import checkpointed
from orrery.sources.store import (
    Transaction,
    Store,
    open_store,
    standalone_table_path,
    create_scratch_store,
)
from orrery.sources.tables import read_validated_input

DELETE_REQUEST = "EXCLUIR"
RENUMBER_REQUEST = "RENUMERAR"
NEW_NUMBER = "novo_num_simulacao"

REFUSED_RENUMBERINGS = Table(
    "refused_renumberings",
    (*as_nullable(Field(RUN, "bigint"), Field(NEW_NUMBER, "bigint")), REASON),
    key=[RUN, NEW_NUMBER],
)


def edit_cascading(
    change: Transaction, table: Table, keys: Lookup, transform: Transform
) -> Transaction:
    """Rewrite files containing ``keys`` in a table and its descendants, and prevent ID reuse."""
    rewrite_tasks = [
        partial(rewrite_touched, change, target, keys, transform)
        for target in get_table_and_descendants(table)
    ]
    retire_id_tasks = [
        partial(retire_ids, change, target)
        for target in get_table_and_descendants(table)
    ]
    run_concurrently(change.store.spark, rewrite_tasks + retire_id_tasks)
    return change


def delete_cascading(store: Store, table: Table, keys: DataFrame) -> Store:
    """Delete the rows matching ``keys`` and all their descendants in a single commit.

    Keys not in the table are ignored. Descendants are matched directly on the key, so they are
    deleted even if an intermediate parent row is missing.
    """
    requested_keys = Lookup(keys.select(table.key).distinct(), table.key)
    matched_rows = requested_keys.matching(
        store.read(table, within=requested_keys.may_hold)
    )
    delete_keys = Lookup(matched_rows.select(table.key), table.key)
    if not delete_keys.size:
        return store
    transaction = edit_cascading(
        Transaction(store), table, delete_keys, delete_keys.others
    )
    return (
        refresh_run_summary(transaction, matched_rows)
        if table in SUMMARY_SOURCE_TABLES
        else transaction
    ).publish()


def delete_requested(spark: SparkSession, requests: str, run_store: str) -> DataFrame:
    """Apply a folder's delete requests to the run store and return row counts per table."""
    delete_requests = read_validated_input(spark, requests, REQUESTS).filter(
        col("operacao") == DELETE_REQUEST
    )
    store_before = open_store(spark, run_store)
    store_after = delete_cascading(store_before, RUNS, delete_requests)

    def build_table_report(table: Table) -> DataFrame:
        rows_before = store_before.read(table).select(count("*")).scalar()
        remaining = store_after.read(table).agg(
            count("*").alias("rows_left"), count_distinct(RUN).alias("runs_left")
        )
        deleted = (rows_before - col("rows_left")).alias("rows_deleted")
        return remaining.select(
            lit(table.name).alias("table_name"), deleted, *remaining.columns
        )

    return union_all(map(build_table_report, RUN_STORE_TABLES))


def validate_renumbering(
    pairs: DataFrame, runs: DataFrame, used_numbers: DataFrame
) -> DataFrame:
    """Add a rejection ``reason`` to each distinct pair of old and new run numbers; null if valid.

    All pairs that conflict on a number are rejected, so the result is independent of request order.
    """
    pairs = checkpointed(pairs.select(RUN, NEW_NUMBER).distinct())
    non_null_pairs = pairs.dropna()
    duplicate_old_numbers, duplicate_new_numbers = run_concurrently(
        pairs.sparkSession,
        [
            partial(oversized_groups, non_null_pairs, [column], 1)
            for column in (RUN, NEW_NUMBER)
        ],
    )
    taken_numbers = used_numbers.select(
        col(RUN).alias(NEW_NUMBER), lit(True).alias("taken")
    ).distinct()
    enriched = duplicate_old_numbers.left_join(pairs).withColumnRenamed(
        "group_rows", "old_uses"
    )
    enriched = duplicate_new_numbers.left_join(enriched).withColumnRenamed(
        "group_rows", "new_uses"
    )
    enriched = Lookup(taken_numbers, [NEW_NUMBER]).left_join(enriched)
    enriched = enriched.join(runs.select(RUN, lit(True).alias("known")), RUN, "left")
    reason = first_match(
        [
            (NULL_VALUE, col(RUN).isNull() | col(NEW_NUMBER).isNull()),
            ("UNKNOWN_RUN", col("known").isNull()),
            ("NUMBER_TAKEN", col("taken")),
            ("SEVERAL_NEW_NUMBERS", col("old_uses") > 1),
            ("NUMBER_SHARED", col("new_uses") > 1),
        ]
    )
    return enriched.select(RUN, NEW_NUMBER, reason.alias("reason"))


def renumber_cascading(store: Store, table: Table, pairs: DataFrame) -> DataFrame:
    """Renumber runs in a store's runs table and all its descendants in a single commit.

    Returns every distinct pair with its rejection reason, or null. Rejections are also persisted.
    """
    used_numbers = union_all(
        store.read(target).select(RUN) for target in get_table_and_descendants(table)
    )
    validated = checkpointed(
        validate_renumbering(pairs, store.read(table), used_numbers)
    )
    mapping = Lookup(validated.filter(col("reason").isNull()).drop("reason"), [RUN])
    transform = partial(rekey, mapping=mapping, replacements={RUN: NEW_NUMBER})
    transaction = edit_cascading(Transaction(store), table, mapping, transform)
    refresh_run_summary(
        transaction, mapping.rows.select(RUN).union(mapping.rows.select(NEW_NUMBER))
    )
    transaction.append(
        REFUSED_RENUMBERINGS, validated.filter(col("reason").isNotNull())
    ).publish()
    return validated


def renumber_requested(spark: SparkSession, requests: str, run_store: str) -> DataFrame:
    """Apply a folder's renumber requests to the run store and return each pair's outcome."""
    renumber_requests = read_validated_input(spark, requests, REQUESTS).filter(
        col("operacao") == RENUMBER_REQUEST
    )
    return renumber_cascading(open_store(spark, run_store), RUNS, renumber_requests)


def cascade_delete_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the delete requests and return deleted and remaining counts per run store table."""
    run_store = create_scratch_store(spark, folder, RUN_STORE_TABLES)
    return delete_requested(spark, standalone_table_path(folder, REQUESTS), run_store)


def cascade_renumber_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the renumber requests and return each run's resulting row counts and old number."""
    run_store = create_scratch_store(spark, folder, RUN_STORE_TABLES)
    validated = renumber_requested(
        spark, standalone_table_path(folder, REQUESTS), run_store
    )
    applied = validated.filter(col("reason").isNull()).select(
        col(NEW_NUMBER).alias(RUN), col(RUN).alias("old_number")
    )
    count_columns = ("headers", "snapshots", "bodies", "ledger_rows")
    counts = rows_per_key(
        dict(
            zip(count_columns, map(open_store(spark, run_store).read, RUN_STORE_TABLES))
        ),
        RUN,
    )
    return counts.join(applied, RUN, "left").select(RUN, "old_number", *count_columns)
