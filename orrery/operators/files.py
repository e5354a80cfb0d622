"""File-level copy-on-write updates and compaction helpers for stored tables."""

from __future__ import annotations

import math
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orrery.model import Table
from orrery.operators.groups import Transform, oversized_groups
from orrery.operators.lookup import Lookup
from orrery.sources.footers import plain_path
from orrery.sources.layout import read_paths
from orrery.sources.metrics import compute_metrics
from orrery.sources.store import Transaction, Store

TARGET_FILE_BYTES = 256 << 20
SMALL_FILE_BYTES = 16 << 20
# Target decoded size of the rows sorted by a single task.
SORT_BYTES = 128 << 20
MAX_ROWS_KEPT_TOGETHER = 10_000

_A_FEW_FILES = 8
_LEAST_FILE_BYTES = 1 << 20
_WORD_BYTES = 8


def list_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the ``path`` and ``length`` of every data file without reading its contents."""
    if not paths:
        return spark.sql("SELECT '' AS path, 0L AS length LIMIT 0")
    return spark.read.format("binaryFile").load(paths).select("path", "length")


def _detach_touched_files(change: Transaction, table: Table, keys: Lookup) -> list[str]:
    """Detach the files containing any of the keys from the table and return their paths."""
    store = change.store
    if not (keys.size and (paths := store.locations(table, within=keys.may_hold))):
        return []
    file_keys_df = read_paths(store.spark, table, paths).select(
        *keys.keys, "_metadata.file_path"
    )
    if keys.is_spelled_out:
        matched_df = keys.near(file_keys_df)
    else:
        matched_df = keys.matching(
            file_keys_df if keys.is_broadcast else file_keys_df.distinct()
        )
    touched_paths = set(
        map(plain_path, *compute_metrics(matched_df, "collect_set(file_path)"))
    )
    if touched_paths:
        change.keep_only(table, _list_paths_excluding(store, table, touched_paths))
    return sorted(touched_paths)


def rewrite_touched(
    change: Transaction, table: Table, keys: Lookup, edit: Transform
) -> DataFrame:
    """Apply ``edit`` to the files containing any of the keys, leaving other files unchanged.

    Returns the original rows of the rewritten files. Files are sorted by run, so changing a few
    runs rewrites only a few files. Only file paths are collected to the driver.
    """
    touched_paths = _detach_touched_files(change, table, keys)
    original_df = read_paths(change.store.spark, table, touched_paths)
    if touched_paths:
        change.append(table, edit(original_df))
    return original_df


def merge_touched_files(
    change: Transaction, table: Table, keys: Lookup, merge: Transform
) -> None:
    """Like :func:`rewrite_touched`, but ``merge`` can also insert keys not found in any file."""
    if keys.size:
        touched_paths = _detach_touched_files(change, table, keys)
        change.append(
            table, merge(read_paths(change.store.spark, table, touched_paths))
        )


def replace_in_touched_files(
    change: Transaction, table: Table, keys: Lookup, new_df: DataFrame
) -> Transaction:
    """Replace the rows matching the keys with ``new_df``, rewriting only the affected files."""
    merge_touched_files(
        change, table, keys, lambda df: keys.others(df).unionByName(new_df)
    )
    return change


def _list_paths_excluding(
    store: Store, table: Table, excluded_paths: set[str]
) -> list[str]:
    """List the table's paths minus ``excluded_paths``, expanding affected folders into files."""
    locations = set(store.locations(table))
    affected_dirs = {dirname(path) for path in excluded_paths - locations}
    if not affected_dirs <= locations:
        raise ValueError(
            f"{table.name} has files in nested folders; publish it as a store first"
        )
    siblings = set(
        map(
            plain_path,
            read_paths(store.spark, table, sorted(affected_dirs)).inputFiles(),
        )
    )
    return sorted((locations - affected_dirs | siblings) - excluded_paths)


def _get_stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    return compute_metrics(list_data_files(spark, paths), "sum(length)")[0] or 0


def _file_count_for_bytes(total_bytes: int, file_bytes: int) -> int:
    return max(
        1,
        math.ceil(total_bytes / file_bytes),
        min(_A_FEW_FILES, total_bytes // _LEAST_FILE_BYTES),
    )


def estimate_file_count(
    spark: SparkSession, paths: list[str], file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Estimate how many files of about ``file_bytes`` are needed for the data at ``paths``.

    A small table is split into a few smaller files instead, which parallelizes the write with
    negligible read overhead.
    """
    return _file_count_for_bytes(_get_stored_bytes(spark, paths), file_bytes)


def estimate_sorted_file_count(
    spark: SparkSession,
    table: Table,
    paths: list[str],
    file_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Like :func:`estimate_file_count`, for files that are each sorted by a single task.

    Tasks fetch and sort decoded rows, which are several times larger than in Parquet. Each file is
    therefore limited to ``SORT_BYTES`` of decoded data, unless that would bring it close to the
    small-file threshold at which the next routine compaction would rewrite it.
    """
    total_bytes = _get_stored_bytes(spark, paths)
    min_files = _file_count_for_bytes(total_bytes, file_bytes)
    max_files = total_bytes // (2 * SMALL_FILE_BYTES)
    if max_files <= min_files:
        return min_files
    string_sizes = (
        f"nvl(octet_length({field.name}), 0)"
        for field in table.fields
        if field.type == "string"
    )
    row_size_sql = " + ".join(
        [f"{_WORD_BYTES * (len(table.fields) + 1)}L", *string_sizes]
    )
    decoded_bytes = (
        read_paths(spark, table, paths).selectExpr(f"sum({row_size_sql})").first()[0]
        or 0
    )
    return max(min_files, min(max_files, math.ceil(decoded_bytes / SORT_BYTES)))


def repartition_by_layout(
    df: DataFrame, table: Table, num_files: int, sized_on: DataFrame | None = None
) -> DataFrame:
    """Range-partition rows by the table's layout, with one partition per output file.

    Rows with the same parent key share a file, unless the group is large enough to cause skew.
    Oversized groups span consecutive files in key order. If ``df`` comes from a join, pass the
    base table as ``sized_on`` to compute group sizes from it instead.
    """
    if num_files == 1 or table.parent is None:
        return df.repartitionByRange(num_files, *table.layout)
    parent_key = table.parent.key
    sizing_df = df if sized_on is None else sized_on
    oversized = oversized_groups(sizing_df, parent_key, MAX_ROWS_KEPT_TOGETHER)
    if not oversized.size:
        return df.repartitionByRange(num_files, *parent_key)
    split_key = when(col("group_rows").isNotNull(), col(table.key[-1]))
    partitioned_df = oversized.left_join(df).repartitionByRange(
        num_files, *parent_key, split_key
    )
    return partitioned_df.select(df.columns)
