"""Skew-aware grouping, deduplication and pairing operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from orrery.operators.changes import union_all
from orrery.operators.lookup import Lookup
from orrery.sources.folders import checkpointed

Transform = Callable[[DataFrame], DataFrame]


def rows_per_key(tables: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Count rows per key across all tables in a single shuffle, with one count column per table.

    Without keys, returns a single row with each table's total row count.
    """
    tagged_df = union_all(
        df.select(*keys, lit(tag).alias("_table"))
        for tag, df in enumerate(tables.values())
    )
    counts = [
        count_if(col("_table") == tag).alias(name) for tag, name in enumerate(tables)
    ]
    return tagged_df.groupBy(*keys).agg(*counts)


def full_outer_join_by_key(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join DataFrames that have at most one row per key, using a single shuffle.

    Inputs may share a column as long as its values agree.
    """
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    agg_exprs = (
        expr(f"first({name}, true) AS {name}")
        for name in union_df.columns
        if name != key
    )
    return union_df.groupBy(key).agg(*agg_exprs)


def get_first_per_group(
    rows: DataFrame, keys: Sequence[Column | str], order: Column | str
) -> DataFrame:
    """Return the first row of each group according to ``order``.

    Spark keeps only the first row per group in each task before shuffling, so groups can be any
    size. Unlike an aggregation, this passes wide rows through without rebuilding them.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def oversized_groups(rows: DataFrame, keys: Sequence[str], limit: int) -> Lookup:
    """Return the groups with more than ``limit`` rows, with their row count in ``group_rows``."""
    counts_df = rows.groupBy(*keys).agg(count("*").alias("group_rows"))
    return Lookup(counts_df.filter(col("group_rows") > limit), keys)


def without_repeats(
    rows: DataFrame, keys: Sequence[Column | str], order: str
) -> DataFrame:
    """Deduplicate like :func:`get_first_per_group`, optimized for wide rows with few duplicates.

    Only the key hash is shuffled for unique rows. Falls back to shuffling all rows if there are
    too many duplicate hashes to broadcast.
    """
    hashed_df = rows.withColumn("_hash", xxhash64(*keys))
    duplicates = oversized_groups(hashed_df, ["_hash"], 1)
    if not duplicates.size:
        return rows
    if not duplicates.is_broadcast:
        return get_first_per_group(rows, keys, order)
    deduped_df = get_first_per_group(
        duplicates.matching(hashed_df, stored_keys=False), keys, order
    )
    return duplicates.others(hashed_df).unionByName(deduped_df).drop("_hash")


def transform_by_group_size(
    rows: DataFrame, keys: Sequence[str], limit: int, small: Transform, large: Transform
) -> DataFrame:
    """Apply ``small`` to groups of up to ``limit`` rows and ``large`` to the rest, then union them.

    ``small`` receives rows partitioned by the keys, so it can process whole groups without another
    shuffle. ``large`` receives rows without repartitioning and runs only if there are any.
    """
    oversized = oversized_groups(rows, keys, limit)
    result_df = small(oversized.others(rows).repartition(*keys))
    return (
        result_df.unionByName(large(oversized.matching(rows)))
        if oversized.size
        else result_df
    )


def build_block_pairs(
    rows: DataFrame, keys: Sequence[str], identity: str, size: int
) -> DataFrame:
    """Split each group into blocks of about ``size`` rows and emit every block pair once.

    Used for pairwise sums within a group. The result contains the keys and the ``left`` and
    ``right`` blocks as arrays of structs of the non-key columns. ``right`` is null when a block is
    paired with itself, which is the only row for a small group. The block pairs of a large group
    are shuffled independently to distribute them across all tasks.
    """
    oversized = oversized_groups(rows, keys, size)
    members = collect_list(struct(*(name for name in rows.columns if name not in keys)))
    null_right = when(lit(False), col("left")).alias("right")
    if not oversized.size:
        return rows.groupBy(*keys).agg(members.alias("left")).select("*", null_right)
    blocks_df = checkpointed(
        oversized.left_join(rows)
        .withColumn("_blocks", coalesce(ceil(col("group_rows") / size), lit(1)))
        .withColumn("_block", pmod(xxhash64(identity), "_blocks"))
        .groupBy(*keys, "_blocks", "_block")
        .agg(members.alias("left"))
    )
    self_pairs_df = blocks_df.select(*keys, "left", null_right)
    left_df = blocks_df.filter("_block < _blocks - 1").selectExpr(
        *keys,
        "_block AS _a",
        "explode(sequence(_block + 1, _blocks - 1)) AS _b",
        "left",
    )
    right_df = blocks_df.filter("_block > 0").selectExpr(
        *keys,
        "explode(sequence(0L, _block - 1)) AS _a",
        "_block AS _b",
        "left AS right",
    )
    cross_pairs_df = left_df.join(right_df.hint("merge"), [*keys, "_a", "_b"])
    return self_pairs_df.unionByName(cross_pairs_df.select(self_pairs_df.columns))


def member_pairs(meetings: DataFrame, identity: str) -> DataFrame:
    """Explode block pairs into one row per unordered pair of members ``a`` and ``b``."""
    keys = [name for name in meetings.columns if name not in ("left", "right")]
    return (
        meetings.selectExpr(
            *keys, "left", "right IS NULL AS alone", "nvl(right, left) AS right"
        )
        .select(*keys, "alone", "right", explode("left").alias("a"))
        .select(*keys, "alone", "a", explode("right").alias("b"))
        .filter(f"NOT alone OR a.{identity} < b.{identity}")
        .drop("alone")
    )
