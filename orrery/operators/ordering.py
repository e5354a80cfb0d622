"""Order-dependent computations that never put a whole table or a whole hot key in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    spark_partition_id,
)

from orrery.sources.folders import checkpointed

BLOCK_BITS = 14


def _fits_one_block(size: int | None) -> bool:
    return size is not None and size <= 1 << BLOCK_BITS


def split_into_batches(
    df: DataFrame, order: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Split rows into roughly equal batches by ascending ``order``, which must not be null."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = df.agg(percentile_approx(order, quantiles, 100)).first()[0] or [None]
    for lower, upper in pairwise([None, *bounds[:-1], None]):
        batch = df if lower is None else df.filter(order > lower)
        yield batch if upper is None else batch.filter(order <= upper)


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 1,
    size: int | None = None,
    keep: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Add consecutive row numbers by ``order``, which must have no ties.

    Rows are range-partitioned, sorted and checkpointed, so executor loss cannot renumber them.
    Only one count per partition is collected, to compute its offset. If ``size`` shows that the
    rows fit in one block, they are sorted in a single task instead.

    Every read of a checkpoint deserializes all of it. For large, wide data that is read
    selectively, pass ``folders.written`` as ``keep`` to materialize it as Parquet.
    """
    if _fits_one_block(size):
        sorted_df = df.repartition(1).sortWithinPartitions(*order)
        return sorted_df.withColumn(name, monotonically_increasing_id() + start)
    partitioned_df = keep(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    offsets = {}
    for index, first_row_id, size in sorted(partition_stats):
        offsets[index] = start - first_row_id
        start += size
    offsets_sql = ",".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    row_number = expr(f"_row + array({offsets_sql})[_range]")
    return partitioned_df.withColumn(name, row_number).drop("_range", "_row")


def block_ladder(positions: DataFrame, keys: Sequence[str], order: str) -> list[Column]:
    """Return block id expressions for an integer order column, from finest level to a single block.

    ``positions`` has one row per key and order value. Regardless of the value distribution, a
    first-level block holds at most ``2 ** BLOCK_BITS`` rows per key, and a higher-level block at
    most that many blocks of the level below. If no key has more rows than that, one level suffices.
    """
    key_stats = positions.groupBy(*keys).agg(
        count("*").alias("rows"), F.min(order).alias("low"), F.max(order).alias("high")
    )
    stats = key_stats.agg(F.max("rows"), F.min("low"), F.max("high")).first()
    max_rows_per_key, low, high = (value or 0 for value in stats)
    levels = [shiftright(order, BLOCK_BITS) - (low >> BLOCK_BITS)]
    last_block = (high >> BLOCK_BITS) - (low >> BLOCK_BITS)
    while last_block:
        levels.append(shiftright(levels[-1], BLOCK_BITS))
        last_block >>= BLOCK_BITS
    return levels if max_rows_per_key > 1 << BLOCK_BITS else levels[-1:]


def reduce_in_order(
    pieces: DataFrame,
    keys: Sequence[str],
    order: str,
    levels: Sequence[Column],
    boundary_exprs: Callable[[WindowSpec], Mapping[str, Column]],
    merge_exprs: Sequence[Column],
) -> DataFrame:
    """Tree-reduce each key's ordered partial aggregates to one row, one block level at a time.

    ``boundary_exprs`` builds columns that compare a row with the previous one. ``merge_exprs``
    aggregates the rows and those columns into one row with the input columns and minimum ``order``.
    """
    window = Window.partitionBy(*keys, "_block").orderBy(order)
    for block_id in levels:
        pieces = (
            pieces.withColumn("_block", block_id)
            .withColumns(boundary_exprs(window))
            .groupBy(*keys, "_block")
            .agg(F.min(order).alias(order), *merge_exprs)
        )
    return pieces.drop("_block")


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Sequence[str] = (),
    lasts: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Add ``preceding_<column>``: the running sum or last value over each key's preceding rows.

    The result is null on a key's first row. ``order`` must be unique within a key. Nulls are
    ignored. Windows are partitioned by block, and block totals carry over to later blocks.
    Block levels are computed first, unless ``size`` shows that all rows fit in one block.
    """
    block_aggs = {
        order: F.max(order),
        **{column: F.sum(column) for column in sums},
        **{
            name: expr(f"max_by({name}, nvl2({name}, {order}, NULL))") for name in lasts
        },
    }

    def prefix_scan(level_df: DataFrame, levels: Sequence[Column]) -> DataFrame:
        block_keys = [*keys, f"_block_{len(levels)}"]
        blocks = level_df.withColumn(block_keys[-1], levels[0])
        window = Window.partitionBy(*block_keys).orderBy(order)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        values = {
            **{column: F.sum(column).over(preceding_window) for column in sums},
            **{
                column: last(column, ignorenulls=True).over(preceding_window)
                for column in lasts
            },
        }
        if levels[1:]:
            totals = blocks.groupBy(*block_keys).agg(
                *(v.alias(name) for name, v in block_aggs.items())
            )
            carry_cols = [
                col(f"preceding_{name}").alias(f"_carry_{name}") for name in values
            ]
            blocks = blocks.join(
                prefix_scan(totals, levels[1:]).select(*block_keys, *carry_cols),
                block_keys,
            )
            for name, in_block in values.items():
                carry = col(f"_carry_{name}")
                values[name] = coalesce(
                    in_block + carry if name in sums else in_block, in_block, carry
                )
        return blocks.select(
            *level_df.columns,
            *(value.alias(f"preceding_{name}") for name, value in values.items()),
        )

    return prefix_scan(
        df, [lit(0)] if _fits_one_block(size) else block_ladder(df, keys, order)
    )
