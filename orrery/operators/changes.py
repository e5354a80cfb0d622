"""Row-level upserts, updates and deletes as transformations, since Parquet files are immutable."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from orrery.operators.lookup import Lookup


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def incoming_col(column: str) -> Column:
    """Reference a column of the incoming row in an :func:`upsert` assignment."""
    return col("_incoming")[column]


def upsert(
    stored: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    on_match: Mapping[str, Column],
) -> DataFrame:
    """Insert rows with new keys and update only the ``on_match`` columns for existing keys.

    Assignments reference stored values by name and incoming values through :func:`incoming_col`.
    Null values are assigned like any other value. Keys must be unique on each side.
    """
    value_cols = [column for column in stored.columns if column not in keys]
    incoming_df = new.select(*keys, struct(*value_cols).alias("_incoming"))
    joined_df = stored.withColumn("_stored", lit(True)).join(
        incoming_df, list(keys), "full"
    )
    merged_cols = {
        column: when(col("_stored").isNull(), incoming_col(column))
        .when(col("_incoming").isNotNull(), on_match.get(column, col(column)))
        .otherwise(col(column))
        for column in value_cols
    }
    return joined_df.withColumns(merged_cols).select(stored.columns)


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true. All assignments read the pre-update values."""
    return rows.withColumns(
        {
            column: when(condition, value).otherwise(col(column))
            for column, value in assignments.items()
        }
    )


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true. Rows where it evaluates to null are kept."""
    return rows.filter(~condition.eqNullSafe(True))


def replace_by_key(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key in ``new``, replace all stored rows with the new rows."""
    unmatched_df = stored.join(new.select(*keys), list(keys), "left_anti")
    return unmatched_df.unionByName(new.select(stored.columns)).select(stored.columns)


def rekey(
    rows: DataFrame, mapping: Lookup, replacements: Mapping[str, str]
) -> DataFrame:
    """Remap the keys of matching rows. ``replacements`` maps key columns to ``mapping`` columns."""
    remapped_keys = {
        key: coalesce(new_key, key) for key, new_key in replacements.items()
    }
    return mapping.left_join(rows).withColumns(remapped_keys).select(rows.columns)
