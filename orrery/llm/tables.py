"""Helpers for reading corpus input tables and building row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

ROW_KEY = ["id_or_zero", "digest"]


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``conversations`` or ``benchmark`` from a folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def coalesce_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string, keeping its name."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def cast_id(column: str) -> Column:
    return col(column).cast("bigint").alias(column)


def row_digest() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish documents with null or duplicate ids.

    Duplicate rows have the same digest.
    """
    return xxhash64(cast_id("doc_id"), coalesce_to_empty("text")).alias("digest")


def to_row_keys(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert ``doc_id`` and ``digest`` to the non-null join key ``ROW_KEY``."""
    return df.select(
        coalesce("doc_id", lit(0)).alias("id_or_zero"), "digest", *extra_columns
    )


def wrap_with_row_key(documents: DataFrame) -> DataFrame:
    """Add ``ROW_KEY`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    wrapped_df = documents.select(
        cast_id("doc_id"), row_digest(), struct("*").alias("row")
    )
    return to_row_keys(wrapped_df, "row")
