"""Read and write UTF-8 CSV files with a header row.

An empty field is null, and ``""`` is the empty string. Quoted fields may contain line breaks and
escape quotes by doubling them. Whitespace is not trimmed. Because records may span lines, files are
not splittable and each is read by a single task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orrery.model import Table
from orrery.sources.folders import written

CORRUPT_RECORD_COLUMN = "broken_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder as CSV that round-trips every value."""
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    string_df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv_input(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table's columns as raw strings, parsed once and materialized in the shared folder.

    A header mismatch fails the job. A record with too few or too many fields keeps only its key,
    since its other values may be misaligned. The raw record is kept in ``CORRUPT_RECORD_COLUMN``.
    """
    schema = ", ".join(
        f"{name} string" for name in (*table.columns, CORRUPT_RECORD_COLUMN)
    )
    # Spark also reads "" as null unless nullValue is set to something else.
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, enforceSchema=False
    )
    df = reader.csv(
        str(path),
        schema,
        multiLine=True,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    is_well_formed = col(CORRUPT_RECORD_COLUMN).isNull()
    non_key_columns = set(table.columns) - set(table.key)
    return written(
        df.withColumns(
            {name: when(is_well_formed, col(name)) for name in non_key_columns}
        )
    )
