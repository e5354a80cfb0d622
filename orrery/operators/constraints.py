"""Bulk constraint checks that return the violating rows instead of rejecting a statement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from orrery.functions.casts import strict_cast
from orrery.functions.clock import timestamp_ntz_literal, wall_clock
from orrery.functions.rules import Cases, any_of
from orrery.model import CLOCK, Field, Table


def default_value(column: Field, now: datetime | None) -> Column:
    value = (
        timestamp_ntz_literal(now or wall_clock())
        if column.default is CLOCK
        else lit(column.default)
    )
    return value.cast(column.type)


def conform_to_schema(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Cast rows to the table schema. Defaults fill missing columns, but never explicit nulls."""
    input_cols = set(df.columns)
    missing_fields = (
        column for column in table.fields if column.name not in input_cols
    )
    defaults = (
        default_value(column, now).alias(column.name) for column in missing_fields
    )
    return df.select("*", *defaults).selectExpr(table.casts)


def try_conform_to_schema(
    df: DataFrame,
    table: Table,
    validate_when: Mapping[str, Column],
    *extra_cols: Column,
) -> DataFrame:
    """Like :func:`conform_to_schema`, but values that cannot be cast become null.

    ``validate_when`` maps column names to predicates selecting the rows to validate. The first
    value in a row that fails validation is reported in ``bad_column``, with the original input in
    ``raw_value``. ``extra_cols`` are appended to the output.
    """
    input_types = {name.lower(): dtype for name, dtype in df.dtypes}
    output_cols = []
    errors = []
    for column in table.fields:
        name, raw = column.name, col(column.name)
        if name not in input_types:
            output_cols.append(default_value(column, None).alias(name))
        elif input_types[name] == column.type:
            output_cols.append(name)
        else:
            value = strict_cast(raw, input_types[name], column.type)
            output_cols.append(value.alias(name))
            is_malformed = (
                raw.isNotNull() & value.isNull() & validate_when.get(name, False)
            )
            errors.append(when(is_malformed, array(lit(name), raw.cast("string"))))
    error = coalesce(*errors, lit(None).cast("array<string>"))
    return df.select(
        *output_cols,
        error[0].alias("bad_column"),
        error[1].alias("raw_value"),
        *extra_cols,
    )


def find_violations(df: DataFrame, cases: Cases) -> DataFrame:
    """Return one row per input row and matching case, with the case's label in ``fault``.

    The filter is pushed down to the scan, so clean row groups are skipped using their statistics.
    """
    cases = list(cases)
    labels = array(*(when(condition, label) for label, condition in cases))
    invalid_df = df.filter(any_of(condition for _, condition in cases))
    return invalid_df.withColumn("fault", explode(labels)).filter("fault IS NOT NULL")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their row count in ``copies``."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return child_df.join(parent_df.select(*keys), list(keys), "left_anti")
