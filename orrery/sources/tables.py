"""Read tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orrery.model import RUN, RUN_SUMMARY, Table
from orrery.sources.footers import (
    SchemaMismatch,
    validate_file_schemas,
    find_schema_violations,
)
from orrery.sources.layout import read_paths
from orrery.sources.store import (
    KeyRangePredicate,
    is_standalone_table,
    key_range_predicate,
    standalone_table_path,
    scan_stores,
    find_stores,
)

# A folder of tables, a store, a folder containing both stores, or DataFrames keyed by table name.
# DataFrames, from JDBC for example, are cast to the declared types.
Source = str | Mapping[str, DataFrame]


def _scan_standalone_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table, checking only for missing columns since Spark rejects incompatible types."""
    df = read_paths(spark, table, [standalone_table_path(folder, table)])
    validate_file_schemas(spark, df.inputFiles(), dict.fromkeys(table.columns))
    return df


def read_tables(
    spark: SparkSession,
    source: Source,
    *tables: Table,
    run: int | None = None,
    archived: bool = False,
    within: KeyRangePredicate | None = None,
) -> list[DataFrame]:
    """Read tables from a single version of a source, optionally filtered to one run.

    With ``archived``, a store's archived snapshots and bodies are read along with the live ones.
    ``within`` prunes store folders whose key range cannot contain a match. For standalone tables,
    a file with a missing column raises :class:`SchemaMismatch`.
    """
    if isinstance(source, Mapping):
        dfs = [source[table.name].selectExpr(table.casts) for table in tables]
    else:
        stores = find_stores(spark, source)
        within = within if run is None else key_range_predicate(RUN, run, run)
        dfs = [
            (
                _scan_standalone_table(spark, source, table)
                if is_standalone_table(stores, table)
                else scan_stores(stores, table, archived, within)
            )
            for table in tables
        ]
    return dfs if run is None else [df.filter(col(RUN) == run) for df in dfs]


def read_table(
    spark: SparkSession,
    source: Source,
    table: Table,
    run: int | None = None,
    within: KeyRangePredicate | None = None,
) -> DataFrame:
    return read_tables(spark, source, table, run=run, within=within)[0]


def has_summary(spark: SparkSession, source: Source) -> bool:
    """Return whether ``RUN_SUMMARY`` can be read from a source."""
    if isinstance(source, Mapping):
        return RUN_SUMMARY.name in source
    return any(store.has_summary for store in find_stores(spark, source))


def read_validated_inputs(
    spark: SparkSession, paths: Mapping[Table, str]
) -> dict[Table, DataFrame]:
    """Read external Parquet files, or raise :class:`SchemaMismatch` listing every invalid one.

    The DataFrames read only the files that were validated, even if more arrive in the meantime.
    """
    dfs_by_table = {
        table: read_paths(spark, table, [str(path)]) for table, path in paths.items()
    }
    violations = [
        violation
        for table, df in dfs_by_table.items()
        for violation in find_schema_violations(spark, df.inputFiles(), table.types)
    ]
    if violations:
        raise SchemaMismatch(violations)
    return dfs_by_table


def read_validated_input(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return read_validated_inputs(spark, {table: path})[table]
