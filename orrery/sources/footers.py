"""Validate the schema of every Parquet file in an input by reading only the file footers.

Spark infers a folder's schema from one file, and reads columns missing from other files as nulls.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from orrery.sources.folders import read_tail

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSING_COLUMN = "MISSING_COLUMN"
WRONG_TYPE = "WRONG_TYPE"
UNREADABLE = "UNREADABLE"

# Up to this many footers are faster to read on the driver than by launching tasks.
FOOTERS_READ_DIRECTLY = 4
FOOTERS_PER_TASK = 256

_FAULTS_IN_MESSAGE = 50
_FETCHING_THREADS = 32
_USUAL_FOOTER_BYTES = 16 << 10
_MAGIC = b"PAR1"

# Maps each required column to its SQL type, or to None to accept any type.
ColumnTypes = Mapping[str, str | None]


class SchemaViolation(NamedTuple):
    """A single schema violation in a file. ``column`` is None if the file is unreadable."""

    file: str
    fault: str
    column: str | None = None
    found: str | None = None
    expected: str | None = None

    def __str__(self) -> str:
        if self.fault == UNREADABLE:
            return f"{self.file} cannot be read as Parquet"
        expected = f", expected {self.expected}" if self.expected else ""
        return f"{self.file}: {self.column} is {self.found or 'missing'}{expected}"


class SchemaMismatch(ValueError):
    """Input files are unreadable or have missing or mistyped columns, as listed in ``faults``."""

    def __init__(self, faults: Sequence[SchemaViolation]):
        super().__init__(faults)
        self.faults = faults

    def __str__(self) -> str:
        details = "; ".join(map(str, self.faults[:_FAULTS_IN_MESSAGE]))
        return f"{len({fault.file for fault in self.faults})} of the files do not fit: {details}"


def plain_path(uri: str) -> str:
    """Normalize a file URI to the percent-decoded path format that stores use."""
    parts = urlsplit(uri)
    return f"{parts.scheme}:{'//' + parts.netloc if parts.netloc else ''}{unquote(parts.path)}"


def _type_name(kind: pa.DataType) -> str:
    """Return the Spark SQL type name, or the Arrow name if Spark cannot read the type."""
    with suppress(TypeError):
        if getattr(kind, "unit", None) != "ns":
            return from_arrow_type(kind, True).simpleString()
    return str(kind)


def _read_column_types(source: pa.NativeFile) -> dict[str, str]:
    file = pq.ParquetFile(source)
    # Spark writes timestamps as INT96 by default, which Arrow reports as nanosecond timestamps.
    int96_columns = {
        column.path for column in file.schema if column.physical_type == "INT96"
    }
    return {
        column.name: (
            "timestamp" if column.name in int96_columns else _type_name(column.type)
        )
        for column in file.schema_arrow
    }


def _types_by_arrow(uri: str) -> dict[str, str] | None:
    """Return a file's column types, or None if it is corrupt or Arrow cannot access it."""
    try:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", uri)
        )
        with filesystem.open_input_file(path) as source:
            return _read_column_types(source)
    except (OSError, pa.ArrowException):
        return None


def _read_types_with_hadoop(spark: SparkSession, uri: str) -> dict[str, str] | None:
    """Read column types from a file's footer through Hadoop. Return None if it is unreadable."""
    try:
        tail = read_tail(spark, plain_path(uri), _USUAL_FOOTER_BYTES)
        # A Parquet file ends with the footer, the 4-byte footer length and the magic bytes.
        required_bytes = int.from_bytes(tail[-8:-4], "little") + 8
        if tail.endswith(_MAGIC) and required_bytes > len(tail):
            tail = read_tail(spark, plain_path(uri), required_bytes)
        return _read_column_types(pa.BufferReader(_MAGIC + tail))
    except (Py4JJavaError, OSError, pa.ArrowException):
        return None


def _find_mismatched_columns(
    uri: str, found: Mapping[str, str], types: ColumnTypes
) -> list[tuple[str, str | None]]:
    """Return (name, actual type) for missing or mistyped columns, ignoring partition columns."""
    found = {name.lower(): data_type for name, data_type in found.items()}
    return [
        (name, found.get(name))
        for name, expected in types.items()
        if f"/{name}=" not in uri
        and (name not in found or expected not in (None, found[name]))
    ]


def _find_suspect_files(
    files: Iterable[str], types: ColumnTypes
) -> Iterator[tuple[str, dict[str, str] | None]]:
    for uri in files:
        found = _types_by_arrow(uri)
        if found is None or _find_mismatched_columns(uri, found, types):
            yield uri, found


def _find_suspect_files_distributed(
    spark: SparkSession, files: Sequence[str], types: ColumnTypes
) -> list[tuple]:
    def check_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"file": pa.string(), "found": pa.map_(pa.string(), pa.string())}
        )
        for batch in batches:
            suspect_files = dict(_find_suspect_files(batch["file"].to_pylist(), types))
            yield pa.record_batch(
                [list(suspect_files), list(suspect_files.values())], schema
            )

    files_df = spark.createDataFrame(pa.table({"file": files}))
    partitioned_df = files_df.repartition(-(-len(files) // FOOTERS_PER_TASK))
    return partitioned_df.mapInArrow(
        check_partition, "file string, found map<string, string>"
    ).collect()


def find_schema_violations(
    spark: SparkSession, files: Sequence[str], types: ColumnTypes
) -> list[SchemaViolation]:
    """Return all schema violations in ``files``, which are URIs as returned by ``inputFiles``.

    Tasks read the footers with Arrow and return only the files that fail the check. Footers that
    Arrow cannot read, such as those on a Hadoop-only file system, are fetched by driver threads.
    Columns not listed in ``types`` may have any type.
    """

    def get_file_violations(
        uri: str, found: Mapping[str, str] | None
    ) -> list[SchemaViolation]:
        found = _read_types_with_hadoop(spark, uri) if found is None else found
        path = plain_path(uri)
        if found is None:
            return [SchemaViolation(path, UNREADABLE)]
        return [
            SchemaViolation(
                path,
                WRONG_TYPE if actual_type else MISSING_COLUMN,
                name,
                actual_type,
                types[name],
            )
            for name, actual_type in _find_mismatched_columns(uri, found, types)
        ]

    if len(files) <= FOOTERS_READ_DIRECTLY:
        suspect_files = dict(_find_suspect_files(files, types))
    else:
        suspect_files = dict(_find_suspect_files_distributed(spark, files, types))
    with ThreadPoolExecutor(_FETCHING_THREADS) as pool:
        results = pool.map(
            lambda uri: get_file_violations(uri, suspect_files[uri]),
            sorted(suspect_files),
        )
        return [violation for violations in results for violation in violations]


def validate_file_schemas(
    spark: SparkSession, files: Sequence[str], types: ColumnTypes
) -> None:
    """Raise :class:`SchemaMismatch` if any file fails schema validation."""
    if violations := find_schema_violations(spark, files, types):
        raise SchemaMismatch(violations)
