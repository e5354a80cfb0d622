"""A versioned store of Parquet tables with atomic multi-table commits.

Spark commits one write at a time, but most jobs change several tables. A job therefore writes new
folders alongside the existing ones and then publishes a small manifest,
``_versions/<number>.json``, that lists the paths of every table. Readers use the latest version.
A job that fails before committing publishes nothing, and an append writes only the new rows.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from posixpath import dirname

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from orrery.functions.clock import wall_clock
from orrery.model import (
    ARCHIVE_TABLE_BY_SOURCE,
    INPUT_TABLES,
    RESTORE_REQUESTS,
    REVIEW_STORE_TABLES,
    RUN_STORE_TABLES,
    RUN_SUMMARY,
    SUMMARY_SOURCE_TABLES,
    Table,
)
from orrery.session import run_concurrently
from orrery.sources import folders
from orrery.sources.footers import validate_file_schemas
from orrery.sources.layout import (
    HIGHEST_KEY,
    LOWEST_KEY,
    Layout,
    KeyRanges,
    read_catalogued,
    read_paths,
    write_parquet,
)

Properties = Mapping[str, int | str]
# Takes a column name and its min and max values, and returns whether the range may contain a match.
KeyRangePredicate = Callable[[str, int, int], bool]

CONFLICT_RETRIES = 5

# Listeners called with each version that this process publishes, keyed by subscriber.
followers: dict[object, Callable[[Store], None]] = {}


def key_range_predicate(
    column: str, first: int, last: int = HIGHEST_KEY
) -> KeyRangePredicate:
    return lambda name, low, high: name != column or low <= last and first <= high


class PublishConflict(RuntimeError):
    """Another job published a version after this job read the store."""


@dataclass(frozen=True)
class Store:
    """An immutable published version of a store. Later versions do not affect its reads.

    ``marks`` are properties published with the tables, such as the last applied batch.
    ``spans`` are per-folder key ranges, recorded at write time and used for data skipping.
    """

    spark: SparkSession
    root: str
    version: int
    paths: Mapping[str, list[str]]
    marks: Properties
    spans: KeyRanges = field(default_factory=dict)
    published_at: str | None = None

    def holds(self, table: Table) -> bool:
        return bool(self.paths.get(table.name))

    @property
    def has_summary(self) -> bool:
        return RUN_SUMMARY.name in self.paths

    def locations(
        self,
        table: Table,
        archived: bool = False,
        within: KeyRangePredicate | None = None,
    ) -> list[str]:
        """Return the table's files and folders, including its archive if ``archived`` is set.

        ``within`` prunes paths whose key range cannot contain a match.
        """
        source_tables = (
            [table, ARCHIVE_TABLE_BY_SOURCE[table]]
            if archived and table in ARCHIVE_TABLE_BY_SOURCE
            else [table]
        )
        paths = (
            path for source in source_tables for path in self.paths.get(source.name, [])
        )
        matching_paths = (
            path
            for path in paths
            if not within or within(table.layout[0], *self._span(path))
        )
        return [*map(self.resolve, matching_paths)]

    def _span(self, path: str) -> list[int]:
        return (
            self.spans.get(path)
            or self.spans.get(dirname(path))
            or [LOWEST_KEY, HIGHEST_KEY]
        )

    def all_locations(self) -> list[str]:
        return [self.resolve(path) for paths in self.paths.values() for path in paths]

    def resolve(self, path: str) -> str:
        """Return the full path. Internal paths are relative so the store can be moved or copied."""
        return path if ":/" in path else f"{self.root}/{path}"

    def read(
        self,
        table: Table,
        archived: bool = False,
        within: KeyRangePredicate | None = None,
    ) -> DataFrame:
        """Read the table's :meth:`locations`. The result is empty if it was never written to."""
        return read_paths(self.spark, table, self.locations(table, archived, within))

    def read_for_sql(self, table: Table) -> DataFrame:
        """Read the live rows, exposing range partitions and buckets to Spark's optimizer."""
        layout = get_table_layout(self.marks, table)
        if not (any(layout) and self.holds(table)):
            return self.read(table)
        paths = {
            self.resolve(path): self._span(path) for path in self.paths[table.name]
        }
        return read_catalogued(self.spark, table, paths, layout.buckets)

    def frames(
        self,
        tables: Iterable[Table],
        archived: bool = False,
        within: KeyRangePredicate | None = None,
    ) -> dict[str, DataFrame]:
        """Return DataFrames keyed by table name, usable as the source of any report."""
        return {table.name: self.read(table, archived, within) for table in tables}


def get_table_layout(marks: Properties, table: Table) -> Layout:
    """Return a table's layout from the store properties.

    Only snapshots and bodies use the configured layout. Their archives are never bucketed.
    """
    layout = Layout(*(marks.get(name, 0) for name in Layout._fields))
    if table in ARCHIVE_TABLE_BY_SOURCE.values():
        return layout._replace(buckets=0)
    return layout if table in ARCHIVE_TABLE_BY_SOURCE else Layout()


def version_file(root: str, version: int) -> str:
    return f"{root}/_versions/{version:010d}.json"


def _find_latest_version_file(spark: SparkSession, root: str) -> str | None:
    """Find the latest manifest by exponential search.

    Versions are contiguous, so this takes few lookups even after a long-running stream.
    """

    def is_missing(version: int) -> bool:
        return not folders.exists(spark, version_file(root, version))

    if is_missing(1):
        # The folder is unused, or its oldest versions have been expired.
        return folders.last_match(spark, f"{root}/_versions/*.json")
    low = 1
    while not is_missing(2 * low):
        low *= 2
    return version_file(
        root, bisect_left(range(2 * low), True, low + 1, key=is_missing) - 1
    )


def open_store(spark: SparkSession, root: str) -> Store:
    """Open the latest version of the store at ``root``. An unused folder is an empty store."""
    root = folders.qualify_path(spark, str(root))
    manifest_path = _find_latest_version_file(spark, root)
    if manifest_path is None:
        return Store(spark, root, 0, {}, {})
    try:
        return Store(spark, root, **json.loads(folders.read_text(spark, manifest_path)))
    except Py4JJavaError:
        if folders.exists(spark, manifest_path):
            raise
        # Old versions expired during the search and invalidated its result, so retry.
        return open_store(spark, root)


class Transaction:
    """A set of writes that produces the next version of a store, timestamped ``now``.

    Changing runs, snapshots or bodies invalidates the store's summary to prevent stale reads,
    unless ``summary_is_current`` is set.
    """

    def __init__(
        self,
        store: Store,
        marks: Properties | None = None,
        writer=write_parquet,
        now: datetime | None = None,
        summary_is_current: bool = False,
    ):
        self.store = store
        self.summary_is_current = summary_is_current
        self.marks = {**store.marks, **(marks or {})}
        self._writer, self._now = writer, now
        self._paths = dict(store.paths)
        self._spans = dict(store.spans)
        self._writes: list[tuple[Table, DataFrame, str, Layout]] = []

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.store.root}/")

    def keep_only(self, table: Table, paths: Iterable[str]) -> Transaction:
        """Set the table's contents to these existing Parquet paths plus any queued writes."""
        self._paths[table.name] = [*map(self._relative, paths)]
        return self

    def append(
        self, table: Table, df: DataFrame, base_path: str | None = None
    ) -> Transaction:
        """Queue an append. ``base_path`` overrides the location, e.g. for cheaper storage."""
        parent = (
            folders.qualify_path(self.store.spark, base_path)
            if base_path
            else self.store.root
        )
        path = folders.unique_folder_path(
            f"{parent}/{table.name}/{self.store.version + 1:010d}-"
        )
        self._writes.append((table, df, path, get_table_layout(self.marks, table)))
        return self

    def replace(self, table: Table, df: DataFrame) -> Transaction:
        return self.keep_only(table, []).append(table, df)

    def write(self) -> Transaction:
        """Run the queued writes concurrently. They are not visible to readers until published."""
        writes, self._writes = self._writes, []
        results = run_concurrently(
            self.store.spark, [partial(self._writer, *write) for write in writes]
        )
        for (table, *_), key_ranges in zip(writes, results):
            self.keep_only(table, [*self._paths.get(table.name, []), *key_ranges])
            self._spans |= {
                self._relative(path): bounds for path, bounds in key_ranges.items()
            }
        return self

    def preview(self) -> Store:
        """Return the version that the completed writes would produce, without publishing it."""
        paths = dict(self._paths)
        old_paths = self.store.paths
        sources_changed = any(
            paths.get(table.name) != old_paths.get(table.name)
            for table in SUMMARY_SOURCE_TABLES
        )
        if sources_changed and not self.summary_is_current:
            paths.pop(RUN_SUMMARY.name, None)
        referenced_paths = {
            location
            for table_paths in paths.values()
            for path in table_paths
            for location in (path, dirname(path))
        }
        return replace(
            self.store,
            version=self.store.version + 1,
            paths=paths,
            marks=dict(self.marks),
            spans={
                path: bounds
                for path, bounds in self._spans.items()
                if path in referenced_paths
            },
            published_at=(self._now or wall_clock()).isoformat(),
        )

    def publish(self) -> Store:
        """Commit atomically. Raises :class:`PublishConflict` if another job committed first."""
        published = self.write().preview()
        manifest = dict(vars(published))
        spark = manifest.pop("spark")
        root = manifest.pop("root")
        path = version_file(root, published.version)
        # If the base version has expired, the next may have too, leaving its number free to reuse.
        has_expired = not folders.exists(spark, version_file(root, self.store.version))
        is_stale = has_expired and open_store(spark, root).version > self.store.version
        if is_stale or not folders.create_text(spark, path, json.dumps(manifest)):
            raise PublishConflict(path)
        for listener in list(followers.values()):
            listener(published)
        return published


def retry_on_conflict(job: Callable, *arguments, **options):
    """Run a job, retrying up to ``CONFLICT_RETRIES`` times on :class:`PublishConflict`."""
    for _ in range(CONFLICT_RETRIES):
        with suppress(PublishConflict):
            return job(*arguments, **options)
    return job(*arguments, **options)


def standalone_table_path(folder: str, table: Table) -> str:
    """Return the path of a table that is kept outside any store."""
    return f"{folder}/{table.name}.parquet"


def find_stores(spark: SparkSession, folder: str) -> list[Store]:
    """Return the stores at or under a folder, or an empty list if it has only standalone tables."""
    folder = folders.qualify_path(spark, str(folder))
    if not folders.last_match(
        spark, f"{folder}/{{_versions,run/_versions,review/_versions}}"
    ):
        return []
    return [
        open_store(spark, f"{folder}{suffix}") for suffix in ("", "/run", "/review")
    ]


def is_standalone_table(stores: list[Store], table: Table) -> bool:
    """Return whether a table is kept outside the stores, as calls and requests always are."""
    return not stores or table in (*INPUT_TABLES, RESTORE_REQUESTS)


def scan_stores(
    stores: list[Store],
    table: Table,
    archived: bool = False,
    within: KeyRangePredicate | None = None,
) -> DataFrame:
    """Read a table for a report, using a bucketed scan if the paths are one full bucketed table."""
    paths = [
        path for store in stores for path in store.locations(table, archived, within)
    ]
    for store in stores:
        if get_table_layout(store.marks, table).buckets and paths == store.locations(
            table
        ):
            return store.read_for_sql(table)
    return read_paths(stores[0].spark, table, paths)


def table_locations(
    spark: SparkSession, folder: str, *tables: Table, archived: bool = False
) -> list[list[str]]:
    """Return the paths of each table in a folder.

    The folder is a store, contains the ``run`` and ``review`` stores, or contains one standalone
    ``<table>.parquet`` per table. Calls and requests belong to no store, so they are always
    standalone.
    """
    folder = folders.qualify_path(spark, str(folder))
    stores = find_stores(spark, folder)

    def get_paths(table: Table) -> list[str]:
        if is_standalone_table(stores, table):
            return [standalone_table_path(folder, table)]
        return [path for store in stores for path in store.locations(table, archived)]

    return [get_paths(table) for table in tables]


def _validate_standalone_tables(
    spark: SparkSession, folder: str, tables: list[Table]
) -> None:
    """Raise if any file is missing a column. Files are listed once for all tables."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(
        [standalone_table_path(folder, table) for table in tables]
    ).inputFiles()
    for table in tables:
        table_files = [
            file for file in files if f"/{table.name}.parquet/" in f"{file}/"
        ]
        validate_file_schemas(spark, table_files, dict.fromkeys(table.columns))


def create_scratch_store(
    spark: SparkSession, folder: str, tables: Iterable[Table], history: bool = True
) -> str:
    """Create a store as a shallow clone of a folder's tables, and return its root.

    Jobs run on the clone write to the shared scratch folder and leave ``folder`` unchanged. With
    ``history``, the clone also inherits state from earlier jobs: properties, receipts, quarantine
    tables and the archive. Jobs then behave exactly as they would on the original store.
    """
    tables, folder = list(tables), folders.qualify_path(spark, str(folder))
    properties, paths, key_ranges = {}, {}, {}
    excluded_tables = {
        table.name for table in (*RUN_STORE_TABLES, *REVIEW_STORE_TABLES)
    }
    if not set(tables) >= set(RUN_STORE_TABLES):
        excluded_tables.add(RUN_SUMMARY.name)
    if not (stores := find_stores(spark, folder)):
        _validate_standalone_tables(spark, folder, tables)
    for store in stores if history else []:
        if any(table.name in store.paths for table in tables):
            properties |= store.marks
            key_ranges |= {
                store.resolve(path): bounds for path, bounds in store.spans.items()
            }
            for name in store.paths.keys() - excluded_tables:
                paths[name] = [store.resolve(path) for path in store.paths[name]]
    for table, locations in zip(tables, table_locations(spark, folder, *tables)):
        paths[table.name] = locations
    root = folders.qualify_path(spark, folders.create_scratch_folder(spark))
    return (
        Transaction(Store(spark, root, 0, paths, properties, key_ranges)).publish().root
    )


def create_scratch_stores(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Create scratch run and review stores from the same folder, and return their roots."""
    return create_scratch_store(spark, folder, RUN_STORE_TABLES), create_scratch_store(
        spark, folder, REVIEW_STORE_TABLES
    )
