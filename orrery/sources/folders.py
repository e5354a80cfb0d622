"""Utilities for folders, small text files and checkpoints on Hadoop-compatible file systems."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from posixpath import dirname

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

# Paths created by this process, tracked so that cleanup never deletes paths it does not own.
_made: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_size_and_mtime(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's recursive size in bytes and its modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    size = fs.getContentSummary(hadoop_path).getLength()
    return size, fs.getFileStatus(hadoop_path).getModificationTime()


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_tail(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the last ``size`` bytes of a file, or the whole file if it is shorter."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(max(0, fs.getFileStatus(hadoop_path).getLen() - size))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a text file atomically. Return False if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        _made.add(path)
        return True
    fs.delete(temp_path, False)
    if not fs.exists(hadoop_path):
        raise OSError(f"cannot create {path}")
    return False


def unique_folder_path(prefix: str) -> str:
    """Return a unique folder path for the caller to write, and mark it as owned by this process."""
    path = f"{prefix}{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def remove_if_own(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder if this process owns it, and return whether it was deleted.

    Owned paths are files from :func:`create_text`, and folders from :func:`unique_folder_path`
    along with paths up to two levels below them.
    """
    if _made.isdisjoint((path, dirname(path), dirname(dirname(path)))) or "/.." in path:
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"cannot remove {path}")
    _made.discard(path)
    return True


def is_storage_failure(spark: SparkSession, error: Exception) -> bool:
    """Return whether an error is an I/O failure rather than a program error or a cancelled job."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause and not is_instance_of(
        spark.sparkContext._gateway, cause, "java.io.IOException"
    ):
        cause = cause.getCause()
    return cause is not None or isinstance(error, OSError)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="orrery-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    path = f"{get_shared_folder(spark).rstrip('/')}/orrery-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, options: dict | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, giving Spark accurate size statistics.

    Use this instead of :func:`checkpointed` in loops: a checkpoint inherits its plan's size
    estimate, which is squared by every iteration that performs a self-join.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def written_for_now(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`written` whose tables are deleted when the context exits.

    Streaming jobs need this because they may run indefinitely and never reach shutdown cleanup.
    """
    folder = unique_folder_path(f"{get_shared_folder(spark).rstrip('/')}/orrery-")

    def materialize(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    try:
        yield materialize
    finally:
        remove_if_own(spark, folder)


class RollingCheckpoint:
    """A Parquet checkpoint, like :func:`written`, that is replaced on each iteration of a loop.

    Only the latest checkpoint is readable: each write deletes this instance's previous one.
    """

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark)
        self._passes = 0

    def write(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        path = f"{self._folder}/{self._passes + 1}"
        rows.write.parquet(path)
        fs, previous_path = _resolve_hadoop_path(
            spark, f"{self._folder}/{self._passes}"
        )
        fs.delete(previous_path, True)
        self._passes += 1
        return spark.read.schema(rows.schema).parquet(path)
