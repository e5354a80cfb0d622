"""Join a large table to a derived set of keys whose size is only known once it is computed."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from contextlib import suppress
from functools import cached_property
from itertools import chain, islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from orrery.sources.folders import checkpointed
from orrery.sources.metrics import compute_metrics, run_with_metrics

BROADCAST_BYTES_SETTING = "spark.orrery.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20

# Maximum number of keys to inline as an IN list in a scan filter.
LISTED_KEYS = 500
# Maximum number of keys to collect to the driver for pruning a store's folders.
MAX_COLLECTED_KEYS = 200_000
# Below this ratio of files to keys, file pruning costs more than it saves.
FILES_PER_KEY = 8

_FIXED_WIDTH_TYPES = {"bigint", "int", "double", "boolean", "timestamp_ntz"}
_WORD_BYTES = 8
_HASH_ENTRY_WORDS = 8


def fits_broadcast(df: DataFrame, row_count: int, text_bytes: int = 0) -> bool:
    """Return whether ``row_count`` rows plus their total string bytes fit the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        row_count * _WORD_BYTES * (len(df.columns) + _HASH_ENTRY_WORDS) + text_bytes
        <= limit
    )


def _key_metric_exprs(
    keys: Sequence[str], string_cols: Sequence[str] = (), among: str = "true"
) -> list[str]:
    """Build aggregates for the row count and string bytes, then each key's min, max and top values.

    The top-k sketch has a fixed size and is exact for up to ``LISTED_KEYS`` rows.
    """
    text_bytes = " + ".join(
        f"coalesce(sum(octet_length({name})), 0)" for name in string_cols
    )
    metrics = [f"count(if({among}, 1, NULL))", text_bytes or "0"]
    sketch_size = LISTED_KEYS + 1
    for value in (f"if({among}, {key}, NULL)" for key in keys):
        metrics += [
            f"min({value})",
            f"max({value})",
            f"approx_top_k({value}, {sketch_size}, {sketch_size})",
        ]
    return metrics


class Lookup:
    """A narrow lookup table with integer join keys, materialized once. Null keys never match.

    Spark cannot tell the size of an aggregate in advance, so it would shuffle the large table
    before finding that the other side is tiny. This class counts rows while checkpointing them
    and broadcasts them only if they fit the byte limit, which fixed-width columns make possible
    to verify. Larger lookups are joined as a plain scan, so that adaptive query execution can
    split skewed partitions.

    Set ``stable`` to skip the checkpoint when the input is read from files or is already
    checkpointed. String columns make the size unknown unless ``measure_text`` is set.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        stable: bool = False,
        measure_text: bool = False,
        figures: list | None = None,
    ):
        self.keys = list(keys)
        self.rows = df.dropna(subset=list(keys))
        string_cols = [
            name for name, dtype in df.dtypes if dtype == "string" and measure_text
        ]
        if figures is None and stable:
            figures = compute_metrics(
                self.rows.select(*keys, *string_cols),
                *_key_metric_exprs(keys, string_cols),
            )
        elif figures is None:
            self.rows, figures = run_with_metrics(
                self.rows, _key_metric_exprs(keys, string_cols), checkpointed
            )
        self.size, text_bytes, *key_stats = self._figures = figures
        self._ends = dict(zip(keys, zip(key_stats[::3], key_stats[1::3])))
        value_counts = [
            {value: n for value, n in sketch if value is not None}
            for sketch in key_stats[2::3]
        ]
        can_inline = all(
            sum(counts.values()) == self.size <= LISTED_KEYS for counts in value_counts
        )
        self._listed = dict(zip(keys, map(sorted, value_counts))) if can_inline else {}
        is_size_known = all(
            dtype in _FIXED_WIDTH_TYPES or name in string_cols
            for name, dtype in df.dtypes
        )
        self.is_broadcast = is_size_known and fits_broadcast(df, self.size, text_bytes)

    def widened(self, df: DataFrame) -> Lookup:
        """Reuse this lookup's metrics for a stable DataFrame with identical keys and other columns."""
        return Lookup(df, self.keys, figures=self._figures)

    @property
    def is_spelled_out(self) -> bool:
        """Whether the filter in :meth:`near` is exact, making a join unnecessary."""
        return len(self._listed) == 1

    @cached_property
    def _side(self) -> DataFrame:
        return broadcast(self.rows) if self.is_broadcast else self.rows

    @cached_property
    def _scan_filter(self) -> str:
        """A pushdown predicate on the keys that lets Parquet skip row groups."""
        in_filters = [
            f"{key} IN ({', '.join(map(str, values))})"
            for key, values in self._listed.items()
        ]
        range_filters = [
            f"{key} BETWEEN {low} AND {high}" for key, (low, high) in self._ends.items()
        ]
        return " AND ".join(in_filters or range_filters) if self.size else "false"

    @cached_property
    def _values(self) -> dict[str, list[int]]:
        distinct_exprs = (f"collect_set({key})" for key in self.keys)
        return self._listed or dict(
            zip(self.keys, map(sorted, compute_metrics(self.rows, *distinct_exprs)))
        )

    def may_hold(self, column: str, low: int, high: int) -> bool:
        """Return whether a key may fall in a column's range. Pass as ``within`` to prune store reads."""
        if column not in self.keys or not self.size:
            return self.size > 0
        min_key, max_key = self._ends[column]
        if min_key < low and high < max_key and self.size <= MAX_COLLECTED_KEYS:
            return self._values[column][bisect_left(self._values[column], low)] <= high
        return low <= max_key and min_key <= high

    def near(self, df: DataFrame) -> DataFrame:
        """Apply only the scan filter, without a join. The result may include unmatched rows."""
        return df.filter(self._scan_filter)

    def matching(self, df: DataFrame, stored_keys: bool = True) -> DataFrame:
        """Return the rows that match a lookup key (left semi join).

        Pass an aggregate rather than its input: Spark pushes the filter and a broadcast join below
        it, and otherwise shuffles only aggregated rows.

        Set ``stored_keys=False`` for computed keys, which a scan filter would only recompute.
        """
        candidates = df.filter(self._scan_filter) if stored_keys else df
        return candidates.join(self._side, self.keys, "left_semi").select(df.columns)

    def fetch(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`matching` with file pruning, for a wide table read directly from files.

        With too many keys to inline but far more files, most files contain no match. Scanning only
        the key columns identifies the files that do, and only those are read in full.
        """
        if LISTED_KEYS < self.size < len(df.inputFiles()) / FILES_PER_KEY:
            # Derived DataFrames, such as unions, do not expose file metadata.
            with suppress(AnalysisException):
                file_name = df.metadataColumn("_metadata")["file_name"]
                file_keys = df.select(*self.keys, file_name.alias("file")).distinct()
                matched_files = self.matching(file_keys).select("file").distinct()
                df = df.filter(
                    file_name.isin([row.file for row in matched_files.collect()])
                )
        return self.matching(df)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no lookup key (left anti join)."""
        if not self.size:
            return df
        if self.is_spelled_out:
            return df.filter(f"({self._scan_filter}) IS NOT TRUE")
        return df.join(self._side, self.keys, "left_anti").select(df.columns)

    def inner_join(self, df: DataFrame) -> DataFrame:
        return df.filter(self._scan_filter).join(self._side, self.keys)

    def left_join(self, df: DataFrame) -> DataFrame:
        """Left join the lookup onto ``df``, leaving its columns null for unmatched rows."""
        return df.join(self._side, self.keys, "left")

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row matches a lookup key."""
        flagged_keys = self._side.select(*self.keys, lit(True).alias(flag_col))
        return df.join(flagged_keys, self.keys, "left").fillna({flag_col: False})


def checkpoint_with_lookups(
    df: DataFrame, *lookup_specs: tuple[Sequence[str], str]
) -> tuple[DataFrame, list[Lookup]]:
    """Checkpoint a DataFrame and build lookups on subsets of it, collecting metrics in the same job.

    Each spec gives the key columns and a SQL condition under which those keys are non-null.
    """
    metric_exprs = [
        _key_metric_exprs(keys, among=condition) for keys, condition in lookup_specs
    ]
    checkpoint_df, metrics = run_with_metrics(df, [*chain(*metric_exprs)], checkpointed)
    metrics = iter(metrics)
    return checkpoint_df, [
        Lookup(
            checkpoint_df.filter(condition).select(*keys),
            keys,
            figures=[*islice(metrics, len(exprs))],
        )
        for (keys, condition), exprs in zip(lookup_specs, metric_exprs)
    ]
