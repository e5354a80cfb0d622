"""Add name collation keys to a large table, normalizing each distinct name only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, lower

from orrery.functions.text import has_non_ascii, collation_key
from orrery.operators.lookup import fits_broadcast
from orrery.sources.folders import checkpointed
from orrery.sources.metrics import run_with_metrics

NAME = "nome_corpo"


class NameDictionary:
    """A lookup table from distinct non-ASCII body names to their collation keys.

    Normalizing these names takes a per-character expression that Spark cannot codegen. Broadcasting
    the dictionary reduces the main plan to a hash lookup and a ``lower``. If it is too large to
    broadcast, names are normalized row by row instead, which avoids join skew on common names.
    """

    def __init__(self, bodies: DataFrame):
        names = bodies.select(NAME).filter(has_non_ascii(col(NAME))).distinct()
        size_exprs = "count(*)", f"sum(octet_length({NAME}) + octet_length(_key))"
        entries = names.withColumn("_key", collation_key(NAME))
        self._entries, (self.size, text_bytes) = run_with_metrics(
            entries, size_exprs, checkpointed
        )
        self.is_broadcast = fits_broadcast(self._entries, self.size, text_bytes or 0)

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Add the collation key as ``body``. The rows must come from this dictionary's source data."""
        if not self.is_broadcast:
            return df.withColumn("body", collation_key(NAME))
        entries = broadcast(self._entries) if self.size else self._entries.limit(0)
        key = coalesce("_key", lower(NAME), lit("")).alias("body")
        return df.join(entries, NAME, "left").select(*df.columns, key)
