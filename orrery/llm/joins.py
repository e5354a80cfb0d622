"""Broadcast and key-salting helpers for skewed joins."""

from __future__ import annotations

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

BROADCAST_BYTES = 32 << 20
SALTS = 64
ROWS_PER_KEY = 1000
SALTED_KEYS = 1000


class _PickleByValue:
    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of bounded size together with its class, which executors may lack."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class SkewJoinSide:
    """The smaller side of a join whose larger side may be heavily skewed.

    This side is broadcast if the sum of ``row_bytes`` is at most ``BROADCAST_BYTES``. Otherwise the
    large side's ``SALTED_KEYS`` most frequent keys are salted into ``SALTS`` buckets, and only their
    rows are replicated on this side. Any other key has under 0.1% of the large side's rows.
    """

    def __init__(self, df: DataFrame, row_bytes: Column):
        self.rows = df
        self.is_small = (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES

    def join(
        self,
        large: DataFrame,
        keys: Sequence[str],
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        if self.is_small:
            return large.join(broadcast(self.rows), list(keys), how)
        key_hash = xxhash64(*(col(name).cast("string") for name in keys))
        frequent_keys_df = (
            large.groupBy(key_hash).count().filter(col("count") > ROWS_PER_KEY)
        )
        hot_keys = (
            frequent_keys_df.orderBy(desc("count"))
            .limit(SALTED_KEYS)
            .coalesce(1)
            .collect()
        )
        num_salts = when(key_hash.isin([row[0] for row in hot_keys]), SALTS).otherwise(
            1
        )
        salted_df = large.withColumn("_salt", pmod(F.hash(*salt_cols), num_salts))
        replicated_df = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def skew_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, value: str
) -> DataFrame:
    """Left-join a small ``value`` column (a few numbers) onto ``df``, handling key skew.

    ``lookup_df`` must have one row per ``key``, with the key's frequency in ``uses``. Hot keys are
    joined separately through :class:`SkewJoinSide`. Their rows are then salted for the shuffle hash
    join on the remaining keys, so no task gets more than ``ROWS_PER_KEY`` rows of one key.
    """
    is_hot = col("uses") > ROWS_PER_KEY
    hot_values_df = lookup_df.filter(is_hot).select(key, col(value).alias("_hot"))
    hot_side = SkewJoinSide(hot_values_df, octet_length(col(key).cast("string")) + 256)
    cold_values_df = lookup_df.filter(~is_hot).select(
        key, value, lit(0).alias("_spread")
    )
    salt = when(col("_hot").isNull(), 0).otherwise(F.hash(*df.columns))
    return (
        hot_side.join(df, [key], df.columns, "left")
        .withColumn("_spread", salt)
        .join(cold_values_df.hint("shuffle_hash"), [key, "_spread"], "left")
        .select(*df.columns, coalesce("_hot", value).alias(value))
    )
