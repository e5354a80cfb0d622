"""Group near-duplicate documents by the SimHash of their word shingles."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lower,
    lpad,
    struct,
)
from xxhash import xxh64_intdigest

from orrery.llm.hamming_trie import BITS, find_spanning_edges
from orrery.llm.joins import skew_left_join
from orrery.llm.tables import (
    ROW_KEY,
    cast_id,
    wrap_with_row_key,
    coalesce_to_empty,
    read_corpus_table,
    row_digest,
    to_row_keys,
)
from orrery.operators.graphs import connected_components
from orrery.operators.lookup import Lookup
from orrery.sources.folders import written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_SHINGLES_PER_STEP = (1 << 16) - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than ``shingle_words``
    words forms a single shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``fingerprint`` and canonical row (``first``).

    Fingerprints are deduplicated before the similarity join, and the resulting group labels are
    joined back to all rows.
    """

    @arrow_udf("bigint")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
            )

    text = coalesce_to_empty("text").cast("binary")
    hashed_df = written(
        documents.select(
            cast_id("doc_id"), row_digest(), simhash_udf(text).alias("fingerprint")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("unnumbered"), "doc_id", "digest")
    row_count = count("*").alias("uses")
    distinct_df = written(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"), row_count)
    )
    edges_df = find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = written(components_df.join(distinct_df, "fingerprint"))
    groups_df = members_df.groupBy("component").agg(
        F.min("first").alias("leader"), row_count
    )
    canonical_df = skew_left_join(
        members_df, written(groups_df), "component", "leader"
    ).select("fingerprint", "leader")
    labels_df = distinct_df.join(canonical_df, "fingerprint", "left").filter(
        "uses > 1 OR leader IS NOT NULL"
    )
    labels_df = labels_df.select(
        "fingerprint", coalesce("leader", "first").alias("first"), "uses"
    )
    labelled_df = skew_left_join(hashed_df, written(labels_df), "fingerprint", "first")
    return labelled_df.withColumn("first", coalesce("first", sort_key))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the document's connected component, including its own.

    Null or empty text has fingerprint zero and is matched like any other; long text is not
    truncated. Duplicate rows are preserved, and rows that share an id are matched on text only.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input returns no rows.
    """
    return _group_by_fingerprint(documents, shingle_words, max_distance).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per :func:`near_duplicate_groups` group, preserving all columns.

    Keeps the row with the smallest id, breaking ties by the smallest text hash and then
    arbitrarily. Text is shuffled only if the set of rows to drop is too large to broadcast.
    """
    is_first = expr("doc_id <=> first.doc_id AND digest = first.digest").alias(
        "is_first"
    )
    labelled_df = _group_by_fingerprint(documents, shingle_words, max_distance)
    grouped_by_key = labelled_df.groupBy("doc_id", "digest", is_first)
    duplicate_keys_df = written(
        grouped_by_key.count().filter("NOT is_first OR count > 1")
    )
    keyed_df = wrap_with_row_key(documents)
    unique_df = Lookup(to_row_keys(duplicate_keys_df), ROW_KEY).others(keyed_df)
    tied_df = Lookup(
        to_row_keys(duplicate_keys_df.filter("is_first")), ROW_KEY
    ).matching(keyed_df)
    return unique_df.unionByName(tied_df.dropDuplicates(ROW_KEY)).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
