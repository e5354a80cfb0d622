"""Score documents by their pseudo-log-likelihood under a network trained on the whole corpus.

Each token is masked in turn and predicted from its left and right context, and the
log-probabilities are summed (Salazar et al., "Masked Language Model Scoring", 2020).

The network has one output per vocabulary token and one class shared by all rare tokens. That class's
probability is split in proportion to exact counts, so every token gets its own probability.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator
from itertools import groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)
from xxhash import xxh3_128_hexdigest

from orrery.llm.batches import (
    split_batches_by_bytes,
    texts_from_utf8_bytes,
    lengths_to_offsets,
    utf8_bytes,
)
from orrery.llm.joins import skew_left_join, broadcast_object
from orrery.llm.tables import cast_id, coalesce_to_empty, read_corpus_table, row_digest
from orrery.llm.window_network import NetworkShape, WindowNetwork
from orrery.sources.folders import create_scratch_folder, written

VOCABULARY_SIZE = 8192
# Tokens longer than this many bytes are replaced by their hash to bound the model size.
LONGEST_PLAIN_TOKEN = 64
# Approximate number of tokens each task trains on between parameter averaging steps.
SHARD_TOKENS = 1 << 20
STEP_TOKENS = 8192
# Number of hash buckets used to embed rare context tokens.
RARE_EMBEDDINGS = 8192
# Number of token counts broadcast with the model. This only shrinks the join that looks up the rest.
CARRIED_COUNTS = 1 << 18
# Pseudo-count for tokens not seen in the training corpus.
UNSEEN_COUNT = 0.5

_COUNTING_BYTES = 8 << 20
_RANKING_TASKS = 16
_PARAMETERS_PER_SLICE = 2048
# 0 for whitespace and control bytes, 1 for alphanumeric and non-ASCII bytes, 2 for the rest.
_BYTE_KIND = np.array(
    [
        0 if byte <= 0x20 else 1 if byte >= 0x80 or chr(byte).isalnum() else 2
        for byte in range(256)
    ],
    np.uint8,
)
_BYTE_CODES = np.random.default_rng(0).integers(1 << 32, size=16 << 8, dtype=np.uint32)


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and punctuation runs. Return all tokens and the count per text."""
    data, offsets = utf8_bytes(texts)
    byte_kinds = np.frombuffer(data.tobytes().translate(_BYTE_KIND.tobytes()), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_kinds[boundaries[:-1]] > 0
    lengths = np.diff(np.searchsorted(boundaries[:-1][is_token], offsets))
    tokens = texts_from_utf8_bytes(data, boundaries).filter(is_token)
    if (is_long := np.diff(boundaries)[is_token] > LONGEST_PLAIN_TOKEN).any():
        # Tokens never contain spaces, so the leading space prevents collisions with real tokens.
        hashes = [
            f" {xxh3_128_hexdigest(token.as_buffer())}"
            for token in tokens.filter(is_long)
        ]
        tokens = pc.replace_with_mask(tokens, is_long, pa.array(hashes, tokens.type))
    return tokens, lengths


def _rounded_log(counts: np.ndarray | float) -> np.ndarray:
    """Return logs rounded to float32, so float64 sums are exact for any order or partitioning."""
    return np.log(counts).astype(np.float32).astype(float)


def token_hashes(tokens: pa.Array) -> np.ndarray:
    """Hash each token by summing a random code for each (position, byte) pair."""
    if not len(tokens):
        return np.zeros(0, np.uint32)
    data, offsets = utf8_bytes(tokens)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.add.reduceat(
        _BYTE_CODES[(positions & 15) << 8 | data], offsets[:-1], dtype=np.uint32
    )


class LanguageModel(NamedTuple):
    """A network over the rare-token class followed by the ``vocabulary``, plus all token ``counts``.

    Rare tokens account for ``rare_total`` of the ``total`` occurrences. ``counts`` stays distributed
    and is left out of the broadcast model; tasks get a copy of the top counts in ``carried``.
    """

    vocabulary: pa.Array
    rare_total: int
    total: int
    network: WindowNetwork
    carried: pa.Table | None
    counts: DataFrame | None

    def _ids(self, tokens: pa.Array) -> np.ndarray:
        ids = pc.index_in(tokens, self.vocabulary).fill_null(-1).to_numpy() + 1
        is_rare = ids == 0
        buckets = token_hashes(tokens.filter(is_rare)) % RARE_EMBEDDINGS
        ids[is_rare] = self.network.size + 1 + buckets
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens, lengths = split_tokens(texts)
        return self._ids(tokens), lengths

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's token count, partial log-probability sum and unresolved tokens.

        Unresolved tokens are rare tokens missing from ``carried``. The caller adds their log counts.
        """
        tokens, lengths = split_tokens(texts)
        ids = self._ids(tokens)
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        minibatches = self.network.windows(ids, lengths, STEP_TOKENS)
        scores = np.concatenate(
            [[], *(self.network.log_probabilities(*batch) for batch in minibatches)]
        )
        is_rare = ids > self.network.size
        rare_tokens = tokens.filter(is_rare)
        counts = self.carried["n"].take(pc.index_in(rare_tokens, self.carried["token"]))
        log_rare_total = _rounded_log(self.rare_total + UNSEEN_COUNT)
        scores[is_rare] += _rounded_log(counts.fill_null(1).to_numpy()) - log_rare_total
        is_unresolved = counts.is_null().to_numpy()
        offsets = lengths_to_offsets(
            np.bincount(text_indices[is_rare][is_unresolved], minlength=len(texts))
        )
        unresolved = pa.ListArray.from_arrays(
            offsets, rare_tokens.filter(is_unresolved).cast(pa.string())
        )
        return lengths, np.bincount(text_indices, scores, len(texts)), unresolved


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", limit=_COUNTING_BYTES):
        tokens, counts = split_tokens(batch["text"])[0].value_counts().flatten()
        yield pa.record_batch({"token": tokens.cast(pa.string()), "n": counts})


def collect_top_tokens(counts: DataFrame, size: int) -> list[Row]:
    """Collect the ``size`` rows with the highest ``n``, breaking ties by ascending ``token``."""
    return _select_top_tokens(counts, size).collect()


def _select_top_tokens(counts: DataFrame, size: int) -> DataFrame:
    """Return the rows of :func:`collect_top_tokens` as a DataFrame.

    A plain top-k would collect ``size`` rows from every partition. Instead, a log2 histogram of at
    most 63 buckets gives a threshold for ``n``, and a fixed number of tasks ranks the rows meeting it.
    """
    histogram_df = counts.groupBy(length(F.bin("n"))).agg(F.min("n"), count("*"))
    threshold, remaining = 0, size
    for _, min_count, num_tokens in sorted(histogram_df.collect(), reverse=True):
        threshold = min_count
        remaining = remaining - num_tokens
        if remaining <= 0:
            break
    candidates_df = counts.filter(col("n") >= threshold).repartition(
        _RANKING_TASKS, "token"
    )
    return candidates_df.orderBy(desc("n"), "token").limit(size)


def build_unigram_model(
    texts_df: DataFrame, vocabulary_size: int, shape: NetworkShape
) -> LanguageModel:
    """Build the untrained model from exact token counts over all texts."""
    partial_counts_df = texts_df.mapInArrow(_count_tokens, "token string, n bigint")
    counts_df = written(partial_counts_df.groupBy("token").agg(F.sum("n").alias("n")))
    total = counts_df.agg(F.sum("n")).first()[0] or 0
    top_tokens = collect_top_tokens(counts_df, vocabulary_size)
    frequencies = [row.n for row in top_tokens]
    rare_total = total - sum(frequencies)
    class_counts = np.array([rare_total + 1, *frequencies])
    network = WindowNetwork(class_counts, shape, variants=RARE_EMBEDDINGS)
    vocabulary = pa.array([row.token for row in top_tokens], pa.large_string())
    schema = pa.schema({"token": pa.large_string(), "n": pa.int64()})
    top_counts = _select_top_tokens(counts_df, CARRIED_COUNTS).toArrow().cast(schema)
    return LanguageModel(vocabulary, rare_total, total, network, top_counts, counts_df)


def _average_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the token-weighted mean update of each parameter slice in one streaming pass."""
    rows = (
        row
        for batch in split_batches_by_bytes(batches, "change")
        for row in batch.to_pylist()
    )
    for start, group in groupby(rows, lambda row: row["start"]):
        weighted_sum, num_tokens = 0.0, 0
        for row in group:
            weighted_sum += row["tokens"] * np.frombuffer(
                row["change"], np.float32
            ).astype(float)
            num_tokens += row["tokens"]
        mean = (weighted_sum / num_tokens).astype(np.float32)
        yield pa.record_batch({"start": [start], "change": [mean.tobytes()]})


def _run_training_round(
    model: LanguageModel, texts_df: DataFrame, step_tokens: int
) -> LanguageModel:
    """Train a model replica on each partition and apply the token-weighted mean update."""
    broadcast_model = broadcast_object(
        texts_df.sparkSession, model._replace(carried=None, counts=None)
    )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_model = broadcast_model.value
        network = copy.copy(base_model.network)
        num_tokens = network.train(
            minibatch
            for batch in split_batches_by_bytes(batches, "text")
            for minibatch in network.windows(
                *base_model.encode(batch["text"]), step_tokens
            )
        )
        if num_tokens:
            update = network.state - base_model.network.state
            starts = np.arange(0, len(update), _PARAMETERS_PER_SLICE)
            slices = [part.tobytes() for part in np.split(update, starts[1:])]
            weights = np.full(len(starts), num_tokens)
            yield pa.record_batch(
                {"start": starts, "tokens": weights, "change": slices}
            )

    updates_df = texts_df.mapInArrow(
        train_partition, "start bigint, tokens bigint, change binary"
    )
    sorted_df = updates_df.repartition("start").sortWithinPartitions(updates_df.columns)
    mean_updates = sorted(
        sorted_df.mapInArrow(_average_updates, "start bigint, change binary").collect()
    )
    broadcast_model.destroy()
    network = copy.copy(model.network)
    if mean_updates:
        network.state += np.frombuffer(
            b"".join(row.change for row in mean_updates), np.float32
        )
    return model._replace(network=network)


def train_language_model(
    documents: DataFrame,
    epochs: int = 1,
    vocabulary_size: int = VOCABULARY_SIZE,
    shape: NetworkShape = NetworkShape(),
    step_tokens: int = STEP_TOKENS,
    syncs: int | None = None,
) -> LanguageModel:
    """Train on every token of every ``text``, once per epoch.

    Documents are hash-partitioned into ``syncs`` splits (by default, one more each time the corpus
    doubles), and each split into shards of about ``SHARD_TOKENS``. A split's shards train in
    parallel, then their weights and optimiser states are averaged. Spark aggregates these per
    parameter slice, so only one model is collected. The result is independent of the file layout.
    """
    texts_df = documents.select(row_digest(), coalesce_to_empty("text"))
    model = build_unigram_model(texts_df.select("text"), vocabulary_size, shape)
    total_shards = -(-model.total // SHARD_TOKENS) or 1
    syncs = syncs or min(total_shards, total_shards.bit_length() + 1)
    num_shards = -(-total_shards // syncs)
    path = f"{create_scratch_folder(documents.sparkSession)}/shares"
    partitioned_df = texts_df.withColumn("share", pmod("digest", lit(syncs)))
    partitioned_df.write.parquet(path, partitionBy="share")
    partitioned_df = documents.sparkSession.read.schema(partitioned_df.schema).parquet(
        path
    )
    for epoch, split_id in product(range(epochs), range(syncs)):
        shuffle_key = xxhash64(lit(epoch), "digest")
        split_df = partitioned_df.filter(col("share") == split_id)
        split_df = split_df.repartitionById(
            num_shards, pmod(shuffle_key, lit(num_shards)).cast("int")
        )
        model = _run_training_round(
            model,
            split_df.sortWithinPartitions(shuffle_key).select("text"),
            step_tokens,
        )
    return model


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per row.

    An out-of-vocabulary token gets a fraction of the rare-token class probability, in proportion
    to its count in the training corpus.

    Null, empty or blank texts have no tokens, a log-likelihood of 0 and a null perplexity. Long
    texts are not truncated, and identical texts get identical scores. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = broadcast_object(
        documents.sparkSession, model._replace(counts=None)
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            lengths, partial_sums, unresolved = broadcast_model.value.score(
                batch["text"]
            )
            scores = {
                "n_tokens": lengths,
                "partial": partial_sums.astype(float),
                "pending": unresolved,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

    texts_df = documents.select(cast_id("doc_id"), coalesce_to_empty("text"))
    schema = "doc_id bigint, n_tokens bigint, partial double, pending array<string>"
    indexed_df = texts_df.mapInArrow(score_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_scores_df = written(indexed_df)
    unresolved_df = partial_scores_df.select("row", explode("pending").alias("token"))
    log_count = log(coalesce("n", lit(UNSEEN_COUNT))).cast("float")
    frequencies_df = unresolved_df.groupBy("token").agg(count("*").alias("uses"))
    log_counts_df = written(
        frequencies_df.join(model.counts, "token", "left").withColumn("term", log_count)
    )
    corrections_df = (
        skew_left_join(unresolved_df, log_counts_df, "token", "term")
        .groupBy("row")
        .agg(F.sum("term").alias("rest"))
    )
    scored_df = partial_scores_df.join(corrections_df, "row", "left").selectExpr(
        "doc_id", "n_tokens", "partial + nvl(rest, 0) AS pseudo_log_likelihood"
    )
    mean_log_likelihood = try_divide("pseudo_log_likelihood", "n_tokens")
    return scored_df.withColumn("pseudo_perplexity", exp(-mean_log_likelihood))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model on the corpus and score how typical each document is under it."""
    documents = read_corpus_table(spark, folder, "documents")
    return score_documents(documents, train_language_model(documents))
