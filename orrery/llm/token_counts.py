"""Count tokens per document without transferring token ids out of the task."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length

from orrery.llm.tables import cast_id, coalesce_to_empty, read_corpus_table
from orrery.llm.tokenizer import broadcast_encoder

TOKEN_LIMIT = 1024


def count_tokens(
    documents: DataFrame, tokenizer_path: str | None = None, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` per row, without a shuffle.

    ``tokenizer_path`` points to a ``.json`` or ``.model`` file. An Arrow UDF splits long text at
    word boundaries, encodes the segments in batches balanced by byte size and returns only the
    token counts. BOS and EOS tokens are not counted.

    Null or empty text has zero bytes and tokens, and long text is not truncated. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    @arrow_udf("bigint")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(encoder.value.count(texts), pa.int64())

    text = coalesce_to_empty("text")
    counts_df = documents.select(
        cast_id("doc_id"),
        octet_length(text).cast("bigint").alias("n_bytes"),
        token_count_udf(text).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    return count_tokens(read_corpus_table(spark, folder, "documents"))
