"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory.
All stages but the last only filter rows and preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from orrery.llm.decontamination import drop_contaminated
from orrery.llm.packing import pack_documents
from orrery.llm.quality import drop_low_quality
from orrery.llm.simhash import drop_near_duplicates
from orrery.llm.tables import read_corpus_table
from orrery.sources.folders import create_scratch_folder, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Each row is evaluated on its full text only, so null ids, duplicate rows and extra columns pass
    through unchanged. Empty input produces empty output.
    """
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on full text, keeping the row with the smallest id in each near-duplicate group.

    Null and empty texts form one group, duplicate rows collapse to one, and null ids rank last.
    Ties on id are broken by text hash. Extra columns are kept. Empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage anywhere in their text.

    Null and empty texts are kept, as are clean rows whose id is null or shared with a dropped row.
    Duplicates are kept or dropped together. Extra columns are kept. Empty input produces empty output.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, sequences: str | None = None
) -> DataFrame:
    """Write all documents as packed 2,048-token sequences and return one row per document chunk.

    ``sequences`` is a new output directory and defaults to a session-scoped temporary one.
    Null or empty text yields only the end-of-document token, and long text spans several chunks.
    Rows with null or duplicate ids are all packed. Extra columns are ignored. Empty input produces
    empty output.
    """
    return pack_documents(
        docs, sequences or f"{create_scratch_folder(spark)}/sequences"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, sequences: str | None = None) -> DataFrame:
    """Run the pipeline on a corpus, materializing each stage's output in the shared directory.

    Pass a new directory as ``sequences`` to keep the packed token ids for training. The first stage
    drops null, empty and low-quality texts, and the second deduplicates. Remaining rows are packed
    in full even if their id is null or not unique. Extra columns are ignored. Empty input produces
    empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, (_, pack) = STAGES
    for _, stage in filters:
        docs = written(stage(spark, docs, sf_dir))
    return written(pack(spark, docs, sf_dir, sequences))
