"""Merkle manifest with a single root hash for a corpus and an inclusion proof for each document.

The documents of each language are the leaves of a binary hash tree, and the roots of those trees
are the leaves of a top-level tree. Each tree is stored in tiers of blocks. A block is an aligned
subtree in van Emde Boas order, and the roots of one tier are the leaves of the next. A manifest is
a directory of Parquet tables:

``leaves``
    Each document's ``doc_id``, ``leaf`` hash, ``tree`` and ``position`` within that tree.
``groups/<tier>`` and ``top/<tier>``
    The blocks of the per-language trees and of the top-level tree, lowest tier first.
``head``
    A single row with the ``root`` and the tier counts. It is written last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    translate,
)

from orrery.llm.joins import SkewJoinSide
from orrery.llm.tables import cast_id, read_corpus_table
from orrery.llm.tree_blocks import build_block, sibling_paths
from orrery.operators.ordering import add_row_numbers
from orrery.sources.folders import create_scratch_folder, written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A block of this height has 1,024 leaves and takes 64 KB.
BLOCK_HEIGHT = 10

_BLOCK = ["tree", "block"]
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"
# Digests are incompressible, and small row groups limit reader memory when rows are large.
_BLOCK_FILE_OPTIONS = {"compression": "none", "parquet.block.size": 8 << 20}


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each as ``<byte length>:<text>``, or ``-`` if null."""
    string_cols = (F.col(name).cast("string") for name in fields)
    prefixed = (
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in prefixed)), 256).alias(
        "leaf"
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf hash and the sibling hashes in its proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step["before"], node, step["after"]), 256)

    return aggregate(proof, leaf, hash_parent)


def _build_merkle_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = map(
            build_block, batch["nodes"].to_pylist(), batch["height"].to_pylist()
        )
        yield batch.drop_columns("nodes").append_column(
            "nodes", pa.array(blocks, pa.binary())
        )


def _write_tiers(
    nodes: DataFrame, path: str, num_tiers: int, block_height: int
) -> DataFrame:
    """Build and write the Merkle trees tier by tier, and return their roots.

    Input nodes and returned roots both have a ``digest`` keyed by ``tree`` and ``position``.
    ``last`` is the highest position in a node's tree. A tree that needs fewer tiers than another
    propagates its root through blocks of height 0.
    """
    for tier in range(num_tiers):
        sorted_digests = sort_array(collect_list(struct("position", "digest")))[
            "digest"
        ]
        blocks = (
            nodes.groupBy(
                "tree", "last", shiftright("position", block_height).alias("block")
            )
            .agg(sorted_digests.alias("digests"))
            .selectExpr(
                *_BLOCK,
                f"shiftright(last, {block_height}) AS last_block",
                f"if(last = 0, 0, least(length(bin(last)), {block_height})) AS height",
                "size(digests) AS width",
                "unhex(array_join(digests, '')) AS nodes",
            )
        )
        tier_df = blocks.mapInArrow(_build_merkle_blocks, blocks.schema)
        root = translate(F.hex(substring("nodes", 1, 32)), "ABCDEF", "abcdef")
        tier_df = tier_df.withColumn("root", root)
        tier_df.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{path}/{tier}")
        stored_df = nodes.sparkSession.read.schema(tier_df.schema).parquet(
            f"{path}/{tier}"
        )
        nodes = stored_df.selectExpr(
            "tree", "block position", "last_block last", "root digest"
        )
    return nodes


def write_manifest(
    documents: DataFrame,
    path: str,
    fields: Sequence[str] = FIELDS,
    group_col: str = "lang",
    block_height: int = BLOCK_HEIGHT,
) -> Manifest:
    """Hash the ``fields`` of every row and write the resulting Merkle trees to a new directory.

    Leaves are sorted by ``doc_id`` within each ``group_col`` value, and groups are sorted bytewise.
    Only hashes are shuffled, and no task processes more than one block of a group at a time.

    Null is hashed as a distinct value, sorts first and forms its own group. Empty and long texts
    are hashed in full. Every row becomes a leaf, including duplicates; rows with the same id are
    ordered by hash. Other columns are ignored, and an empty table has a null root.
    """
    if not 1 <= block_height <= 16:
        raise ValueError("a block is 1 to 16 levels high")
    label = coalesce(concat(lit("+"), F.col(group_col).cast("string")), lit("")).alias(
        "label"
    )
    tiebreaker = monotonically_increasing_id().alias("copy")
    hashed_df = written(
        documents.select(label, cast_id("doc_id"), leaf_hash(fields), tiebreaker)
    )
    ranked_df = add_row_numbers(hashed_df, hashed_df.columns, "rank", start=0)
    rank_bounds = ranked_df.groupBy("label").agg(
        F.min("rank").alias("low"), F.max("rank").alias("high")
    )
    trees = add_row_numbers(rank_bounds, ["low"], "tree", start=0)
    joined_df = SkewJoinSide(trees, octet_length("label") + 96).join(
        ranked_df, ["label"], ["rank"]
    )
    leaves = joined_df.selectExpr(
        "doc_id", "leaf", "tree", "rank - low position", "high - low last"
    )
    leaves.write.parquet(f"{path}/leaves")

    spark = documents.sparkSession
    max_position, last_tree = (
        n or 0 for n in trees.selectExpr("max(high - low)", "max(tree)").first()
    )
    group_tiers, top_tiers = (
        -(-n.bit_length() // block_height) or 1 for n in (max_position, last_tree)
    )
    stored_leaves = spark.read.parquet(f"{path}/leaves").withColumnRenamed(
        "leaf", "digest"
    )
    subroots = _write_tiers(stored_leaves, f"{path}/groups", group_tiers, block_height)
    subroots = subroots.selectExpr(
        "0L tree", "tree position", f"{last_tree}L last", "digest"
    )
    _write_tiers(subroots, f"{path}/top", top_tiers, block_height).agg(
        F.max("digest").alias("root"),
        lit(list(fields)).alias("fields"),
        lit(block_height).alias("block_height"),
        lit(group_tiers).alias("groups"),
        lit(top_tiers).alias("top"),
    ).write.parquet(f"{path}/head")
    return Manifest(spark, path)


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, members in enumerate(batch["members"]):
            nodes, height, width = (
                batch[name][row_idx].as_py() for name in ("nodes", "height", "width")
            )
            leaf_offsets = members.values.field("position").to_numpy() % (1 << height)
            yield pa.record_batch(
                {
                    "member": members.values,
                    "inside": sibling_paths(nodes, height, width, leaf_offsets),
                    "above": batch["proof"].take(np.full(len(leaf_offsets), row_idx)),
                }
            )


class Manifest:
    """A stored manifest. Its ``root`` is the hash that the corpus publisher signs or publishes.

    Anyone who can modify the corpus may also be able to rewrite its manifest, so pass the published
    ``root`` when available. Proofs are then verified against it instead of the stored root.
    """

    def __init__(self, spark: SparkSession, path: str, root: str | None = None):
        self._spark, self._path = spark, path
        self._head = spark.read.parquet(f"{path}/head").first()
        self.root: str | None = self._head.root if root is None else root

    def leaves(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/leaves").drop("last")

    def _tiers(self, name: str) -> list[DataFrame]:
        paths = (f"{self._path}/{name}/{tier}" for tier in range(self._head[name]))
        return [self._spark.read.parquet(path) for path in paths]

    def _proved(
        self, nodes: DataFrame, tiers: list[DataFrame], block_proofs: DataFrame
    ) -> DataFrame:
        """Add a ``proof`` to leaves of the lowest tier, given proofs for the highest tier's blocks.

        Each block's proof is looked up once for all its leaves, so no join has a hot key.
        """
        block = shiftright("position", self._head.block_height).alias("block")
        blocks = nodes.groupBy("tree", block).agg(
            collect_list(struct("*")).alias("members")
        )
        if tiers[1:]:
            roots = blocks.selectExpr("tree", "block AS position")
            block_proofs = self._proved(
                roots, tiers[1:], block_proofs
            ).withColumnRenamed("position", "block")
        schema = f"member struct<{nodes.schema.toDDL()}>, inside {_PROOF_SCHEMA}, above {_PROOF_SCHEMA}"
        paths = (
            blocks.join(tiers[0], _BLOCK)
            .join(block_proofs, _BLOCK)
            .mapInArrow(_paths, schema)
        )
        return paths.select("member.*", concat("inside", "above").alias("proof"))

    def with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add ``subroot`` and ``proof`` columns to some or all rows of :meth:`leaves`.

        A proof lists the sibling ``before`` or ``after`` each node from the leaf to the root.
        """
        group_tiers = self._tiers("groups")
        top_tiers = self._tiers("top")
        empty_proof = top_tiers[-1].selectExpr(
            *_BLOCK, f"CAST(array() AS {_PROOF_SCHEMA}) AS proof"
        )
        trees = self._proved(
            group_tiers[-1].selectExpr("0L AS tree", "tree AS position"),
            top_tiers,
            empty_proof,
        )
        block_proofs = trees.selectExpr("position AS tree", "0L AS block", "proof")
        subroots = SkewJoinSide(
            group_tiers[-1].selectExpr("tree", "root AS subroot"), lit(160)
        )
        return self._proved(
            written(subroots.join(leaves, ["tree"], ["position"])),
            group_tiers,
            block_proofs,
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Check that each leaf's row is still present and unchanged in ``documents``.

        The result has the stored ``doc_id``, ``leaf``, ``subroot`` and ``root``, plus a checksum of
        the sibling hashes, ``proof_sha256``. ``folded_root`` is the root recomputed from the proof
        and the current row with that id, or null if the document is missing. ``verified`` is true
        when it equals ``root``. Ids absent from the manifest are returned as unverified rows with a
        null leaf.

        Ids are matched null-safely. For duplicate ids, a leaf is compared with an unchanged row if
        one exists, otherwise with the row that has the lowest hash. Other columns are ignored.
        """
        current_hashes = written(
            documents.select(cast_id("doc_id"), leaf_hash(self._head.fields))
        )
        distinct_hashes = current_hashes.select(
            "leaf", F.col("leaf").alias("intact")
        ).distinct()
        min_hashes = current_hashes.groupBy(F.col("doc_id").alias("id")).agg(
            F.min("leaf").alias("lowest")
        )
        same_id = F.col("doc_id").eqNullSafe(F.col("id"))
        joined_df = (
            self.leaves()
            .join(distinct_hashes, "leaf", "left")
            .join(min_hashes, same_id, "left")
        )
        resolved_df = joined_df.selectExpr(
            *self.leaves().columns, "coalesce(intact, lowest) AS claimed"
        )
        siblings = expr(
            "array_join(transform(proof, step -> step.before || step.after), '')"
        )
        recomputed_df = self.with_proofs(resolved_df).select(
            "doc_id",
            "leaf",
            "subroot",
            lit(self.root).cast("string").alias("root"),
            sha2(siblings, 256).alias("proof_sha256"),
            compute_root_from_proof("claimed", "proof").alias("folded_root"),
        )
        added_ids = min_hashes.join(self.leaves(), same_id, "left_anti").selectExpr(
            "id AS doc_id"
        )
        result_df = recomputed_df.unionByName(added_ids, allowMissingColumns=True)
        return result_df.withColumn("verified", expr("(folded_root = root) IS TRUE"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Write a scratch manifest for the documents in ``folder`` and verify each one against it."""
    documents = read_corpus_table(spark, folder, "documents")
    return write_manifest(documents, create_scratch_folder(spark)).verify(documents)
