from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orrery.llm.manifest import Manifest, compute_root_from_proof, write_manifest
from orrery.llm.tree_blocks import address
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_df, in_order
from tests.support import values

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)

# Cover several tree sizes, including a single leaf, a power of two, and a power of two plus one.
_DOC_COUNTS_BY_LANG = {None: 5, "": 1, "de": 16, "en": 37, "é": 17, "z": 2}
_ROWS = [
    *(
        (7 * n - 50, "web", lang, n, f"text {n}")
        for lang in _DOC_COUNTS_BY_LANG
        for n in range(_DOC_COUNTS_BY_LANG[lang])
    ),
    *((doc_id, None, "en", None, text) for doc_id, text in EDGE_CASE_DOCUMENTS),
]


def sha256_hex(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_merkle_proof(
    nodes: list[str], index: int, node_hash: str
) -> tuple[str, list[str], str]:
    """Return the root, the proof for ``index``, and the root recomputed from ``node_hash``."""
    siblings = []
    while len(nodes) > 1:
        sibling = nodes[index ^ 1 : (index ^ 1) + 1]
        siblings += sibling
        node_hash = (
            sha256_hex(*sibling, node_hash)
            if index % 2
            else sha256_hex(node_hash, *sibling)
        )
        nodes, index = [
            sha256_hex(*nodes[n : n + 2]) for n in range(0, len(nodes), 2)
        ], index // 2
    return nodes[0], siblings, node_hash


def reference_merkle_proofs(
    rows: list[tuple], transform=lambda row: row
) -> list[tuple]:
    rows_by_lang = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        rows_by_lang[row[2] is not None, (row[2] or "").encode()].append(row)
    trees = [
        (lang_rows, [*map(leaf_of, lang_rows)])
        for _, lang_rows in sorted(rows_by_lang.items())
    ]
    subroots = [compute_merkle_proof(leaves, 0, "")[0] for _, leaves in trees]
    results = []
    for tree_index, (lang_rows, leaves) in enumerate(trees):
        for i, row in enumerate(lang_rows):
            subroot, lower_path, recomputed = compute_merkle_proof(
                leaves, i, leaf_of(transform(row))
            )
            root, upper_path, recomputed = compute_merkle_proof(
                subroots, tree_index, recomputed
            )
            proof_hash = sha256_hex(*lower_path, *upper_path)
            results.append(
                (
                    row[0],
                    leaves[i],
                    subroot,
                    root,
                    proof_hash,
                    recomputed,
                    recomputed == root,
                )
            )
    return in_order(results)


@pytest.mark.parametrize("height", range(9))
def test_addresses_follow_van_emde_boas_layout(height):
    def build_layout(depth: int, index: int, levels: int) -> list[tuple[int, int]]:
        if levels == 1:
            return [(depth, index)]
        top_levels = levels // 2
        subroots = range(index << top_levels, index + 1 << top_levels)
        bottom = (
            node
            for root in subroots
            for node in build_layout(depth + top_levels, root, levels - top_levels)
        )
        return [*build_layout(depth, index, top_levels), *bottom]

    order = build_layout(0, 0, height + 1)
    assert [address(height, depth, np.array(n)) for depth, n in order] == [
        *range(len(order))
    ]


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory) -> Manifest:
    path = tmp_path_factory.mktemp("manifest")
    write_manifest(make_df(spark, _ROWS, DOCUMENT_SCHEMA), path, block_height=2)
    return Manifest(spark, path)


def test_tiered_block_proofs_match_reference(spark, manifest):
    assert values(
        manifest.verify(make_df(spark, _ROWS, DOCUMENT_SCHEMA))
    ) == reference_merkle_proofs(_ROWS)


@pytest.mark.parametrize("rows", [_ROWS, _ROWS[:1], []], ids=["many", "one", "none"])
def test_single_block_proofs_match_reference(spark, tmp_path, rows):
    documents = make_df(spark, rows, DOCUMENT_SCHEMA)
    actual = write_manifest(documents, tmp_path).verify(documents)
    assert values(actual) == reference_merkle_proofs(rows)


def test_modified_missing_and_added_documents_fail_verification(spark, manifest):
    unchanged = [row for row in _ROWS if row[0] not in (195, 202)]
    documents = make_df(
        spark,
        [*unchanged, (195, "web", "en", 35, "edited"), (9000, *_ROWS[0][1:])],
        DOCUMENT_SCHEMA,
    )
    failed = manifest.verify(documents).filter("NOT verified")
    actual = values(
        failed.selectExpr("doc_id", "leaf IS NULL AS a", "folded_root IS NULL AS b")
    )
    assert actual == [(195, False, False), (202, False, True), (9000, True, True)]


def test_tampered_manifest_fails_against_trusted_root(spark, tmp_path):
    tampered = make_df(spark, [(*_ROWS[0][:-1], "edited")], DOCUMENT_SCHEMA)
    write_manifest(tampered, tmp_path)
    actual = Manifest(spark, tmp_path, root=leaf_of(_ROWS[0])).verify(tampered)
    assert values(actual, "root", "verified") == [(leaf_of(_ROWS[0]), False)]


def test_inclusion_proof_verifies_without_corpus(manifest):
    proofs = manifest.with_proofs(manifest.leaves().filter("doc_id = 202"))
    computed_root = compute_root_from_proof(
        lit(leaf_of((202, "web", "en", 36, "text 36"))), "proof"
    )
    assert proofs.select(computed_root).collect() == [(manifest.root,)]
