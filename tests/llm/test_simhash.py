import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orrery.llm import hamming_trie, joins
from orrery.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    make_df,
    in_order,
    prose,
)
from tests.support import values


def reference_simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    shingle_starts = range(max(1, len(words) - 3)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def brute_force_clusters(keys: list[int], max_distance: int) -> set[frozenset]:
    unsigned = np.array([key % 2**64 for key in keys], np.uint64)
    neighbor_pairs = np.argwhere(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    )
    return find_connected_components(
        keys, ((keys[a], keys[b]) for a, b in neighbor_pairs)
    )


def generate_clustered_keys() -> list[int]:
    """Generate key pairs at Hamming distances around the threshold, plus one dense cluster."""
    rng, keys = random.Random(8), {0, 2**64 - 1, 2**63, 1}
    for i in range(700):
        key = rng.getrandbits(64)
        keys |= {key, key ^ sum(1 << bit for bit in rng.sample(range(64), i % 7 + 1))}
    centre = rng.getrandbits(64)
    keys |= {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(250)
    }
    return [key - (key >> 63 << 64) for key in keys]


@pytest.mark.parametrize(
    "distance, keys_per_pair", [(4, 10**6), (4, 60), (3, 10**6), (0, 10**6)]
)
def test_trie_clusters_match_brute_force(spark, monkeypatch, distance, keys_per_pair):
    monkeypatch.setattr(hamming_trie, "KEYS_PER_PAIR", keys_per_pair)
    monkeypatch.setattr(hamming_trie, "PAIRS_PER_STEP", 500)
    keys = generate_clustered_keys()
    fingerprints_df = spark.createDataFrame(
        [(key,) for key in keys], "fingerprint bigint"
    )
    edges = hamming_trie.find_spanning_edges(
        fingerprints_df.coalesce(2).cache(), distance
    ).collect()
    assert find_connected_components(keys, edges) == brute_force_clusters(
        keys, distance
    )


def test_simhash_counts_shingles_across_batches():
    text = "a b c d " * 20_000 + prose(1, 300)
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def _build_corpus() -> list[tuple]:
    near_duplicates = [(100 + n, f"{prose(9, 900)} {prose(n, n)}") for n in range(30)]
    case_variants = [(200 + n, prose(10).upper().replace("É", "é")) for n in range(5)]
    return [
        *EDGE_CASE_DOCUMENTS,
        *near_duplicates,
        *case_variants,
        (300, prose(10)),
        (None, prose(10)),
    ]


@pytest.mark.parametrize(
    "rows, rows_per_key", [(_build_corpus(), 1000), (_build_corpus(), 2), ([], 1000)]
)
def test_group_id_is_minimum_doc_id(spark, monkeypatch, rows, rows_per_key):
    monkeypatch.setattr(joins, "ROWS_PER_KEY", rows_per_key)
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    expected = []
    for group in brute_force_clusters([key for _, key in fingerprints], 4):
        members = [(doc_id, key) for doc_id, key in fingerprints if key in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, f"{key:016x}", min_doc_id) for doc_id, key in members]
    assert values(near_duplicate_groups(make_df(spark, rows))) == in_order(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = make_df(
        spark, [*EDGE_CASE_DOCUMENTS, (8, prose(3)), (None, prose(5)), (None, prose(5))]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [row[0] for row in values(deduplicated_df)] == [
        None,
        -4,
        5,
        6,
        7,
        7,
        8,
        1 << 40,
    ]
