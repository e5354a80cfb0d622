import random
import re
from itertools import combinations

import numpy as np
import pytest

from orrery.llm import decontamination, joins
from orrery.llm.decontamination import (
    OverlapTolerance,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_df, prose
from tests.support import values

_ITEM_SCHEMA = "item_id bigint, text string"


def has_overlap(text: str, item: str) -> bool:
    """Check for an overlap by brute force, trying every alignment of the item with the text."""
    doc_words, item_words = (
        np.array(re.findall(r"\w+", s.lower())) for s in (text, item)
    )
    matches = doc_words[None, :] == item_words[:, None]
    min_matches = min(13, len(item_words))
    for shift in range(-len(item_words), len(doc_words)):
        indices = np.flatnonzero(matches.diagonal(shift))
        is_dense = any(
            last - first < 16
            for first, last in zip(indices, indices[min_matches - 1 :])
        )
        if is_dense or 4 * len(indices) >= 3 * len(item_words) >= 24:
            return True
    return False


@pytest.mark.parametrize("filter_slots, broadcast_bytes", [(1 << 20, 1 << 20), (1, 0)])
def test_seeded_search_matches_brute_force(
    spark, monkeypatch, filter_slots, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MOST_FILTER_SLOTS", filter_slots)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)
    items = [
        (n, prose(n, num_words))
        for n, num_words in enumerate([7, 8, 12, 13, 16, 20, 40])
    ]
    rows = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 2]) :]
        for i in rng.sample(range(len(words)), rng.randint(0, 4)):
            words[i] = "other"
        context = [
            prose(seed + doc_id, rng.choice([0, 1, 30])) for seed in (1000, 2000)
        ]
        rows.append((doc_id, f"{context[0]} {' '.join(words)} {context[1]}"))
    expected = [
        (d, i) for d, text in rows for i, item in items if has_overlap(text, item)
    ]
    overlaps = find_overlaps(make_df(spark, rows), make_df(spark, items, _ITEM_SCHEMA))
    assert (
        values(overlaps, "doc_id", "item_id") == expected and 80 < len(expected) < 220
    )


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = prose(50, 20)
    leak = item.upper().replace(" ", ",\n")
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, f"{prose(4, 30_000)} “{leak}” {leak}"),
        (None, item),
        (None, item),
    ]
    items = make_df(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, "")], _ITEM_SCHEMA
    )
    assert values(find_overlaps(make_df(spark, rows), items)) == [
        (None, None, 0, 20, 20, 20),
        (None, 1, 0, 20, 20, 20),
        (7, None, 30_000, 30_020, 20, 20),
        (7, 1, 30_000, 30_020, 20, 20),
    ]
    clean_documents = make_df(spark, EDGE_CASE_DOCUMENTS)
    assert values(drop_contaminated(make_df(spark, rows), items)) == values(
        clean_documents
    )


def test_detects_item_with_any_quarter_of_words_replaced(spark):
    def make_item_text(size: int, replaced=()) -> str:
        return " ".join(
            "other" if i in replaced else f"w{size}x{i}" for i in range(size)
        )

    cases = [
        (n, replaced)
        for n in (8, 13, 14, 15)
        for replaced in combinations(range(n), n // 4)
    ]
    # In the second case, the only intact seeds are far from the start of the item.
    cases += [(80, range(3, 80, 4)), (80, [i for i in range(50) if i % 5 < 2])]
    rows = [
        (n, f"{prose(n, 30)} {make_item_text(*case)} {prose(n, 30)}")
        for n, case in enumerate(cases)
    ]
    documents = make_df(spark, [*rows, (-1, make_item_text(8, (1, 4, 6)))])
    items = make_df(
        spark, [(size, make_item_text(size)) for size in dict(cases)], _ITEM_SCHEMA
    )
    actual = values(
        find_overlaps(documents, items), "doc_id", "item_id", "matched_words"
    )
    assert actual == [
        (n, size, size - len(replaced)) for n, (size, replaced) in enumerate(cases)
    ]
    assert values(drop_contaminated(documents, items), "doc_id") == [(-1,)]


def test_short_item_requires_full_match(spark):
    items = make_df(
        spark,
        [(1, "What is the capital of far Ruritania?"), (2, "Zenda")],
        _ITEM_SCHEMA,
    )
    texts = [
        "so what is the capital of far ruritania",
        "what is the capital of old Ruritania",
    ]
    documents = make_df(spark, list(enumerate([*texts, "zenda!"])))
    assert values(find_overlaps(documents, items)) == [
        (0, 1, 1, 8, 7, 7),
        (2, 2, 0, 1, 1, 1),
    ]
    assert values(drop_contaminated(documents, items), "doc_id") == [(1,)]


def test_finds_all_overlaps_with_shared_stems_repetition_and_long_items(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "ITEMS_PER_SEED", 1)
    rng = random.Random(5)
    stems = [prose(70, 6), prose(71, 10), prose(72, 15)]
    texts = [
        f"{prose(100 + n, rng.choice([0, 0, 3]))} {stems[n % 3]} {prose(200 + n, 2 + n)}"
        for n in range(24)
    ]
    items = list(enumerate([*texts, "ka lo " * 12, "ka " * 30, prose(73, 600)]))
    rows = []
    for doc_id in range(400):
        words = rng.choice(items)[1].split()[: rng.choice([14, 18, 999, 999])]
        # Replacing item-specific words leaves only the seeds in the shared stem intact.
        for i in rng.sample(
            range(5, len(words)), min(rng.randint(0, 6), len(words) - 5)
        ):
            words[i] = "other"
        rows.append((doc_id, f"{prose(doc_id, rng.choice([0, 9]))} {' '.join(words)}"))
    expected = [
        (d, i) for d, text in rows for i, item in items if has_overlap(text, item)
    ]
    overlaps = find_overlaps(make_df(spark, rows), make_df(spark, items, _ITEM_SCHEMA))
    assert values(overlaps, "doc_id", "item_id") == expected and len(expected) > 300


def test_shared_stem_alone_yields_no_candidate_alignments(spark, monkeypatch):
    def make_rows(side: str) -> list[tuple]:
        suffixes = (" ".join(f"{side}{n}x{i}" for i in range(14)) for n in range(500))
        return list(
            enumerate(f"which of the following is the {suffix}" for suffix in suffixes)
        )

    monkeypatch.setattr(decontamination, "_verified", lambda alignments, _: alignments)
    inputs = make_df(spark, make_rows("d")), make_df(
        spark, make_rows("i"), _ITEM_SCHEMA
    )
    assert decontamination._compute_overlaps(*inputs, OverlapTolerance()).count() == 0


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            make_df(spark, [(1, prose(1))]), make_df(spark, [], _ITEM_SCHEMA)
        ).count()
        == 1
    )


def test_rejects_lossy_seed_masks(spark):
    assert OverlapTolerance().is_lossless()
    assert not any(
        OverlapTolerance(**{name: ()}).is_lossless()
        for name in ("share_masks", "short_masks")
    )
    with pytest.raises(ValueError, match="would miss"):
        find_overlaps(
            make_df(spark, []),
            make_df(spark, [], _ITEM_SCHEMA),
            OverlapTolerance(masks=("111111",)),
        )
