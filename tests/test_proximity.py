"""Test the neighbour searches against brute-force pairwise comparison."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orrery.operators import kernels, proximity
from tests.support import values

RADIUS = 5.0
COORDINATES = st.integers(-9, 9)
SCHEMA = "plane bigint, id bigint, x double, y double"


def distance(a, b) -> float:
    dx, dy = a[2] - b[2], a[3] - b[3]
    return math.sqrt(dx * dx + dy * dy) if a[0] == b[0] else math.inf


def brute_force_near_pairs(points) -> list[tuple[int, int]]:
    near_pairs = (
        pair for pair in itertools.combinations(points, 2) if distance(*pair) <= RADIUS
    )
    return sorted(tuple(sorted((a[1], b[1]))) for a, b in near_pairs)


def brute_force_clusters(points) -> list[tuple[int, int, int]]:
    group_by_id = {point[1]: {point[1]} for point in points}
    for a, b in brute_force_near_pairs(points):
        if group_by_id[a] is not group_by_id[b]:
            merged = group_by_id[a] | group_by_id[b]
            group_by_id.update(dict.fromkeys(merged, merged))
    return sorted(
        (point_id, min(group), len(group)) for point_id, group in group_by_id.items()
    )


@pytest.fixture(scope="module")
def points():
    """Build grid points (some one radius apart), duplicates, a dense cluster, a chain and outliers."""
    rng = random.Random(3)
    positions = [
        *(
            (rng.randint(0, 1), rng.randint(-40, 40), rng.randint(-40, 40))
            for _ in range(400)
        ),
        *[(0, 7, 7)] * 30,
        *((0, 11 + rng.random() * 1e-3, 10 + rng.random() * 1e-3) for _ in range(60)),
        *((2, 3 * step, -4 * step) for step in range(-40, 40)),
        *[(2, 1e300, -1e300)] * 2,
        (2, -1e300, 0),
        (3, -0.0, 0),
    ]
    rng.shuffle(positions)
    return [
        (plane, index, float(x), float(y))
        for index, (plane, x, y) in enumerate(positions)
    ]


@pytest.fixture
def frame(spark, points, monkeypatch):
    monkeypatch.setattr(proximity, "POINTS_PER_BLOCK", 16)
    monkeypatch.setattr(proximity, "TARGETS_PER_CELL", 6)
    return spark.createDataFrame(points, SCHEMA).repartition("plane")


@pytest.mark.parametrize("search", [proximity.swept_pairs, proximity.tiled_pairs])
def test_pairs_match_brute_force(frame, points, search):
    pairs_df = search(frame, ["plane"], RADIUS).selectExpr(
        "least(a.id, b.id)", "greatest(a.id, b.id)"
    )
    assert sorted(map(tuple, pairs_df.collect())) == brute_force_near_pairs(points)


@pytest.mark.parametrize("search", [proximity.swept_groups, proximity.gridded_groups])
def test_groups_match_brute_force(frame, points, search):
    groups_df = search(frame, ["plane"], RADIUS)
    assert values(groups_df, "id", "group_id", "group_size") == brute_force_clusters(
        points
    )


def test_nearest_neighbour_breaks_ties_by_lowest_id(frame, points):
    expected = []
    for probe in points[::2]:
        min_distance, nearest_id = min(
            (distance(probe, target), target[1]) for target in points[1::2]
        )
        if min_distance <= RADIUS:
            expected.append((probe[1], nearest_id))
    probes_df = frame.filter("id % 2 = 0")
    targets_df = frame.filter("id % 2 = 1")
    result_df = proximity.find_nearest_within_radius(
        probes_df, targets_df, ["plane"], RADIUS
    )
    assert values(result_df, "id", "nearest") == expected


@settings(deadline=None, database=None)
@given(
    places=st.lists(st.tuples(st.integers(0, 3), COORDINATES, COORDINATES), min_size=1),
    batch_rows=st.integers(1, 12),
)
def test_sweep_is_independent_of_batch_boundaries(places, batch_rows):
    points = [
        (plane, index, x, y) for index, (plane, x, y) in enumerate(sorted(places))
    ]
    table = pa.table(
        list(np.array(points, dtype=float).T), names=["plane", "id", "x", "y"]
    )
    pairs, root_ids = [], []
    for batch, groups in kernels.rebatch_by_group(
        table.to_batches(batch_rows), ["plane"]
    ):
        ids = batch["id"].to_numpy()
        edges = list(kernels.find_pairs_within_radius(batch, groups, RADIUS))
        pairs += [tuple(sorted(pair)) for a, b in edges for pair in zip(ids[a], ids[b])]
        root_ids += list(ids[kernels.find_component_roots(len(batch), edges)])
    assert sorted(pairs) == brute_force_near_pairs(points)
    assert root_ids == [group_id for _, group_id, _ in brute_force_clusters(points)]
