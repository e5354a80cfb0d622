import random
from itertools import permutations

import pytest

from orrery.operators import ordering
from orrery.physics import stability
from tests.support import values

ORBIT_SCHEMA = """num_simulacao bigint, id bigint, mass double, period double,
    shortest double, longest double, erratic boolean"""


def generate_orbits(run_id: int, num_bodies: int, mass_decades: float) -> list[tuple]:
    rng = random.Random(run_id)
    samples = (
        (10 ** rng.uniform(20, 20 + mass_decades), 1.5 ** rng.uniform(0, 3))
        for _ in range(num_bodies)
    )
    return [
        (run_id, body_id, mass, *[period] * 3, False)
        for body_id, (mass, period) in enumerate(samples)
    ]


def resonant_mass(orbits: list[tuple]) -> float:
    """Return the total mass of resonant bodies using a brute-force check of every pair."""
    total_mass = sum(row[2] for row in orbits)
    resonant_masses = {}
    for (_, inner_id, inner_mass, inner_period, *_), (
        _,
        outer_id,
        outer_mass,
        outer_period,
        *_,
    ) in permutations(orbits, 2):
        if any(
            abs(outer_period / inner_period * b / a - 1) <= 0.01
            for a, b in stability.RESONANCES
        ):
            min_mass, max_mass = sorted((inner_mass, outer_mass))
            mass_between = sum(
                row[2] for row in orbits if inner_period < row[3] < outer_period
            )
            is_adjacent = min_mass >= 0.1 * max_mass and mass_between < 0.1 * (
                inner_mass + outer_mass
            )
            if is_adjacent or min_mass >= 0.1 * (total_mass - max_mass):
                resonant_masses |= {inner_id: inner_mass, outer_id: outer_mass}
    return sum(resonant_masses.values())


def test_mass_bucketing_matches_brute_force_resonances(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 5)
    systems = [
        generate_orbits(run_id, 2 + run_id % 40, run_id % 13) for run_id in range(600)
    ]
    expected = {rows[0][0]: mass for rows in systems if (mass := resonant_mass(rows))}
    orbits_df = spark.createDataFrame(
        [row for rows in systems for row in rows], ORBIT_SCHEMA
    )
    actual = dict(
        values(
            stability._summarise_resonances(orbits_df), "num_simulacao", "resonant_mass"
        )
    )
    assert actual == pytest.approx(expected) and len(expected) > 100


def test_candidate_pairs_scale_linearly_with_body_count(spark):
    stable_df = stability._find_stable_bodies(
        spark.createDataFrame(generate_orbits(1, 5000, 3), ORBIT_SCHEMA)
    )
    assert stability._build_candidate_pairs(stable_df).count() < 20 * 5000
