"""Check physical quantities and rater agreement against hand-calculated values."""

import math
from unicodedata import normalize

import pytest

from orrery.physics import orbits, totals, trajectories
from orrery.reports import raters, snapshots
from tests.support import body, rating, run, snapshot, system, values

G = 6.674e-11


def test_two_body_totals_and_conservation_drift(spark, tables):
    states = [
        body(1, 0, "A", mass=2, x=1, vy=3),
        body(1, 0, "B", mass=6, y=4, vx=-1),
        body(1, 5, "A", mass=8, x=2, vy=1.875),
        body(1, 9, "A", mass=4, x=3, vy=5),
    ]
    folder = tables(corpos=states)
    assert values(totals.snapshot_totals(spark, folder))[0] == (
        1,
        0,
        2,
        8,
        9 + 3,
        6 + 24,
        0.25,
        3,
    )
    assert values(totals.conservation_drift(spark, folder)) == [(1, 0, 9, 0.5, 2, 9)]


def test_orbital_elements_for_circular_and_escape_orbits(spark, tables):
    radius, speed = 1.495978707e11, 29784.7
    states = [
        body(1, 0, "Sun", 1.98841e30),
        body(1, 0, "Earth", 5.972e24, x=radius, vy=speed),
        body(1, 0, "Probe", 1, y=radius, vx=2 * speed),
    ]
    earth, probe = values(orbits.final_orbits(spark, tables(corpos_finais=states)))
    year_seconds = 365.256 * 86_400
    assert earth[3] and earth[4:] == pytest.approx(
        (0, radius, year_seconds), rel=1e-4, abs=1e-4
    )
    assert probe[3:] == (False, pytest.approx(3, rel=1e-4), None, None)


def test_two_bodies_have_equal_potential_energy(spark, tables):
    states = [body(1, 0, "A", 2e10, vx=1), body(1, 0, "B", 3e10, x=3, y=4)]
    actual = values(orbits.final_total_energy(spark, tables(corpos_finais=states)))
    potential = -G * 6e20 / 5
    assert actual[0][2:] == pytest.approx((1e10, potential, 1e10 + potential), rel=1e-4)
    assert actual[1][2:] == pytest.approx((0, potential, potential), rel=1e-4)


def test_trajectory_summary_for_triangular_path(spark, tables):
    vertices = [(0, 0), (3, 0), (3, 4), (0, 0)]
    trajectory = [
        body(1, i, "A", 1 + i, x, y, vx=i, vy=i) for i, (x, y) in enumerate(vertices)
    ]
    folder = tables(
        corpos=[*trajectory, body(1, 1, "B"), body(1, 3, "B")],
        resultados=[snapshot(1, 2)],
    )
    summary_a, summary_b = values(trajectories.trajectory_summary(spark, folder))
    assert summary_a[2:] == ("A", 4, 0, 3, 3 + 4 + 5, 5, math.sqrt(18), 4, True)
    assert summary_b[-1] is False


def test_merger_lineage_resolves_three_step_chain(spark, tables):
    # Each body outlives the previous one by one snapshot, and only adjacent bodies are in merger range.
    states = [
        body(
            1, iteration, f"P{index}", x=1.5e10 * index, id_corpo=10 * index + iteration
        )
        for index in range(4)
        for iteration in range(index + 1)
    ]
    lineage_df = trajectories.merger_lineage(spark, tables(corpos=states))
    actual = values(lineage_df, "body_id", "absorbed_by", "root_id", "mergers")
    assert actual == [
        (0, 10, 30, 3),
        (10, 20, 30, 2),
        (20, 30, 30, 1),
        (30, None, 30, 0),
    ]


def test_survival_curve_aggregates_two_runs(spark, tables):
    folder = tables(
        simulacao=[run(1, bodies=10, iterations=100), run(2, bodies=4, iterations=10)],
        resultados=[snapshot(1, 50), snapshot(1, 59), snapshot(2, 5)],
        corpos=[*system(1, 50, 9), *system(1, 59, 5), *system(2, 5, 1)],
    )
    assert values(totals.survival_curve(spark, folder)) == [(0, 5, 2, 0.375, 0.375)]


def test_reviewer_agreement_uses_latest_scores(spark, tables):
    scores = [
        (1, 1, "A"),
        (1, 4, "B"),
        (1, 4, "a"),
        (2, 5, "A"),
        (2, 2, "B"),
        (3, 3, "A"),
    ]
    folder = tables(status_avaliacoes=[rating(*score) for score in scores])
    assert values(raters.reviewer_agreement(spark, folder)) == [("A", "B", 2, 1, 1.5)]
