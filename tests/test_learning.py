"""Test the fitted models against exact solutions, held-out runs and synthetic cases."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from orrery.functions.mechanics import GRAVITATIONAL_CONSTANT
from orrery.learning import anomalies, calibration, classes, prediction, similarity
from orrery.model import FINAL_BODIES, RATINGS, REVIEWED_RUNS, RUN, RUNS
from orrery.operators import states
from orrery.operators.states_sql import DISTANCE, SPEED, normalized_name_sql
from orrery.physics.stability import classify_system_stability
from orrery.sources.tables import read_table
from tests.support import body, collect_by_key, run, run_sql, snapshot, values

SOLAR_MASS = 2e30


@pytest.fixture(scope="module")
def large(data_folder) -> str:
    return str(data_folder / "sf0.1")


@pytest.mark.parametrize(
    "query",
    [
        calibration.calibrated_ratings,
        similarity.similar_final_states,
        prediction.predict_interest,
        prediction.predict_run_time,
        classes.cluster_body_classes,
        anomalies.detect_anomalous_runs,
        classify_system_stability,
    ],
)
def test_empty_tables_return_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


@pytest.mark.parametrize(
    "query, keys",
    [
        (prediction.predict_interest, "FROM simulacoes_avaliadas"),
        (
            prediction.predict_run_time,
            "FROM simulacao WHERE num_simulacao NOT IN (4, 5)",
        ),
        (classes.cluster_body_classes, "FROM corpos_finais WHERE nome_corpo <> 'Void'"),
        (anomalies.detect_anomalous_runs, "FROM simulacao"),
        (classify_system_stability, "FROM simulacao"),
    ],
)
def test_edge_cases_return_one_finite_result_per_key(spark, odd, query, keys):
    actual = values(query(spark, odd))
    assert [row[0] for row in actual] == sorted(
        run_sql(odd, keys).column(0).to_pylist()
    )
    assert all(
        math.isfinite(value)
        for row in actual
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("data, links_per_part", [("sample", 20), ("odd", 1000)])
def test_calibration_matches_closed_form_solution(
    spark, request, monkeypatch, data, links_per_part
):
    monkeypatch.setattr(calibration, "LINKS_PER_PART", links_per_part)
    data_dir = request.getfixturevalue(data)
    ratings = run_sql(
        data_dir,
        f"""SELECT num_simulacao, {normalized_name_sql("avaliador")}, nota_interesse FROM status_avaliacoes
            WHERE nota_interesse BETWEEN 1 AND 5""",
    )
    runs, raters, scores = (column.to_numpy() for column in ratings.columns)
    design = (
        np.hstack([labels[:, None] == np.unique(labels) for labels in (runs, raters)])
        * 1.0
    )
    normal_matrix = design.T @ design + 2 * np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (scores - scores.mean()))
    expected = [
        (
            run_id,
            np.sum(runs == run_id),
            scores[runs == run_id].mean(),
            scores.mean() + effect,
        )
        for run_id, effect in zip(np.unique(runs), effects)
    ]
    actual = values(calibration.calibrated_ratings(spark, data_dir))
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


@pytest.mark.parametrize("data", ["large", "odd"])
def test_similarity_search_has_high_recall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    feature_table = run_sql(
        data_dir,
        f"""SELECT num_simulacao, log10(count(*)), log10(sum(massa_corpo)),
                   log10(1 + avg({DISTANCE})), log10(1 + avg({SPEED}))
            FROM corpos_finais WHERE massa_corpo > 0 GROUP BY 1 ORDER BY 1""",
    )
    runs, *features = (column.to_numpy() for column in feature_table.columns)
    distance_matrix = np.sqrt(
        sum(np.square(feature[:, None] - feature) for feature in features)
    )
    actual = np.array(values(similarity.similar_final_states(spark, data_dir))).reshape(
        -1, 5, 4
    )
    query_ids, ranks, neighbours, distances = actual.transpose(2, 0, 1)
    assert (query_ids == runs[:, None]).all() and (ranks == np.arange(1, 6)).all()
    assert all(len({run_id, *row}) == 6 for run_id, row in zip(runs, neighbours))
    assert (np.diff(distances) >= 0).all()
    exact_distances = np.take_along_axis(
        distance_matrix, np.searchsorted(runs, neighbours), axis=1
    )
    np.testing.assert_allclose(distances, exact_distances, atol=1e-9)
    assert np.mean(exact_distances <= np.sort(distance_matrix)[:, [5]]) >= 0.98


@pytest.mark.parametrize("runs, each", [(1, 0), (3, 2), (700, 5)])
def test_identical_runs_get_available_neighbours_up_to_limit(spark, tables, runs, each):
    data_dir = tables(corpos_finais=[body(run_id, 0) for run_id in range(runs)])
    actual = values(
        similarity.similar_final_states(spark, data_dir), RUN, "neighbour", "distance"
    )
    assert len(set(actual)) == runs * each
    assert all(
        run_id != neighbour and distance == 0 for run_id, neighbour, distance in actual
    )


def test_interest_model_generalizes_without_label_leakage(spark, large):
    baseline = (
        prediction.predict_interest(spark, large).toPandas().set_index(RUN).sort_index()
    )
    assert baseline.score.between(0, 1).all()
    holdout = baseline[baseline.held_out].dropna()
    positives, negatives = (
        holdout.score[holdout.label == label].to_numpy() for label in (True, False)
    )
    assert len(holdout) >= 200 and np.mean(positives[:, None] > negatives) >= 0.8

    source = {
        t.name: read_table(spark, large, t)
        for t in (REVIEWED_RUNS, FINAL_BODIES, RATINGS)
    }
    flipped = expr("if(num_simulacao % 5 = 0, 6 - nota_interesse, nota_interesse)")
    source[RATINGS.name] = source[RATINGS.name].withColumn("nota_interesse", flipped)
    retrained = (
        prediction.predict_interest(spark, source)
        .toPandas()
        .set_index(RUN)
        .sort_index()
    )
    np.testing.assert_allclose(retrained.score, baseline.score, rtol=1e-9)


def test_run_time_model_generalizes_without_label_leakage(spark, sample):
    baseline = (
        prediction.predict_run_time(spark, sample)
        .toPandas()
        .set_index(RUN)
        .sort_index()
    )
    errors = (baseline.predicted_seconds / baseline.tempo_interacoes - 1).abs()[
        baseline.held_out
    ]
    assert len(errors) >= 50 and errors.median() <= 0.15

    slowed = expr("if(num_simulacao % 5 = 0, 9, 1) * tempo_interacoes")
    source = {
        RUNS.name: read_table(spark, sample, RUNS).withColumn(
            "tempo_interacoes", slowed
        )
    }
    retrained = (
        prediction.predict_run_time(spark, source)
        .toPandas()
        .set_index(RUN)
        .sort_index()
    )
    np.testing.assert_allclose(
        retrained.predicted_seconds, baseline.predicted_seconds, rtol=1e-9
    )


def test_run_time_model_is_robust_to_training_outliers(spark, sample):
    stalled = expr("if(num_simulacao % 10 = 1, 50, 1) * tempo_interacoes")
    source = {
        RUNS.name: read_table(spark, sample, RUNS).withColumn(
            "tempo_interacoes", stalled
        )
    }
    holdout = prediction.predict_run_time(spark, source).where("held_out").toPandas()
    assert (
        holdout.predicted_seconds / holdout.tempo_interacoes - 1
    ).abs().median() <= 0.15


@pytest.mark.parametrize("diagonal, target", [(1.0, math.nan), (-1.0, 1.0)])
def test_solver_raises_convergence_error_on_invalid_system(spark, diagonal, target):
    system_df = spark.createDataFrame(
        [(1, diagonal, target)], ["key", "diagonal", "target"]
    )
    with pytest.raises(calibration.ConvergenceError):
        calibration.conjugate_gradient(
            system_df, lambda v: v.selectExpr("key", "0D AS value"), 1e-9
        )


def test_predictions_are_valid_with_minimal_training_data(spark, odd, tables):
    assert all(
        0 < row.score < 1 for row in prediction.predict_interest(spark, odd).collect()
    )
    for runs in ([run(5)], [run(1)], [run(1, seconds=10), run(2, seconds=1000)]):
        predicted = prediction.predict_run_time(spark, tables(simulacao=runs)).collect()
        assert len(predicted) == len(runs)
        assert all(0 < row.predicted_seconds < math.inf for row in predicted)


def test_clusters_explain_at_least_90_percent_of_variance(spark, sample):
    clustered = classes.cluster_body_classes(spark, sample).toPandas()
    features = clustered[["log_mass", "log_density"]]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(clustered.body_class).transform("mean")
    assert (
        np.square(residuals.to_numpy()).sum()
        <= 0.1 * np.square(scaled.to_numpy()).sum()
    )
    masses = clustered.groupby("body_class").log_mass.mean()
    assert list(masses.index) == [0, 1, 2, 3, 4] and masses.is_monotonic_increasing


@pytest.mark.parametrize(
    "masses, expected",
    [
        ([0.3] * 7, [0] * 7),
        ([3e5, 3e5, 3e5, 7.0, -1.0], [1, 1, 1, 0]),
        ([1.0, 1.0001, 1.0002, 1.0003, 1e300], [0, 1, 2, 3, 4]),
    ],
)
def test_cluster_count_is_limited_by_distinct_points(spark, tables, masses, expected):
    data_dir = tables(corpos_finais=[body(1, 0, mass=mass) for mass in masses])
    actual = values(
        classes.cluster_body_classes(spark, data_dir), "id_corpo", "body_class"
    )
    assert [body_class for _, body_class in actual] == expected


def planetary_system(
    run_id, periods, boost=lambda step: 1.0, sun=lambda step: SOLAR_MASS
) -> list[dict]:
    """Build four snapshots of planets in circular orbits. ``boost`` scales their speed per step."""
    rows = []
    for step in range(4):
        rows.append(body(run_id, step, "Sun", sun(step)))
        for period in periods:
            radius = 1e11 * period ** (2 / 3)
            angle = step / period
            speed = boost(step) * math.sqrt(
                GRAVITATIONAL_CONSTANT * SOLAR_MASS / radius
            )
            x, y = math.cos(angle), math.sin(angle)
            state_vector = radius * x, radius * y, -speed * y, speed * x
            rows.append(body(run_id, step, f"Planet {period}", 1e24, *state_vector))
    return rows


def write_state_tables(tables, rows: list[dict]) -> str:
    """Write tables for the given body states, adding run 99 with no states."""
    keys = {(row[RUN], row["num_iteracao"]) for row in rows}
    runs = [run(run_id) for run_id in {99, *(run_id for run_id, _ in keys)}]
    return tables(
        simulacao=runs, resultados=[snapshot(*key) for key in keys], corpos=rows
    )


@pytest.mark.parametrize("crowded_from", [1000, 3])
def test_classifies_stability_of_synthetic_systems(
    spark, tables, monkeypatch, crowded_from
):
    monkeypatch.setattr(states, "CROWDED_SNAPSHOT_ROWS", crowded_from)
    rows = [
        *planetary_system(1, [1, 1.8, 7]),
        *planetary_system(2, [1, 1.5, 7]),
        *planetary_system(3, [1, 2], boost=lambda step: 1 + step / 20),
        *planetary_system(4, [1], boost=lambda step: 2),
        *planetary_system(5, []),
        # Only the fifth and sixth of six equal-mass bodies resonate.
        *planetary_system(6, [1, 1.8, 7, 26, 100, 200]),
        # With this many bodies, one pair matches a resonance ratio by chance.
        *planetary_system(7, [0.5, *(1.07**step for step in range(30))]),
    ]
    result_df = classify_system_stability(spark, write_state_tables(tables, rows))
    assert values(result_df, RUN, "stability", "resonance") == [
        (1, "STABLE", None),
        (2, "RESONANT", "3:2"),
        (3, "CHAOTIC", None),
        (4, "CHAOTIC", None),
        (5, "UNDETERMINED", None),
        (6, "RESONANT", "2:1"),
        (7, "STABLE", "2:1"),
        (99, "UNDETERMINED", None),
    ]


def test_resonance_detection_ignores_intervening_bodies(spark, tables):
    def build_system_with_masses(run_id: int, masses: dict[float, float]) -> list[dict]:
        mass_by_name = {f"Planet {period}": mass for period, mass in masses.items()}
        rows = planetary_system(run_id, masses)
        return [
            row | {"massa_corpo": mass_by_name.get(row["nome_corpo"], SOLAR_MASS)}
            for row in rows
        ]

    rng = random.Random(3)
    rows = [
        *build_system_with_masses(1, {1: 1e24, 1.2: 1e19, 1.5: 1e24}),
        *build_system_with_masses(
            2, {1: 1e26, 2.5: 1e24} | {rng.uniform(1, 2.5): 1e19 for _ in range(50)}
        ),
        *planetary_system(3, [1, 1.41, 2]),
        *planetary_system(4, [1.5**step for step in range(25)]),
        # A period match with a body of negligible mass does not make a massive body resonant.
        *build_system_with_masses(5, {1: 1e24, 2: 1e19, 7: 1e24}),
        *planetary_system(6, [rng.uniform(1, 5) for _ in range(60)]),
    ]
    result_df = classify_system_stability(spark, write_state_tables(tables, rows))
    assert values(result_df, RUN, "stability", "resonance", "resonant_mass_share") == [
        (1, "RESONANT", "3:2", pytest.approx(1, abs=1e-4)),
        (2, "RESONANT", "5:2", pytest.approx(1, abs=1e-4)),
        (3, "RESONANT", "2:1", pytest.approx(2 / 3)),
        (4, "RESONANT", "3:2", pytest.approx(1)),
        (5, "STABLE", None, None),
        (6, "STABLE", None, None),
        (99, "UNDETERMINED", None, None),
    ]


def test_flags_only_runs_with_injected_anomalies(spark, tables):
    rng = random.Random(2)
    normal_systems = (
        planetary_system(n, [rng.uniform(0.5, 2), rng.uniform(3, 9)]) for n in range(60)
    )
    rows = [
        *(row for system in normal_systems for row in system),
        *planetary_system(70, [1, 4], sun=lambda step: SOLAR_MASS * (1 - step / 10)),
        *planetary_system(71, [1, 4], boost=lambda step: -1 if step == 3 else 1),
        *planetary_system(72, [1, 4e6]),
    ]
    actual = collect_by_key(
        anomalies.detect_anomalous_runs(spark, write_state_tables(tables, rows))
    )
    flagged = {run_id: row.signal for run_id, row in actual.items() if row.anomalous}
    assert flagged == {70: "mass_change", 71: "momentum_change", 72: "reach"}
    assert len(actual) == 64 and actual[99].score is None
