"""Check ingestion against hand-calculated results and a Python reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from orrery.model import EXPORT_HISTORY, FINAL_BODIES, LEDGER, MEASURES, RUN, RUNS
from orrery.operators.states_sql import RUN_DATE
from orrery.plans.export_dry_runs import DrillStop
from orrery.plans.ingest import ingest_and_export, ingest_delivery
from orrery.plans.loading import LOAD_QUARANTINE
from orrery.sources.store import open_store, create_scratch_stores
from tests.support import (
    NOW,
    body,
    call,
    ledger_row,
    run,
    run_sql,
    snapshot,
    fail_publish_after,
    system,
    values,
)


@pytest.fixture
def folder(tables):
    """Write already-exported run 5 and load records that create runs 6 to 8.

    Records for run 6 arrive early, on time and late.
    """
    records = [
        ("RESULTADO", snapshot(6, 1)),
        ("SIMULACAO", run(None)),
        ("RESULTADO", snapshot(6, 1)),
        *(("CORPO", state) for state in system(6, 1, 3)),
        ("SIMULACAO", run(None, bodies=0)),
        ("SIMULACAO", run(None)),
        ("CORPO", body(6, 1)),
        ("RESULTADO", snapshot(6, 2)),
        ("SIMULACAO", run(None)),
        ("RESULTADO", snapshot(7, 1)),
    ]
    return tables(
        simulacao=[run(5)],
        controle_exportacao=[ledger_row(5, "SUCESSO", 1), ledger_row(6, "SUCESSO", 9)],
        carga=[call(load_id, *record) for load_id, record in enumerate(records)] * 2,
    )


def test_creating_run_exports_point_in_time_state_of_previous_run(spark, folder):
    assert values(ingest_and_export(spark, folder)) == [
        (5, None, "SKIPPED", "SUCESSO", 0, 0),
        (6, 1, "EXPORTED", "SUCESSO", 2, 4),
        (7, 7, "NO_RESULTS", "PENDENTE", 1, 0),
        (8, 10, None, "PENDENTE", 0, 0),
    ]


@pytest.mark.parametrize("published", [1, 2])
def test_ingest_is_idempotent_on_restart(spark, folder, published):
    stores = create_scratch_stores(spark, folder)
    delivery_path = f"{folder}/carga.parquet"
    with fail_publish_after(published), pytest.raises(DrillStop):
        ingest_delivery(spark, delivery_path, *stores, NOW)
    ingest_delivery(spark, delivery_path, *stores, NOW)
    run_store, review_store = (open_store(spark, root) for root in stores)
    assert values(run_store.read(LEDGER), RUN, "num_tentativas") == [
        (5, 1),
        (6, 1),
        (7, 0),
        (8, 0),
    ]
    rejected = values(run_store.read(LOAD_QUARANTINE), "id_carga", "reason")
    assert rejected == [(0, "NO_PARENT"), (6, "NOT_POSITIVE")]
    assert (
        review_store.read(FINAL_BODIES).count(),
        review_store.read(EXPORT_HISTORY).count(),
    ) == (3, 1)


def test_empty_input_returns_no_rows(spark, empty):
    assert ingest_and_export(spark, empty).collect() == []


def reference_ingest(folder: str) -> list[tuple]:
    def fetch_rows(query: str) -> list[dict]:
        return run_sql(folder, query).to_pylist()

    def is_valid_body(state: dict) -> bool:
        return state["massa_corpo"] > 0 and state["densidade_corpo"] > 0

    eligibility_sql = f"""{RUN_DATE} IS NOT NULL AND qtd_corpos_inicial >= 200 AND tempo_interacoes > 0
        AND num_interacoes BETWEEN 100000 AND 500000 AS fit"""
    runs = {
        row[RUN]: row
        for row in fetch_rows(f"SELECT *, {eligibility_sql} FROM simulacao")
    }
    ledger = {
        row[RUN]: row["status_exportacao"]
        for row in fetch_rows("FROM controle_exportacao")
    }
    iterations = defaultdict(set)
    bodies = defaultdict(list)
    outcomes = {}
    insert_counts = Counter()
    for row in fetch_rows("FROM resultados"):
        iterations[row[RUN]].add(row["num_iteracao"])
    for row in fetch_rows("FROM corpos"):
        bodies[row[RUN], row["num_iteracao"]].append(row)

    def simulate_export(run_number: int) -> tuple[str, str | None]:
        final_bodies = bodies[run_number, max(iterations[run_number], default=None)]
        if ledger.get(run_number) == "SUCESSO":
            return "SKIPPED", "SUCESSO"
        if len(final_bodies) < 3:
            return (
                ("TOO_FEW", "SUCESSO")
                if iterations[run_number]
                else ("NO_RESULTS", "PENDENTE")
            )
        if runs[run_number]["fit"] and all(map(is_valid_body, final_bodies)):
            return "EXPORTED", "SUCESSO"
        return "FAILED", "FALHA" if run_number in ledger else None

    for record in fetch_rows(
        f"SELECT DISTINCT *, {eligibility_sql} FROM carga ORDER BY id_carga"
    ):
        record_type, run_number, iteration = (
            record["tipo"],
            record[RUN],
            record["num_iteracao"],
        )
        date, *run_metrics = (record[column] for column in RUNS.columns[1:])
        name, *measures = (record[column] for column in ("nome_corpo", *MEASURES))
        is_valid_run = (
            None not in (date, *run_metrics)
            and len(date) <= 50
            and min(run_metrics) > 0
        )
        is_new_iteration = iteration not in {None, *iterations[run_number]}
        if record_type == "SIMULACAO" and is_valid_run:
            previous_run = max(runs)
            outcomes[previous_run], ledger[previous_run] = simulate_export(previous_run)
            runs[previous_run + 1], ledger[previous_run + 1] = record, "PENDENTE"
        elif record_type == "RESULTADO" and run_number in runs and is_new_iteration:
            iterations[run_number].add(iteration)
            insert_counts[run_number, record_type] += 1
        elif (
            record_type == "CORPO"
            and iteration in iterations[run_number]
            and None not in (name, *measures)
        ):
            if (
                len(name) <= 100
                and all(map(math.isfinite, measures))
                and is_valid_body(record)
            ):
                bodies[run_number, iteration].append(record)
                insert_counts[run_number, record_type] += 1
    return [
        (
            run_number,
            runs[run_number].get("id_carga"),
            outcomes.get(run_number),
            ledger.get(run_number),
        )
        + (insert_counts[run_number, "RESULTADO"], insert_counts[run_number, "CORPO"])
        for run_number in sorted(runs)
    ]


def test_sample_ingest_matches_sequential_reference(spark, sample):
    assert values(ingest_and_export(spark, sample)) == reference_ingest(sample)
