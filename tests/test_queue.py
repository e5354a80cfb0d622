"""Test the request queue against a sequential pure-Python reference implementation."""

import random

import pytest

from orrery.model import (
    BODIES,
    EXPORT_HISTORY,
    FINAL_BODIES,
    LEDGER,
    RATINGS,
    RUN,
    RUNS,
)
from orrery.operators import ordering
from orrery.plans import moves
from orrery.plans.export_dry_runs import DrillStop
from orrery.plans.queue import apply_request_queue, work_off
from orrery.sources.store import open_store, create_scratch_stores
from tests.support import (
    NOW,
    ledger_row,
    request,
    reviewed,
    run,
    snapshot,
    fail_publish_after,
    system,
    values,
)

_OPERATION_WEIGHTS = dict(
    RENUMERAR=9, EXPORTAR=3, AVALIAR=3, CONSULTAR=1, EXCLUIR=0.4, avaliar=0.3
)
# Final body count per run. Run 0 has no snapshot, and every fourth run is too small to export.
_BODY_COUNTS_BY_RUN = {run_id: run_id for run_id in range(14)}
_ORPHAN_RUN = 14


def export_outcome(state: dict) -> str:
    if state["size"] < 3:
        return "TOO_FEW" if state["size"] else "NO_RESULTS"
    if state["done"]:
        return "ALREADY_DONE"
    state["attempts"] += 1
    state["done"] = state["size"] % 4 > 0
    return "EXPORTED" if state["done"] else "FAILED"


def reference_process_requests(
    requests: list[dict],
) -> tuple[list[str], dict, list[tuple]]:
    """Apply requests in order; return outcomes, remaining runs by ID and exports with body counts."""
    runs = {
        run_id: {"size": size, "done": False, "attempts": 0}
        for run_id, size in _BODY_COUNTS_BY_RUN.items()
    }
    outcomes, exports = [], []
    for req in requests:
        operation, run_id, new_id = req["operacao"], req[RUN], req["novo_num_simulacao"]
        if operation == "AVALIAR":
            is_valid = req["nota_interesse"] > 0 and run_id in {2, *dict(exports)}
            outcome = "RATED" if is_valid else "REJECTED"
        elif operation.islower() or run_id not in runs:
            outcome = "UNKNOWN_TYPE" if operation.islower() else "NOT_FOUND"
        elif operation == "CONSULTAR":
            outcome = "FOUND"
        elif operation == "EXPORTAR":
            outcome = export_outcome(runs[run_id])
            exports += [(run_id, runs[run_id]["size"])] * (outcome == "EXPORTED")
        elif operation == "EXCLUIR":
            outcome, _ = "DELETED", runs.pop(run_id)
        elif new_id in (None, _ORPHAN_RUN, *runs):
            outcome = "REJECTED"
        else:
            outcome, runs[new_id] = "RENUMBERED", runs.pop(run_id)
        outcomes.append(outcome)
    return outcomes, runs, exports


def test_queue_restarted_after_failure_matches_sequential_reference(spark, tables):
    rng = random.Random(7)
    run_ids = [None, *range(19)]
    requests = [
        request(
            request_id,
            operation,
            rng.choice(run_ids),
            novo_num_simulacao=rng.choice(run_ids),
        )
        | {"avaliador": "Rater one", "nota_interesse": rng.randint(0, 5)}
        for request_id, operation in enumerate(
            rng.choices(
                list(_OPERATION_WEIGHTS), list(_OPERATION_WEIGHTS.values()), k=400
            )
        )
    ]
    data_dir = tables(
        simulacao=[
            run(run_id, bodies=250 if size % 4 else 10)
            for run_id, size in _BODY_COUNTS_BY_RUN.items()
        ],
        resultados=[snapshot(run_id, 1) for run_id in range(1, _ORPHAN_RUN + 1)],
        corpos=[
            state
            for run_id, size in _BODY_COUNTS_BY_RUN.items()
            for state in system(run_id, 1, size)
        ],
        controle_exportacao=list(map(ledger_row, _BODY_COUNTS_BY_RUN)),
        simulacoes_avaliadas=[reviewed(2)],
        pedidos=requests + requests[::3],
    )
    stores = create_scratch_stores(spark, data_dir)
    requests_path = f"{data_dir}/pedidos.parquet"
    with fail_publish_after(3), pytest.raises(DrillStop):
        work_off(spark, requests_path, *stores, NOW)
    result_df = work_off(spark, requests_path, *stores, NOW)

    outcomes, runs, exports = reference_process_requests(requests)
    assert len(dict(exports)) < len(exports)
    assert values(result_df, "id_pedido", "outcome") == list(enumerate(outcomes))
    source_store, review_store = (open_store(spark, root) for root in stores)
    attempts = {run_id: state["attempts"] for run_id, state in runs.items()}
    assert values(source_store.read(LEDGER), RUN, "num_tentativas") == sorted(
        attempts.items()
    )
    body_counts = {
        run_id: state["size"] for run_id, state in runs.items() if state["size"]
    }
    assert dict(values(source_store.read(BODIES).groupBy(RUN).count())) == body_counts
    history = values(
        review_store.read(EXPORT_HISTORY), "id_exportacao", RUN, "qtd_corpos_exportados"
    )
    assert [event[1:] for event in history] == exports
    assert dict(values(review_store.read(FINAL_BODIES).groupBy(RUN).count())) == dict(
        exports
    )
    assert review_store.read(RATINGS).count() == outcomes.count("RATED")


def test_replay_skips_requests_guaranteed_to_fail(spark, tables):
    unknown_source = [(500, 501)] * 30
    invalid_target = [(1, None), (1, 1), (1, 2)] * 30
    same_source = [(4, new_id) for new_id in range(100, 130)]
    same_target = [(run_id, 200) for run_id in range(10, 40)]
    requests = [request(request_id, "EXCLUIR", 3) for request_id in range(30)] + [
        request(request_id, "RENUMERAR", run_id, novo_num_simulacao=new_id)
        for request_id, (run_id, new_id) in enumerate(
            unknown_source + invalid_target + same_source + same_target, 30
        )
    ]
    data_dir = tables(simulacao=list(map(run, range(40))), pedidos=requests)
    source_store = open_store(spark, create_scratch_stores(spark, data_dir)[0])
    queue_df = spark.read.parquet(f"{data_dir}/pedidos.parquet")
    replayed_df = moves.replay_moves(queue_df, source_store, limit=10).select(
        "id_pedido", "outcome", "origin"
    )
    assert values(replayed_df) == [
        (0, "DELETED", 3),
        (150, "RENUMBERED", 4),
        (180, "RENUMBERED", 10),
    ]


def test_long_chain_is_replayed_in_bounded_groups(spark, tables, monkeypatch):
    rng = random.Random(3)
    origin_by_id = {n: n for n in range(6)}
    requests = []
    expected = []
    for request_id in range(-300, 300, 3):
        # Run ID 0 is a hot key (a third of the requests), and all IDs form one connected component.
        run_id, new_id = rng.choices([None, *range(11)], [1, 6, *[1] * 10], k=2)
        (operation,) = rng.choices(["RENUMERAR", "CONSULTAR", "EXCLUIR"], [40, 15, 1])
        origin = origin_by_id.get(run_id)
        is_target_free = operation == "RENUMERAR" and new_id not in (
            None,
            10,
            *origin_by_id,
        )
        moved = origin is not None and (operation == "EXCLUIR" or is_target_free)
        if moved:
            del origin_by_id[run_id]
            origin_by_id |= {new_id: origin} if is_target_free else {}
        requests.append(
            request(request_id, operation, run_id, novo_num_simulacao=new_id)
        )
        expected.append((request_id, origin, moved))
    data_dir = tables(
        simulacao=[*map(run, range(6))], resultados=[snapshot(10, 1)], pedidos=requests
    )
    source_store = open_store(spark, create_scratch_stores(spark, data_dir)[0])
    queue_df = spark.read.parquet(f"{data_dir}/pedidos.parquet")
    limit = 40
    group_sizes = []

    def replay_spy(df, replay=moves._replay_groups):
        group_sizes.extend(size for _, size in values(df.groupBy("group").count()))
        return replay(df)

    monkeypatch.setattr(moves, "_replay_groups", replay_spy)
    monkeypatch.setattr(ordering, "BLOCK_BITS", 5)
    replayed_df = moves.replay_moves(queue_df, source_store, limit)
    resolved_df = moves.with_origins(
        queue_df, len(requests), replayed_df, source_store.read(RUNS)
    )
    assert values(resolved_df.fillna(False), "id_pedido", "origin", "moved") == expected
    assert max(group_sizes) <= limit and sum(group_sizes) > 2 * limit


def test_empty_queue_returns_no_rows(spark, empty):
    assert apply_request_queue(spark, empty).collect() == []
