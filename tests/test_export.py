from unittest import mock

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import expr

from orrery.model import (
    BODIES,
    LOAD_RECORDS,
    EXPORT_HISTORY,
    FINAL_BODIES,
    FINAL_RESULTS,
    LEDGER,
    PURGE_LOG,
    RATINGS,
    REVIEW_DATA_TABLES,
    REVIEWED_RUNS,
    RUN,
    RUNS,
)
from orrery.plans import cycles, export
from orrery.plans.cascades import delete_cascading
from orrery.plans.export_dry_runs import DrillStop
from orrery.plans.loading import load_calls, load_feed
from orrery.sources import folders
from orrery.sources.store import Transaction, open_store, create_scratch_stores
from tests.support import (
    NOW,
    ago,
    collect_by_key,
    call,
    ledger_row,
    rating_request,
    result,
    reviewed,
    run,
    snapshot,
    fail_publish_after,
    system,
    values,
)


@pytest.fixture
def folder(tables):
    """Write three runs: 1 was exported but has since failed, 2 is new, 3 violates two constraints."""
    return tables(
        simulacao=[run(1, bodies=300), run(2), run(3, date="yesterday", bodies=10)],
        resultados=[snapshot(run_number, 10) for run_number in (1, 2, 3)],
        corpos=[*system(1, 10, 5), *system(2, 10, 3), *system(3, 10, 3)],
        controle_exportacao=[ledger_row(1, "FALHA", 1, ago(days=1)), ledger_row(3)],
        simulacoes_avaliadas=[reviewed(1, ago(days=3), "EM_ANALISE")],
        resultados_finais=[result(1, 5)],
        corpos_finais=system(1, 5, 9),
        pedidos=[rating_request(1, 2, 5)],
    )


def collect_store_contents(spark, run_root, review_root) -> list:
    run_store = open_store(spark, run_root)
    review_store = open_store(spark, review_root)
    return [
        values(run_store.read(LEDGER)),
        *(values(review_store.read(table)) for table in REVIEW_DATA_TABLES),
    ]


def test_retry_preserves_review_status_without_duplicating_bodies(spark, folder):
    stores = create_scratch_stores(spark, folder)
    assert values(export.retry_failed(spark, *stores, NOW), RUN, "outcome") == [
        (1, "EXPORTED")
    ]
    run_store, review_store = (open_store(spark, root) for root in stores)
    reviewed_run = collect_by_key(review_store.read(REVIEWED_RUNS))[1]
    assert (reviewed_run.status_avaliacao, reviewed_run.data_importacao) == (
        "EM_ANALISE",
        NOW,
    )
    assert (reviewed_run.qtd_corpos_inicial, reviewed_run.qtd_corpos_finais) == (250, 5)
    assert review_store.read(FINAL_BODIES).count() == 5
    ledger_rows = values(
        run_store.read(LEDGER), RUN, "status_exportacao", "num_tentativas"
    )
    assert ledger_rows == [(1, "SUCESSO", 2), (3, "PENDENTE", 0)]


def test_invalid_run_reports_violations_without_blocking_other_runs(spark, folder):
    stores = create_scratch_stores(spark, folder)
    requested_df = spark.createDataFrame(
        [(2,), (3,), (3,), (9,), (None,)], f"{RUN} bigint"
    )
    outcomes_df = export.export_runs(spark, *stores, NOW, requested_df)
    assert values(outcomes_df, RUN, "outcome") == [
        (2, "EXPORTED"),
        (3, "FAILED"),
        (9, "NOT_FOUND"),
    ]
    run_store, review_store = (open_store(spark, root) for root in stores)
    error_message = collect_by_key(run_store.read(LEDGER))[3].mensagem_erro
    assert (
        error_message == "Regras violadas: chk_data_simulacao, chk_qtd_corpos_inicial"
    )
    assert all(
        (3,) not in values(review_store.read(table), RUN)
        for table in REVIEW_DATA_TABLES
    )
    assert values(review_store.read(FINAL_BODIES).groupBy(RUN).count()) == [
        (1, 9),
        (2, 3),
    ]


def test_strict_export_updates_counts_and_skips_derived_columns_and_history(
    spark, folder
):
    stores = create_scratch_stores(spark, folder)
    export.export_runs(spark, *stores, NOW, strict=True)
    run_store, review_store = (open_store(spark, root) for root in stores)
    reviewed_runs = values(
        review_store.read(REVIEWED_RUNS), RUN, "qtd_corpos_inicial", "status_avaliacao"
    )
    assert reviewed_runs == [(1, 300, "EM_ANALISE"), (2, 250, "PENDENTE")]
    assert values(review_store.read(FINAL_RESULTS)) == [(1, 10, 7200), (2, 10, 7200)]
    derived_values = values(
        review_store.read(FINAL_BODIES), "energia_total", "momento_angular"
    )
    assert derived_values == [(None, None)] * 8
    assert review_store.read(EXPORT_HISTORY).isEmpty()
    assert values(run_store.read(LEDGER), RUN) == [(1,), (3,)]


@pytest.mark.parametrize("published", [0, 1])
def test_export_recovers_from_interrupted_publish_to_either_store(
    spark, folder, published
):
    baseline_stores = create_scratch_stores(spark, folder)
    stores = create_scratch_stores(spark, folder)
    export.export_waiting(spark, *baseline_stores, NOW)
    before = collect_store_contents(spark, *stores)
    with fail_publish_after(published), pytest.raises(DrillStop):
        export.export_waiting(spark, *stores, NOW)
    ledger_rows, *review_tables = collect_store_contents(spark, *stores)
    assert ledger_rows == before[0]
    assert (
        review_tables
        == (collect_store_contents(spark, *baseline_stores) if published else before)[
            1:
        ]
    )
    export.export_waiting(spark, *stores, NOW)
    assert collect_store_contents(spark, *stores) == collect_store_contents(
        spark, *baseline_stores
    )


@pytest.mark.parametrize("published", [0, 1, 2])
def test_catch_up_is_idempotent_on_restart(spark, tables, published):
    late_records = [
        ("RESULTADO", snapshot(1, 10)),
        *(("CORPO", state) for state in system(1, 10, 3)),
    ]
    folder = tables(
        simulacao=[run(1)],
        carga=[call(load_id, *record) for load_id, record in enumerate(late_records)],
    )
    stores = create_scratch_stores(spark, folder)
    delivery_path = f"{folder}/carga.parquet"
    with fail_publish_after(published), pytest.raises(DrillStop):
        cycles.catch_up(spark, delivery_path, *stores, NOW)
    cycles.catch_up(spark, delivery_path, *stores, NOW)
    assert open_store(spark, stores[0]).read(BODIES).count() == 3
    assert [len(rows) for rows in collect_store_contents(spark, *stores)] == [
        1,
        1,
        1,
        3,
        1,
        0,
    ]


@pytest.mark.parametrize("published", [1, 2, 3])
def test_nightly_job_skips_completed_stages_on_restart(spark, folder, published):
    stores = create_scratch_stores(spark, folder)
    requests_path = f"{folder}/pedidos.parquet"
    with fail_publish_after(published), pytest.raises(DrillStop):
        cycles.run_nightly(spark, *stores, requests_path, NOW)
    for _ in range(2):
        report_df = cycles.run_nightly(spark, *stores, requests_path, NOW)
    statuses = values(report_df, RUN, "status_avaliacao")
    assert statuses == [(1, "EM_ANALISE"), (2, "INTERESSE_CIENTIFICO")]
    run_store, review_store = (open_store(spark, root) for root in stores)
    assert values(run_store.read(LEDGER), RUN, "num_tentativas") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    row_counts = [
        review_store.read(table).count()
        for table in (EXPORT_HISTORY, RATINGS, PURGE_LOG)
    ]
    assert row_counts == [2, 1, 1]


@pytest.mark.parametrize(
    "job, strict", [(export.export_runs, False), (export.retry_failed, True)]
)
def test_export_counts_attempts_once_after_write_conflict_or_restart(
    spark, folder, job, strict
):
    baseline_stores, conflict_stores, restart_stores = (
        create_scratch_stores(spark, folder) for _ in range(3)
    )
    expected = values(
        job(spark, *baseline_stores, NOW, strict=strict)
    ), collect_store_contents(spark, *baseline_stores)
    original_publish = Transaction.publish

    def publish_with_concurrent_write(transaction: Transaction):
        published_store = original_publish(transaction)
        if published_store.root == conflict_stores[1]:
            original_publish(Transaction(open_store(spark, conflict_stores[0])))
        return published_store

    with mock.patch.object(Transaction, "publish", publish_with_concurrent_write):
        outcomes_df = job(spark, *conflict_stores, NOW, strict=strict)
    assert (
        values(outcomes_df),
        collect_store_contents(spark, *conflict_stores),
    ) == expected

    with fail_publish_after(1), pytest.raises(DrillStop):
        job(spark, *restart_stores, NOW, strict=strict)
    assert (
        values(job(spark, *restart_stores, NOW, strict=strict)),
        collect_store_contents(spark, *restart_stores),
    ) == expected


def test_export_skips_exported_bodies_and_preserves_unaffected_ledger_files(
    spark, folder
):
    stores = create_scratch_stores(spark, folder)
    files_before = open_store(spark, stores[0]).read(LEDGER).inputFiles()
    export.export_runs(spark, *stores, NOW, spark.range(2, 3).toDF(RUN))
    run_store = open_store(spark, stores[0])
    assert set(files_before) < set(run_store.read(LEDGER).inputFiles())
    export_plan = export.plan_export(run_store, NOW)
    assert set(values(export_plan.final_bodies, RUN)) == {(1,)}
    assert collect_by_key(export_plan.outcomes)[2][1:4] == ("ALREADY_DONE", 10, 3)


@pytest.mark.parametrize("took_effect", [False, True])
def test_publish_error_fails_export_unless_write_was_committed(
    spark, folder, took_effect
):
    stores = create_scratch_stores(spark, folder)
    original_create_text = folders.create_text

    def fail_review_store_write(session, path: str, text: str) -> bool:
        if path.startswith(stores[1]):
            if took_effect:
                original_create_text(session, path, text)
            raise OSError("the file system does not answer")
        return original_create_text(session, path, text)

    with mock.patch.object(folders, "create_text", fail_review_store_write):
        outcomes_df = export.retry_failed(spark, *stores, NOW)
    assert values(outcomes_df, "outcome") == [
        ("EXPORTED" if took_effect else "WRITE_FAILED",)
    ]
    ledger_rows, _, _, bodies, _, _ = collect_store_contents(spark, *stores)
    assert (*ledger_rows[0][2:4], len(bodies)) == (
        ("SUCESSO", 2, 5) if took_effect else ("FALHA", 2, 9)
    )


@pytest.mark.parametrize(
    "mistake, error",
    [("no_such_column", AnalysisException), ("massa_corpo / 0", PySparkException)],
)
def test_programming_errors_propagate_without_publishing(
    spark, folder, monkeypatch, mistake, error
):
    stores = create_scratch_stores(spark, folder)
    monkeypatch.setattr(export, "kinetic_energy", lambda: expr(mistake))
    with pytest.raises(error):
        export.export_runs(spark, *stores, NOW)
    assert [open_store(spark, root).version for root in stores] == [1, 1]


def test_ids_of_deleted_run_are_not_reused(spark, folder):
    run_store = open_store(spark, create_scratch_stores(spark, folder)[0])
    max_body_id = max(values(run_store.read(BODIES), "id_corpo"))[0]
    delete_cascading(run_store, RUNS, spark.range(3, 4).toDF(RUN))
    load_records = [
        call(1, "SIMULACAO", run(None)),
        call(2, "CORPO", system(1, 10, 1)[0]),
    ]
    loaded_df = load_calls(
        spark.createDataFrame(load_records, LOAD_RECORDS.schema), run_store.root
    )
    assert values(loaded_df, RUN, "id_corpo") == [(1, max_body_id + 1), (4, None)]
