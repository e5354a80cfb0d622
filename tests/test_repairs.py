import pytest
from pyspark.sql.functions import col, lit

from orrery.model import (
    BODIES,
    EXPORT_HISTORY,
    FINAL_BODIES,
    LEDGER,
    REVIEW_STORE_TABLES,
    REVIEWED_RUNS,
    RUN,
    RUN_STORE_TABLES,
)
from orrery.plans import repairs
from orrery.plans.export import export_runs, retry_failed
from orrery.sources.store import open_store, create_scratch_store, create_scratch_stores
from tests.support import NOW, run, snapshot, system, values


def test_run_marked_as_failed_is_reexported(spark, tables):
    folder = tables(
        simulacao=[run(2)], resultados=[snapshot(2, 9)], corpos=system(2, 9, 5)
    )
    store_roots = create_scratch_stores(spark, folder)
    export_runs(spark, *store_roots, NOW)
    assignments = {"status_exportacao": lit("FALHA")}
    repairs.update_rows(
        open_store(spark, store_roots[0]), LEDGER, col(RUN) == 2, assignments
    )
    retry_failed(spark, *store_roots, NOW)
    run_store, review_store = (open_store(spark, root) for root in store_roots)
    assert values(run_store.read(LEDGER), "status_exportacao", "num_tentativas") == [
        ("SUCESSO", 2)
    ]
    assert (
        review_store.read(EXPORT_HISTORY).count(),
        review_store.read(FINAL_BODIES).count(),
    ) == (2, 5)


@pytest.mark.parametrize(
    "table, column, value, reason",
    [
        (BODIES, "massa_corpo", -1, "chk_massa"),
        (BODIES, "num_iteracao", 3, "cannot assign"),
        (LEDGER, "no_such_column", 3, "cannot assign"),
        (LEDGER, "status_exportacao", "DONE", "NOT_ALLOWED"),
    ],
)
def test_invalid_update_leaves_store_unchanged(
    spark, odd, table, column, value, reason
):
    store = open_store(spark, create_scratch_store(spark, odd, RUN_STORE_TABLES))
    with pytest.raises(repairs.UpdateRejectedError, match=reason):
        repairs.update_rows(store, table, col(RUN) == 2, {column: lit(value)})
    assert open_store(spark, store.root) == store


def test_delete_cascades_and_keeps_rows_with_null_predicate(spark, odd):
    store = open_store(spark, create_scratch_store(spark, odd, REVIEW_STORE_TABLES))
    store = repairs.delete_rows(
        store, REVIEWED_RUNS, col("status_avaliacao") != "EM_ANALISE"
    )
    assert values(store.read(REVIEWED_RUNS), RUN) == [(3,), (4,), (5,)]
    assert set(values(store.read(FINAL_BODIES), RUN)) == {(3,), (601,)}
