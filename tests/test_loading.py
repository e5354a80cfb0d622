import pytest

from orrery.model import BODIES, LOAD_RECORDS, RUN, RUN_STORE_TABLES, RUNS, SNAPSHOTS
from orrery.operators.groups import without_repeats
from orrery.operators.lookup import BROADCAST_BYTES_SETTING
from orrery.plans.loading import (
    LOAD_QUARANTINE,
    LoadRejectedError,
    load_calls,
    load_delivery,
)
from orrery.sources.folders import exists, written_for_now
from orrery.sources.store import open_store, create_scratch_store
from tests.support import body, call, executed_plan, run, snapshot, values, write_rows

CALL_BATCH = [
    call(1, "CORPO", body(7, 5, "Too early")),
    call(2, "RESULTADO", snapshot(7, 5)),
    call(3, "SIMULACAO", run(None, bodies=0)),
    call(4, "CORPO", body(7, 5, "First")),
    call(5, "SIMULACAO", run(None, date="soon")),
    call(6, "RESULTADO", snapshot(7, 5)),
    call(7, "RESULTADO", snapshot(8, 0)),
    call(8, "CORPO", body(7, 0, "Second")),
]


@pytest.fixture
def root(spark, tables):
    data_dir = tables(
        simulacao=[run(7)],
        resultados=[snapshot(7, 0)],
        corpos=[body(7, 0, id_corpo=40)],
    )
    return create_scratch_store(spark, data_dir, RUN_STORE_TABLES)


@pytest.fixture
def deliver(spark, root, tmp_path_factory):
    def load_batch(calls, **options):
        path = write_rows(
            tmp_path_factory.mktemp("delivery") / "calls.parquet", LOAD_RECORDS, calls
        )
        return values(load_delivery(spark, path, root, **options), "id_carga", "reason")

    return load_batch


def test_appends_valid_calls_and_quarantines_rejected_calls(spark, root, deliver):
    rejected = deliver(CALL_BATCH + CALL_BATCH[::2])
    store = open_store(spark, root)
    assert rejected == [
        (1, "NO_PARENT"),
        (3, "NOT_POSITIVE"),
        (6, "DUPLICATE_KEY"),
        (7, "NO_PARENT"),
    ]
    assert values(store.read(RUNS), RUN, "data_simulacao")[1:] == [(8, "soon")]
    assert values(store.read(SNAPSHOTS)) == [(7, 0), (7, 5)]
    bodies = values(store.read(BODIES), "id_corpo", "nome_corpo")
    assert bodies == [(40, "Vega"), (41, "First"), (42, "Second")]
    assert values(store.read(LOAD_QUARANTINE), "id_carga", "nome_corpo")[0] == (
        1,
        "Too early",
    )


def test_load_is_idempotent(spark, root, deliver):
    deliver(CALL_BATCH)
    initial_store = open_store(spark, root)
    assert deliver(CALL_BATCH) == []
    assert open_store(spark, root) == initial_store

    new_calls = [
        call(9, "RESULTADO", snapshot(8, 0)),
        call(10, "CORPO", body(8, 0, "Third")),
    ]
    assert deliver(CALL_BATCH[3:] + new_calls) == []
    store = open_store(spark, root)
    assert values(store.read(BODIES), "id_corpo") == [(40,), (41,), (42,), (43,)]
    assert store.read(RUNS).count() == 2
    assert store.read(LOAD_QUARANTINE).count() == 4
    assert set(initial_store.read(BODIES).inputFiles()) < set(
        store.read(BODIES).inputFiles()
    )


def test_load_calls_accepts_dataframe_with_only_required_columns(spark, root):
    calls_df = spark.createDataFrame([{"id_carga": 1, "tipo": "SIMULACAO", **run(0)}])
    assert values(load_calls(calls_df, root), RUN, "reason") == [(8, None)]


def test_strict_load_rejects_entire_batch_with_invalid_calls(spark, root, deliver):
    initial_store = open_store(spark, root)
    with pytest.raises(LoadRejectedError, match="4 calls"):
        deliver(CALL_BATCH, flawless=True)
    assert open_store(spark, root) == initial_store


def test_validated_calls_are_materialized_to_temporary_parquet(spark, root):
    calls_df = spark.createDataFrame(CALL_BATCH, LOAD_RECORDS.schema)
    with written_for_now(spark) as materialize:
        temp_files = load_calls(calls_df, root, keep=materialize).inputFiles()
        assert temp_files and all(exists(spark, path) for path in temp_files)
    assert not any(exists(spark, path) for path in temp_files)
    assert values(open_store(spark, root).read(BODIES), "id_corpo") == [
        (40,),
        (41,),
        (42,),
    ]


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_deduplication_shuffles_only_when_keys_are_duplicated(
    spark, settings, capsys, limit
):
    settings({BROADCAST_BYTES_SETTING: limit})
    df = spark.range(2000).selectExpr("nullif(id, 0) AS key", "id")
    assert "Exchange" not in executed_plan(without_repeats(df, ["key"], "id"), capsys)
    for num_duplicates in (3, 900):
        duplicates_df = df.filter(f"id < {num_duplicates}").selectExpr(
            "key", "id + 5000 AS id"
        )
        assert values(
            without_repeats(duplicates_df.union(df), ["key"], "id")
        ) == values(df)
