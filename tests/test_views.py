import time

import pytest

from orrery.model import LOAD_RECORDS
from orrery.plans.export import export_runs
from orrery.plans.export_dry_runs import DrillStop
from orrery.plans.loading import load_calls
from orrery.plans.views import LiveViews
from orrery.sources import store
from orrery.sources.store import create_scratch_stores
from tests.support import NOW, body, call, run, snapshot, fail_publish_after, system

BODY_COUNT_SQL = "SELECT count(*) FROM vw_corpos_completo"
EXPORTED = """
    SELECT (SELECT count(*) FROM corpos_finais),
           (SELECT count(*) FROM controle_exportacao WHERE status_exportacao = 'SUCESSO')"""


@pytest.fixture
def inputs(tables) -> str:
    return tables(
        simulacao=[run(1)], resultados=[snapshot(1, 0)], corpos=system(1, 0, 3)
    )


@pytest.fixture
def session(spark):
    """Yield a SparkSession for the views, separate from the one that runs the jobs."""
    reader_session = spark.newSession()
    yield reader_session
    LiveViews.close(reader_session)


def add_body(spark, root: str, record_id: int) -> None:
    load_calls(
        spark.createDataFrame(
            [call(record_id, "CORPO", body(1, 0))], LOAD_RECORDS.schema
        ),
        root,
    )


def test_export_becomes_visible_in_both_stores_atomically(spark, session, inputs):
    store_roots = create_scratch_stores(spark, inputs)
    LiveViews(session, *store_roots)
    for publish_count, expected_counts in enumerate([(0, 0), (3, 1)]):
        with fail_publish_after(publish_count), pytest.raises(DrillStop):
            export_runs(spark, *store_roots, NOW)
        assert session.sql(EXPORTED).first() == expected_counts


def test_views_reflect_external_writes(spark, session, inputs, monkeypatch):
    store_roots = create_scratch_stores(spark, inputs)
    views = LiveViews(session, *store_roots)
    # Disable publish notifications to simulate jobs running in another process.
    monkeypatch.setattr(store, "followers", {})
    add_body(spark, store_roots[0], 1)
    assert views.sql(f"{BODY_COUNT_SQL} WHERE num_simulacao = :run", run=1).first() == (
        4,
    )
    views.watch(0.2)
    add_body(spark, store_roots[0], 2)
    deadline = time.monotonic() + 60
    while session.sql(BODY_COUNT_SQL).first() != (5,):
        assert time.monotonic() < deadline
