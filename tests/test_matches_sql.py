"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from orrery.cli import queries
from orrery.operators import graphs, ordering, proximity, states
from orrery.operators.lookup import BROADCAST_BYTES_SETTING
from orrery.physics import orbits
from orrery.reports import raters
from tests.support import assert_matches_sql


def get_reference_sql(query) -> str | None:
    module_name = query.__module__.removesuffix("_dry_runs") + "_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES = queries()
REFERENCE_SQL = {
    name: sql for name, query in QUERIES.items() if (sql := get_reference_sql(query))
}


@pytest.fixture(scope="class")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, since one alone leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dir), data_dir, REFERENCE_SQL[name]
        )

    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if test.cls is request.cls:
            name, data = test.callspec.params["name"], test.callspec.params["data"]
            futures[name, data] = pool.submit(
                compare, name, request.getfixturevalue(data)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


class TestEveryQuery:
    @pytest.mark.parametrize("data", ["sample", "odd", "empty"])
    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_matches_sql(self, comparisons, name, data):
        comparisons[name, data].result()


@pytest.mark.parametrize(
    "name",
    [
        "load_feed",
        "export_simulations",
        "rate_simulations",
        "export_incidents",
        "bodies_enriched",
        "snapshot_totals",
        "trajectory_summary",
    ],
)
def test_matches_sql_with_nulls_and_duplicates(spark, dirty, name):
    assert_matches_sql(QUERIES[name](spark, dirty), dirty, REFERENCE_SQL[name])


@pytest.mark.parametrize(
    "name",
    [
        "load_feed",
        "export_on_new_simulations",
        "review_status_timeline",
        "reviewer_agreement",
        "conservation_drift",
        "final_total_energy",
        "trajectory_summary",
        "close_encounters",
        "body_groups",
        "merger_lineage",
    ],
)
def test_skew_handling_paths_match_sql(spark, sample, settings, monkeypatch, name):
    """Lower the thresholds so the sample data takes the code paths hot keys take on a cluster."""
    settings({BROADCAST_BYTES_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(ordering, "BLOCK_BITS", 4)
    monkeypatch.setattr(states, "CROWDED_SNAPSHOT_ROWS", 40)
    monkeypatch.setattr(proximity, "POINTS_PER_BLOCK", 8)
    monkeypatch.setattr(proximity, "TARGETS_PER_CELL", 16)
    monkeypatch.setattr(graphs, "EDGES_FOR_ONE_TASK", 100)
    monkeypatch.setattr(orbits, "BODIES_PER_BLOCK", 8)
    monkeypatch.setattr(raters, "RATERS_PER_BLOCK", 3)
    assert_matches_sql(QUERIES[name](spark, sample), sample, REFERENCE_SQL[name])


@pytest.mark.parametrize(
    "name",
    [
        "export_headers",
        "retry_candidates",
        "retention_preview",
        "stream_feed_throughput",
    ],
)
def test_results_are_independent_of_session_time_zone(spark, odd, settings, name):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_matches_sql(QUERIES[name](spark, odd), odd, REFERENCE_SQL[name])
