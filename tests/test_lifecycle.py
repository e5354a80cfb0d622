"""Test the export, rating and purge lifecycle of six runs against hand-computed results."""

from datetime import timedelta

import pytest

from orrery.model import (
    EXPORT_HISTORY,
    FINAL_BODIES,
    REVIEW_DATA_TABLES,
    REVIEWED_RUNS,
    RUN,
)
from orrery.plans.export import export_runs
from orrery.plans.purge import PROTECTED_PURGE_LOG, purge
from orrery.plans.rating import RATING_QUARANTINE, rate_delivery
from orrery.sources.store import Transaction, open_store
from orrery.sources.tables import read_table, read_tables
from tests.support import (
    NOW,
    rating_request,
    reviewed,
    run,
    values,
)

FINAL_SIZES = {1: 3, 2: 5, 3: 2, 4: 3, 5: 8, 6: 4}
SCORES = [(2, 4), (4, 5), (5, 3), (5, 4), (3, 5), (6, 0)]
WEEK_LATER = NOW + timedelta(days=7)


def sizes(spark, source) -> list[int]:
    return [df.count() for df in read_tables(spark, source, *REVIEW_DATA_TABLES)]


def test_rating_rewrites_only_header_file_of_rated_run(spark, tables, tmp_path):
    txn = Transaction(open_store(spark, tmp_path))
    for run_ids in ([1], [2, 3]):
        headers_dir = tables(simulacoes_avaliadas=[*map(reviewed, run_ids)])
        txn.append(REVIEWED_RUNS, read_table(spark, headers_dir, REVIEWED_RUNS))
    untouched_path, touched_path = txn.publish().paths[REVIEWED_RUNS.name]
    requests_dir = tables(pedidos=[rating_request(1, 2, 5), rating_request(2, 1, 0)])
    rate_delivery(spark, f"{requests_dir}/pedidos.parquet", tmp_path, NOW)
    store = open_store(spark, tmp_path)
    assert {untouched_path, touched_path} & set(store.paths[REVIEWED_RUNS.name]) == {
        untouched_path
    }
    statuses = values(store.read(REVIEWED_RUNS), RUN, "status_avaliacao")
    assert statuses == [(1, "PENDENTE"), (2, "INTERESSE_CIENTIFICO"), (3, "PENDENTE")]
