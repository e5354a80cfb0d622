"""Report tests for what row-set comparisons miss: ordering, parameters, estimates and plans."""

import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import takewhile

import numpy as np
import pytest

from orrery.model import RUN
from orrery.operators.lookup import BROADCAST_BYTES_SETTING
from orrery.operators.states_sql import DISTANCE, SPEED, normalized_name_sql
from orrery.physics import encounters, totals, trajectories
from orrery.reports import ledger, monitoring, retention, review, snapshots
from tests.support import (
    ago,
    body,
    collect_by_key,
    executed_plan,
    ledger_row,
    run,
    run_sql,
    snapshot,
    values,
)


@pytest.mark.parametrize(
    "report, key",
    [
        (snapshots.simulation_inventory, lambda row: row[RUN]),
        (snapshots.bodies_per_iteration, lambda row: row[:2]),
        (snapshots.bodies_at_iteration, lambda row: row[1:3]),
        (ledger.export_status, lambda row: row[RUN]),
        (ledger.unexported_simulations, lambda row: row.data_simulacao),
        (ledger.failed_exports, lambda row: row.position),
        (review.evaluated_overview, lambda row: row[RUN]),
        (review.scientific_interest, lambda row: -row.media_avaliacao),
        (review.pending_review, lambda row: row.data_importacao),
        (retention.retention_preview, lambda row: row.data_importacao),
        (monitoring.storage_report, lambda row: -row.size_mb),
    ],
)
def test_reports_are_sorted(spark, sample, report, key):
    keys = [key(row) for row in report(spark, sample).collect()]
    assert len(set(keys)) > 1 and keys == sorted(keys)


def test_names_sort_and_match_ignoring_case_and_accents(spark, tables):
    names = ["Terra", "água", "Zeta", "Ébano", "bora"]
    states = [
        *(body(1, 5, name) for name in names),
        body(1, 0, "TÉRRA"),
        body(2, 0, "Terra"),
    ]
    folder = tables(resultados=[snapshot(1, 5)], corpos=states)
    snapshot_df = snapshots.snapshot_bodies(spark, folder, 1, 5)
    for report_df in (snapshot_df, snapshots.simulation_history(spark, folder)):
        actual_names = [row.nome_corpo for row in report_df.collect()]
        assert actual_names == ["água", "bora", "Ébano", "Terra", "Zeta"]
    trajectory = snapshots.trajectory(spark, folder, 1, "terra").collect()
    assert [(row.num_iteracao, row.nome_corpo) for row in trajectory] == [
        (0, "TÉRRA"),
        (5, "Terra"),
    ]


@pytest.mark.parametrize(
    "limit, rows", [(None, 30), (0, 30), (-1, 30), (1, 1), (45, 45)]
)
def test_history_limit(spark, sample, limit, rows):
    assert retention.cleanup_history(spark, sample, limit=limit).count() == rows


def test_failures_can_be_listed_newest_first(spark, tables):
    failures = [
        ledger_row(1, "FALHA", 9, ago(days=2)),
        ledger_row(2, "FALHA", 1, ago(days=1)),
    ]
    folder = tables(simulacao=[run(1), run(2)], controle_exportacao=failures)
    report_df = ledger.failed_exports(spark, folder, newest_first=True)
    assert values(report_df, "position", RUN) == [(1, 2), (2, 1)]


def test_storage_report_matches_files_on_disk(spark, sample):
    rows = monitoring.storage_report(spark, sample, small_file_bytes=10_000).collect()
    assert len(rows) == 12
    for row in rows:
        store_tables = [other.table_name for other in rows if other.store == row.store]
        names = (
            set(store_tables) - {"TOTAL"}
            if row.table_name == "TOTAL"
            else {row.table_name}
        )
        sizes = [os.path.getsize(f"{sample}/{name}.parquet") for name in names]
        assert row.row_count == sum(
            run_sql(sample, f"FROM {name}").num_rows for name in names
        )
        assert row.size_mb == (Decimal(sum(sizes)) / 2**20).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        assert (row.files, row.small_files) == (
            len(sizes),
            sum(size < 10_000 for size in sizes),
        )


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, data):
    folder = request.getfixturevalue(data)
    exact = run_sql(
        folder,
        f"""SELECT massa_corpo AS mass, densidade_corpo AS density, {DISTANCE} AS distance,
                   {SPEED} AS speed FROM corpos""",
    )
    rows = monitoring.approx_body_quantiles(spark, folder).collect()
    assert len(rows) == (20 if exact.num_rows else 0)
    for row in rows:
        exact_values = exact[row.measure].to_numpy()
        rank = row.percent * len(exact_values) / 100
        tolerance = len(exact_values) / 1000 + 1
        assert row.states == len(exact_values)
        assert np.sum(exact_values < row.value) <= rank + tolerance
        assert np.sum(exact_values <= row.value) >= rank - tolerance


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_distinct_estimates_are_within_five_percent(spark, request, data):
    folder = request.getfixturevalue(data)
    exact = run_sql(
        folder,
        f"""SELECT status, count(*) AS states, count(DISTINCT (num_simulacao, num_iteracao)) AS s,
                   count(DISTINCT (num_simulacao, {normalized_name_sql("nome_corpo")})) AS b
            FROM (SELECT *, unnest([coalesce(status_exportacao, 'NONE'), 'ALL']) AS status
                  FROM corpos LEFT JOIN controle_exportacao USING (num_simulacao)) GROUP BY 1""",
    ).to_pylist()
    estimates = collect_by_key(
        monitoring.approx_distinct_bodies(spark, folder), "status"
    )
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["status"]]
        assert estimate.states == row["states"]
        assert math.isclose(estimate.snapshots, row["s"], rel_tol=0.05)
        assert math.isclose(estimate.bodies, row["b"], rel_tol=0.05)


def test_run_and_last_iteration_filters_are_pushed_down(spark, odd, settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    plan = executed_plan(snapshots.final_body_count(spark, odd, run=13), capsys)
    (scan,) = (line for line in plan.splitlines() if "corpos.parquet" in line)
    assert "EqualTo(num_simulacao,13)" in scan and "EqualTo(num_iteracao,10)" in scan
    assert scan.endswith("ReadSchema: struct<num_simulacao:bigint,num_iteracao:bigint>")


@pytest.mark.parametrize(
    "query", [snapshots.simulation_history, snapshots.body_trajectory]
)
@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_name_normalization_allows_predicate_pushdown(
    spark, odd, settings, capsys, query, limit
):
    settings(
        {"spark.sql.maxMetadataStringLength": 2000, BROADCAST_BYTES_SETTING: limit}
    )
    report_df = query(spark, odd)
    run_id = report_df.first().num_simulacao
    plan = executed_plan(report_df.filter(f"num_simulacao = {run_id}"), capsys)
    (scan,) = (line for line in plan.splitlines() if "corpos.parquet" in line)
    assert f"EqualTo(num_simulacao,{run_id})" in scan and "reflect" not in plan
    # Names are normalized inline only when the name lookup is too large to broadcast.
    assert ("lambdafunction" in plan) == (limit == 0)


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (snapshots.final_bodies, 0),
        (snapshots.bodies_enriched, 0),
        (snapshots.simulation_history, 1),
        (totals.snapshot_totals, 1),
        (encounters.close_encounters, 1),
        (encounters.body_groups, 1),
    ],
)
def test_fact_table_is_shuffled_at_most_once(spark, sample, capsys, query, shuffles):
    plan = executed_plan(query(spark, sample), capsys)
    assert plan.count("- Exchange ") == shuffles
    for forbidden in ("Cartesian", "NestedLoop", "SinglePartition", "EvalPython"):
        assert forbidden not in plan


@pytest.mark.parametrize("broadcasts", [True, False])
@pytest.mark.parametrize(
    "query",
    [
        snapshots.bodies_enriched,
        trajectories.trajectory_summary,
        monitoring.approx_distinct_bodies,
    ],
)
def test_body_states_are_never_shuffled_twice_or_by_run(
    spark, sample, settings, capsys, query, broadcasts
):
    if not broadcasts:
        settings(
            {BROADCAST_BYTES_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
        )
    settings({"spark.sql.maxMetadataStringLength": 2000})
    plan = executed_plan(query(spark, sample), capsys)
    assert not any(
        forbidden in plan for forbidden in ("Cartesian", "NestedLoop", "EvalPython")
    )
    ancestors, scan_count = {}, 0
    for line in plan.splitlines():
        depth = line.find("- ")
        ancestors = {level: node for level, node in ancestors.items() if level < depth}
        if "corpos.parquet" in line:
            scan_count += 1
            downstream_nodes = reversed(ancestors.values())
            pre_aggregate_nodes = takewhile(
                lambda node: "Aggregate" not in node, downstream_nodes
            )
            shuffles = [node for node in pre_aggregate_nodes if "- Exchange " in node]
            assert len(shuffles) <= 1
            assert not any(
                re.search(r"\(num_simulacao#\d+L, \d+\)", node) for node in shuffles
            )
        ancestors[depth] = line
    assert scan_count
