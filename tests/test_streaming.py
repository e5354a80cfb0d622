"""Test that streaming matches batch results despite batch boundaries, duplicates and restarts."""

import os
import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from orrery.model import (
    BODIES,
    LOAD_RECORDS,
    LEDGER,
    RATINGS,
    REQUESTS,
    REVIEW_DATA_TABLES,
    REVIEWED_RUNS,
    RUN,
    RUN_STORE_TABLES,
    RUNS,
    SNAPSHOTS,
)
from orrery.plans.export import export_predecessors
from orrery.plans.loading import LOAD_QUARANTINE, load_calls
from orrery.plans.purge import purge
from orrery.sources.store import Transaction, open_store, create_scratch_store
from orrery.sources.tables import read_table
from orrery.streaming import feeds, jobs, monitors, monitors_sql
from orrery.streaming.feeds import read_file_stream
from tests.support import (
    NOW,
    ago,
    assert_matches_sql,
    body,
    call,
    rating_request,
    reviewed,
    run,
    snapshot,
    fail_publish_after,
    values,
    write_rows,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for (stream, checkpoint path), with one micro-batch per list of rows."""

    def create_stream(table, batches):
        for index, rows in enumerate(batches):
            path = write_rows(tmp_path / "inbox" / f"{index}.parquet", table, rows)
            os.utime(path, (1e9 + index, 1e9 + index))
        stream = read_file_stream(spark, tmp_path / "inbox", table, files_per_batch=1)
        return stream, tmp_path / "checkpoint"

    return create_stream


def collect_table_rows(spark, folder, table) -> list[dict]:
    return [
        row.asDict()
        for row in read_table(spark, folder, table).orderBy(table.key).collect()
    ]


def run_with_batch_retry(module, start_query) -> None:
    """Fail the query after its second micro-batch is applied, then restart to replay that batch."""
    original_consume = module.consume

    def failing_consume(stream, checkpoint, apply, every):
        def apply_then_fail(batch_df, batch_id):
            apply(batch_df, batch_id)
            assert batch_id != 1, "stopped on purpose"

        return original_consume(stream, checkpoint, apply_then_fail, every)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "consume", failing_consume)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_streaming_load_matches_batch_load(spark, odd, feed, monkeypatch):
    monkeypatch.setattr(feeds, "BATCHES_PER_COMPACTION", 3)
    batch_root, stream_root = (
        create_scratch_store(spark, odd, RUN_STORE_TABLES) for _ in range(2)
    )
    load_calls(
        read_table(spark, odd, LOAD_RECORDS).filter("tipo IN ('RESULTADO', 'CORPO')"),
        batch_root,
    )
    records = collect_table_rows(spark, odd, LOAD_RECORDS)
    source = feed(LOAD_RECORDS, [records[:11], records[8:22], records])
    run_with_batch_retry(jobs, lambda: jobs.start_loading(*source, stream_root))
    for table in (SNAPSHOTS, BODIES):
        assert values(read_table(spark, stream_root, table)) == values(
            read_table(spark, batch_root, table)
        )
    assert len(read_table(spark, stream_root, BODIES).inputFiles()) == 1
    quarantine_dfs = (
        open_store(spark, root).read(LOAD_QUARANTINE)
        for root in (stream_root, batch_root)
    )
    actual, expected = (values(df, "id_carga", "reason") for df in quarantine_dfs)
    assert actual == expected


def test_streaming_export_matches_batch_export(spark, odd, feed, tmp_path):
    batch_roots = create_scratch_store(spark, odd, [RUNS, SNAPSHOTS, BODIES]), str(
        tmp_path / "whole"
    )
    stream_roots = create_scratch_store(spark, odd, [SNAPSHOTS, BODIES]), str(
        tmp_path / "streamed"
    )
    export_predecessors(spark, *batch_roots, NOW)
    headers = collect_table_rows(spark, odd, RUNS)
    source = feed(RUNS, [headers[:2], headers[1:9], headers[9:]])

    def start_query():
        return jobs.start_exporting(*source, *stream_roots, lambda: NOW)

    # Inject the first failure between the review store commit and the ledger commit.
    with fail_publish_after(2), pytest.raises(
        StreamingQueryException, match="DrillStop"
    ):
        start_query().awaitTermination()
    run_with_batch_retry(jobs, start_query)
    for store_index, store_tables in ((0, (RUNS, LEDGER)), (1, REVIEW_DATA_TABLES)):
        for table in store_tables:
            actual_df, expected_df = (
                read_table(spark, roots[store_index], table)
                for roots in (stream_roots, batch_roots)
            )
            assert values(actual_df) == values(expected_df)


def test_export_micro_batch_runs_at_most_thirty_spark_jobs(
    spark, sample, feed, tmp_path
):
    store_roots = create_scratch_store(spark, sample, [SNAPSHOTS, BODIES]), str(
        tmp_path / "review"
    )
    headers = collect_table_rows(spark, sample, RUNS)
    for batches in ([headers[:100]], [headers[:100], headers[100:]]):
        query = jobs.start_exporting(*feed(RUNS, batches), *store_roots)
        query.awaitTermination()
        job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
        assert 10 < len(job_ids) <= 30


def test_file_with_missing_column_fails_batch_until_corrected(
    spark, tables, feed, tmp_path
):
    root = create_scratch_store(
        spark, tables(simulacao=[run(1)], resultados=[snapshot(1, 0)]), RUN_STORE_TABLES
    )
    records = [call(record_id, "CORPO", body(1, 0)) for record_id in range(4)]
    source = feed(LOAD_RECORDS, [records])
    incomplete_table = replace(
        LOAD_RECORDS,
        fields=tuple(field for field in LOAD_RECORDS.fields if field.name != "vel_y"),
    )
    write_rows(tmp_path / "inbox" / "0.parquet", incomplete_table, records)
    with pytest.raises(StreamingQueryException, match="vel_y is missing"):
        jobs.start_loading(*source, root).awaitTermination()
    jobs.start_loading(*feed(LOAD_RECORDS, [records]), root).awaitTermination()
    assert read_table(spark, root, BODIES).count() == 4


def test_incomplete_header_is_quarantined(spark, feed, tmp_path):
    source = feed(RUNS, [[run(1), run(2, date=None), run(None)]])
    jobs.start_exporting(
        *source, f"{tmp_path}/run", f"{tmp_path}/review"
    ).awaitTermination()
    store = open_store(spark, f"{tmp_path}/run")
    assert values(store.read(RUNS), RUN) == values(store.read(LEDGER), RUN) == [(1,)]
    assert values(store.read(jobs.HEADER_QUARANTINE), RUN) == [(None,), (2,)]


def test_late_rating_request_is_stored_without_updating_status(spark, tables, feed):
    folder = tables(simulacoes_avaliadas=[reviewed(1), reviewed(2)])
    root = create_scratch_store(spark, folder, [REVIEWED_RUNS])
    source = feed(
        REQUESTS,
        [
            [
                rating_request(9, 1, 5),
                rating_request(3, 2, 5),
                rating_request(20, 2, 7),
            ],
            [rating_request(4, 1, 1), rating_request(9, 1, 5)],
            [rating_request(5, 2, 2), rating_request(4, 1, 1)],
        ],
    )
    run_with_batch_retry(jobs, lambda: jobs.start_rating(*source, root, lambda: NOW))
    statuses = values(read_table(spark, root, REVIEWED_RUNS), RUN, "status_avaliacao")
    assert statuses == [(1, "INTERESSE_CIENTIFICO"), (2, "EM_ANALISE")]
    ratings = values(
        read_table(spark, root, RATINGS), "id_avaliacao", RUN, "nota_interesse"
    )
    assert ratings == [(1, 2, 5), (2, 1, 5), (3, 1, 1), (4, 2, 2)]


def test_batch_is_retried_on_publish_conflict(spark, tables, feed, monkeypatch):
    folder = tables(simulacoes_avaliadas=[reviewed(1), reviewed(2, ago(days=9))])
    root = create_scratch_store(spark, folder, [REVIEWED_RUNS])
    source = feed(REQUESTS, [[rating_request(1, 1, 5), rating_request(2, 2, 5)]])

    def purge_then_publish(txn):
        monkeypatch.undo()
        purge(spark, root, NOW)
        return txn.publish()

    monkeypatch.setattr(Transaction, "publish", purge_then_publish)
    jobs.start_rating(*source, root).awaitTermination()
    for table in (REVIEWED_RUNS, RATINGS):
        assert values(read_table(spark, root, table), RUN) == [(1,)]


def shuffled_batches(rows: list[dict]) -> list[list[dict]]:
    random.Random(5).shuffle(rows)
    return [rows[start::4] for start in range(4)]


def test_throughput_counts_late_and_duplicate_records(spark, odd, feed, tmp_path):
    source = feed(
        LOAD_RECORDS, shuffled_batches(collect_table_rows(spark, odd, LOAD_RECORDS))
    )
    output_path = tmp_path / "counts"
    run_with_batch_retry(
        monitors, lambda: monitors.start_throughput(*source, output_path)
    )
    counts_df = monitors.read_throughput(spark, output_path)
    assert_matches_sql(counts_df, odd, monitors_sql.STREAM_FEED_THROUGHPUT)


def test_progress_counts_snapshot_split_across_batches(spark, odd, feed, tmp_path):
    source = feed(BODIES, shuffled_batches(collect_table_rows(spark, odd, BODIES)))
    root = tmp_path / "store"
    run_with_batch_retry(monitors, lambda: monitors.start_progress(*source, root))
    progress_df = open_store(spark, root).read(monitors.RUN_PROGRESS)
    assert_matches_sql(progress_df, odd, monitors_sql.STREAM_RUN_PROGRESS)
    with pytest.raises(ValueError, match="another stream checkpoint"):
        monitors.advance_progress(read_table(spark, odd, BODIES), 0, root)
