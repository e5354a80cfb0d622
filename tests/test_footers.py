"""Tests that schema validation covers every input file, using synthetic invalid files."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orrery.model import (
    BODIES,
    LOAD_RECORDS,
    REQUESTS,
    RESTORE_REQUESTS,
    RUN_STORE_TABLES,
    Table,
)
from orrery.plans import cascades, cycles, ingest, queue, rating, upkeep
from orrery.plans.export_dry_runs import export_final_bodies
from orrery.plans.loading import load_delivery
from orrery.reports.snapshots import final_bodies
from orrery.sources import footers
from orrery.sources.footers import SchemaMismatch
from orrery.sources.store import open_store, create_scratch_store, create_scratch_stores
from orrery.sources.tables import read_validated_input, read_table
from tests.support import NOW, body, call, run, snapshot, write_rows


def without(table: Table, column_name: str) -> Table:
    return replace(
        table,
        fields=tuple(field for field in table.fields if field.name != column_name),
    )


def with_string_column(table: Table, column_name: str) -> Table:
    fields = (
        replace(field, type="string") if field.name == column_name else field
        for field in table.fields
    )
    return replace(table, fields=tuple(fields))


def extract_violations(exc_info) -> list[tuple]:
    return [
        (Path(violation.file).name, *violation[1:4])
        for violation in exc_info.value.faults
    ]


@pytest.mark.parametrize("position", [0, 3, 5])
def test_invalid_file_aborts_delivery_and_retry_loads_all_files(
    spark, tables, tmp_path, position
):
    root = create_scratch_store(
        spark, tables(simulacao=[run(1)], resultados=[snapshot(1, 0)]), RUN_STORE_TABLES
    )
    store_before = open_store(spark, root)

    def write_input_file(index: int, table: Table) -> None:
        write_rows(
            tmp_path / f"{index}.parquet", table, [call(index, "CORPO", body(1, 0))]
        )

    for index in range(6):
        write_input_file(
            index,
            without(LOAD_RECORDS, "massa_corpo") if index == position else LOAD_RECORDS,
        )
    with pytest.raises(
        SchemaMismatch, match=f"{position}.parquet: massa_corpo is missing"
    ):
        load_delivery(spark, tmp_path, root)
    assert open_store(spark, root) == store_before
    write_input_file(position, LOAD_RECORDS)
    assert load_delivery(spark, tmp_path, root).isEmpty()
    assert read_table(spark, root, BODIES).count() == 6


@pytest.mark.parametrize("reader", ["here", "tasks", "spark"])
def test_reports_all_schema_violations_across_files(
    spark, tmp_path, monkeypatch, reader
):
    monkeypatch.setattr(
        footers, "FOOTERS_READ_DIRECTLY", 0 if reader == "tasks" else 99
    )
    monkeypatch.setattr(footers, "FOOTERS_PER_TASK", 2)
    if reader == "spark":
        monkeypatch.setattr(footers, "_types_by_arrow", lambda uri: None)
    input_dir = tmp_path / "100% odd name é"
    write_rows(input_dir / "all null.parquet", LOAD_RECORDS, [call(1, "SINAL")])
    write_rows(
        input_dir / "empty.parquet",
        without(with_string_column(LOAD_RECORDS, "pos_x"), "vel_y"),
        [],
    )
    (input_dir / "cut short.parquet").write_bytes(
        (input_dir / "empty.parquet").read_bytes()[:-9]
    )
    (input_dir / "_SUCCESS").touch()
    with pytest.raises(SchemaMismatch, match="2 of the files") as exc_info:
        read_validated_input(spark, input_dir, LOAD_RECORDS)
    assert extract_violations(exc_info) == [
        ("cut short.parquet", "UNREADABLE", None, None),
        ("empty.parquet", "WRONG_TYPE", "pos_x", "string"),
        ("empty.parquet", "MISSING_COLUMN", "vel_y", None),
    ]


@pytest.mark.parametrize("reader", ["arrow", "hadoop"])
def test_reads_footers_of_any_size_and_column_type_without_spark_job(
    spark, tmp_path, monkeypatch, reader
):
    if reader == "hadoop":
        monkeypatch.setattr(footers, "_types_by_arrow", lambda uri: None)
    arrow_table = pa.table(
        {"id": range(500), "seen": pa.array(range(500), pa.timestamp("ns"))}
    )
    pq.write_table(arrow_table, tmp_path / "many groups [1].parquet", row_group_size=1)
    pq.write_table(
        arrow_table, tmp_path / "old.parquet", use_deprecated_int96_timestamps=True
    )
    (tmp_path / "void.parquet").touch()
    file_uris = [path.as_uri() for path in tmp_path.iterdir()]
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())

    def faults(**types: str) -> list[tuple]:
        return [
            (v.fault, v.found)
            for v in footers.find_schema_violations(spark, file_uris, types)
        ]

    assert faults(id="bigint") == [("UNREADABLE", None)]
    assert faults(seen="timestamp") == [
        ("WRONG_TYPE", "timestamp[ns]"),
        ("UNREADABLE", None),
    ]
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before


def test_batch_jobs_validate_input_files_before_writing(spark, empty, tmp_path):
    stores = create_scratch_stores(spark, empty)
    for table in (LOAD_RECORDS, REQUESTS, RESTORE_REQUESTS):
        write_rows(tmp_path / table.name / "a.parquet", table, [])
        write_rows(
            tmp_path / table.name / "b.parquet", without(table, "num_simulacao"), []
        )
    delivery_path = f"{tmp_path}/carga"
    requests_path = f"{tmp_path}/pedidos"
    for job, *job_args in (
        (ingest.ingest_delivery, delivery_path, *stores, NOW),
        (cycles.catch_up, delivery_path, *stores, NOW),
        (cycles.run_nightly, *stores, requests_path, NOW),
        (rating.rate_delivery, requests_path, stores[1], NOW),
        (cascades.delete_requested, requests_path, stores[0]),
        (cascades.renumber_requested, requests_path, stores[0]),
        (queue.work_off, requests_path, *stores, NOW),
        (upkeep.restore_requested, f"{tmp_path}/pedidos_restauracao", stores[0]),
    ):
        with pytest.raises(SchemaMismatch, match="b.parquet"):
            job(spark, *job_args)
        assert [open_store(spark, root).version for root in stores] == [1, 1]
