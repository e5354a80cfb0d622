"""Tests for ingesting load records from text. The malformed values are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, explode, lit

from orrery.functions.casts import strict_cast
from orrery.model import BODIES, LOAD_RECORDS, RUN_STORE_TABLES, SNAPSHOTS
from orrery.plans.loading import LOAD_QUARANTINE, load_calls, load_text_delivery
from orrery.sources.store import open_store, create_scratch_store
from orrery.sources.tables import read_table
from orrery.sources.text_files import write_csv
from tests.support import NOW, body, call, run, snapshot, values

HEADER = ",".join(LOAD_RECORDS.columns)


@pytest.fixture
def root(spark, tables) -> str:
    return create_scratch_store(
        spark, tables(simulacao=[run(1)], resultados=[snapshot(1, 0)]), RUN_STORE_TABLES
    )


@pytest.mark.parametrize(
    "wanted, sound, malformed",
    [
        (
            "int",
            {"-12": -12, "+007": 7},
            ["12x", " 1", "1\n", "1.0", "1e3", "", "2147483648"],
        ),
        ("bigint", {"2147483648": 1 << 31}, ["99999999999999999999", "--3", "٣"]),
        (
            "double",
            {"1.5E-3": 0.0015, ".5": 0.5, "7.": 7.0, "-Infinity": float("-inf")},
            ["1,5", "abc", "1.5d", "0x1p3", "1e999", "1.5 ", ".", "e5"],
        ),
        (
            "timestamp_ntz",
            {"2024-02-01": NOW},
            ["2024", "2024-02-30", "0000-00-00 00:00:00"],
        ),
    ],
)
def test_strict_cast_returns_exact_value_or_null(spark, wanted, sound, malformed):
    text_df = spark.range(1).select(explode(lit([*sound, *malformed])).alias("text"))
    actual = text_df.select(
        "text", strict_cast(col("text"), "string", wanted)
    ).collect()
    assert dict(actual) == sound | dict.fromkeys(malformed)


def test_cast_failure_rejects_only_the_affected_record(spark, root):
    records = [
        (1, "RESULTADO", "1", 5.0),
        (2, "RESULTADO", "abc", 6.0),
        (3, "RESULTADO", "1", 7.5),
    ]
    records_df = spark.createDataFrame(
        records, ["id_carga", "tipo", *SNAPSHOTS.columns]
    )
    assert values(
        load_calls(records_df, root), "id_carga", "reason", "bad_column", "raw_value"
    ) == [
        (1, None, None, None),
        (2, "MALFORMED", "num_simulacao", "abc"),
        (3, "MALFORMED", "num_iteracao", "7.5"),
    ]
    assert values(read_table(spark, root, SNAPSHOTS)) == [(1, 0), (1, 5)]


def test_csv_round_trip_is_lossless(spark, root, tmp_path):
    names = [
        "",
        " ",
        " a ",
        'a,"b"',
        '"',
        "\\",
        "a\nb\r\nc\r",
        "\r",
        "#x",
        "null",
        "\\N",
        "🪐\0\t",
    ]
    states = [
        body(1, 0, name, 5e-324, -0.0, 0.1 + 0.2, 1.7976931348623157e308)
        for name in names
    ]
    records = [
        call(record_id, "CORPO", state)
        for record_id, state in enumerate([*states, body(1, 0, None)])
    ]
    write_csv(spark.createDataFrame(records, LOAD_RECORDS.schema), f"{tmp_path}/calls")
    rejected_df = load_text_delivery(spark, f"{tmp_path}/calls", root)
    assert values(rejected_df, "reason") == [("NULL_VALUE",)]
    stored_rows = [row[1:] for row in values(read_table(spark, root, BODIES))]
    assert repr(stored_rows) == repr([tuple(state.values())[1:] for state in states])


def test_invalid_records_are_quarantined_once_with_raw_values(spark, root, tmp_path):
    records = [
        "1,,CORPO,1,0,,unused,,,Vega,1,0,0,0,0,1",
        '2,,CORPO,1,0,,,,,Vega,1,"1,5",0,0,--3,1',
        "3,,CORPO,1,0,,,,,Vega,1,1,5,0,0,0,1",
        "4,,RESULTADO,1,7",
        "5,,CORPO,1,7,,,,,Vega,NaN,0,0,0,0,1",
        "six,,CORPO,1,0,,,,,Vega,1,0,0,0,0,1",
        ",,CORPO,1,0,,,,,Vega,1,0,0,0,0,1",
    ]
    (tmp_path / "calls.csv").write_text("\r\n".join([HEADER, *records, *records]))
    for _ in range(2):
        load_text_delivery(spark, tmp_path, root)
    quarantine_df = open_store(spark, root).read(LOAD_QUARANTINE)
    assert values(quarantine_df, "id_carga", "reason", "bad_column", "raw_value") == [
        (None, "MALFORMED", "id_carga", "six"),
        (None, "NULL_VALUE", None, None),
        (2, "MALFORMED", "pos_x", "1,5"),
        (3, "MALFORMED", None, records[2]),
        (4, "MALFORMED", None, records[3]),
        (5, "NOT_FINITE", None, None),
    ]
    assert (
        json.loads(quarantine_df.filter("id_carga = 2").first().raw_call)["vel_y"]
        == "--3"
    )
    assert [
        read_table(spark, root, table).count() for table in (SNAPSHOTS, BODIES)
    ] == [1, 1]


def test_header_mismatch_aborts_the_load(spark, root, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,,CORPO,1,0,,,,,Vega,1,0,0,0,0,1")
    (tmp_path / "b.csv").write_text(HEADER.replace("pos_x,pos_y", "pos_y,pos_x"))
    with pytest.raises(Exception, match="b.csv"):
        load_text_delivery(spark, tmp_path, root)
    assert open_store(spark, root).version == 1
