"""Test data builders and assertion helpers."""

import itertools
import math
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from orrery.model import (
    LOAD_RECORDS,
    REQUESTS,
    RESTORE_REQUESTS,
    REVIEW_STORE_TABLES,
    RUN_STORE_TABLES,
    Table,
)
from orrery.plans.export_dry_runs import DrillStop
from orrery.sources.store import Transaction

NOW = datetime(2024, 2, 1)
ALL_TABLES = (
    *RUN_STORE_TABLES,
    *REVIEW_STORE_TABLES,
    LOAD_RECORDS,
    REQUESTS,
    RESTORE_REQUESTS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ids = itertools.count(1)


def ago(**duration) -> datetime:
    return NOW - timedelta(**duration)


def run(
    number, date="2024-01-20 08:00:00", bodies=250, iterations=150_000, seconds=7200
) -> dict:
    return {
        "num_simulacao": number,
        "data_simulacao": date,
        "qtd_corpos_inicial": bodies,
        "num_interacoes": iterations,
        "tempo_interacoes": seconds,
    }


def snapshot(number, iteration) -> dict:
    return {"num_simulacao": number, "num_iteracao": iteration}


def body(
    number,
    iteration,
    name="Vega",
    mass=1e24,
    x=0.0,
    y=0.0,
    vx=0.0,
    vy=0.0,
    density=3e3,
    **columns,
) -> dict:
    """Build a body state row. The ID is auto-incremented unless one is provided."""
    return {
        "id_corpo": next(_ids),
        **snapshot(number, iteration),
        "nome_corpo": name,
        "massa_corpo": mass,
        "pos_x": x,
        "pos_y": y,
        "vel_x": vx,
        "vel_y": vy,
        "densidade_corpo": density,
        **columns,
    }


def system(number, iteration, body_count) -> list[dict]:
    """Build `body_count` valid, widely spaced bodies for one snapshot."""
    return [
        body(
            number,
            iteration,
            f"P{index}",
            1e24 * (index + 1),
            x=1e11 * index,
            vy=1e3 * index,
        )
        for index in range(body_count)
    ]


def ledger_row(number, status="PENDENTE", attempts=0, last=None, **columns) -> dict:
    return {
        "num_simulacao": number,
        "status_exportacao": status,
        "num_tentativas": attempts,
        "data_ultima_tentativa": last,
        **columns,
    }


def reviewed(number, imported=NOW, status="PENDENTE", **columns) -> dict:
    return {
        **run(number, date=datetime(2024, 1, 2)),
        "data_importacao": imported,
        "qtd_corpos_finais": 3,
        "status_avaliacao": status,
        **columns,
    }


def result(number, iteration=10) -> dict:
    return {**snapshot(number, iteration), "tempo_execucao": 60}


def export_event(number, status="SUCESSO", minute=0, **columns) -> dict:
    return {
        "id_exportacao": next(_ids),
        "num_simulacao": number,
        "data_tentativa": ago(days=9, minutes=-minute),
        "status_exportacao": status,
        **columns,
    }


def rating(number, score, rater="Rater one", **columns) -> dict:
    return {
        "id_avaliacao": next(_ids),
        "num_simulacao": number,
        "data_avaliacao": ago(days=1),
        "avaliador": rater,
        "nota_interesse": score,
        **columns,
    }


def call(number, kind, payload=None, sent=NOW) -> dict:
    return {"id_carga": number, "enviado_em": sent, "tipo": kind, **(payload or {})}


def request(number, kind, run_number, **columns) -> dict:
    return {
        "id_pedido": number,
        "enviado_em": ago(minutes=number % 7),
        "operacao": kind,
        "num_simulacao": run_number,
        **columns,
    }


def rating_request(number, run_number, score, rater="Rater one", **columns) -> dict:
    return request(
        number, "AVALIAR", run_number, nota_interesse=score, avaliador=rater, **columns
    )


def write_rows(path: Path, table: Table, rows: list[dict]) -> str:
    schema = pa.schema(
        [(column.name, _ARROW_TYPES[column.type]) for column in table.fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    assert set(rows_by_table) <= {table.name for table in ALL_TABLES}
    for table in ALL_TABLES:
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(query).to_arrow_table()


def values(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df, key: str = "num_simulacao") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_matches_sql(df, folder: str, query: str) -> None:
    """Assert that schema and rows match the DuckDB result, tolerating summation-order rounding."""
    actual = df.toArrow()
    expected = run_sql(folder, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    for actual_row, expected_row in zip(
        *(table.sort_by(sort_keys).to_pylist() for table in (actual, expected))
    ):
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                # A centre of mass near the origin loses precision as much larger terms cancel out.
                abs_tol = 1e-3 if name.startswith("centre_") else 0
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=abs_tol
                ), (name, actual_row)
            else:
                assert value == expected_row[name], (actual_row, expected_row)


def executed_plan(df, capsys) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def corrupt_data_files(folders: list[str]) -> None:
    """Overwrite Parquet files with invalid bytes so that any job reading them fails."""
    for folder in folders:
        for path in Path(folder.removeprefix("file:")).glob("*.parquet"):
            path.write_bytes(b"?" * path.stat().st_size)


def fail_publish_after(allowed_publishes: int):
    """Publish `allowed_publishes` versions, then fail the next one after writing all its files."""
    original_publish = Transaction.publish
    call_counter = itertools.count()

    def publish_or_fail(transaction: Transaction):
        if next(call_counter) == allowed_publishes:
            transaction.write()
            raise DrillStop("stopped before publishing")
        return original_publish(transaction)

    return mock.patch.object(Transaction, "publish", publish_or_fail)
