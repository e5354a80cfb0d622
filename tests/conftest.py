import os
from pathlib import Path

import pytest

from orrery.session import build_session
from tests.odd_rows import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def dirty(data_folder) -> str:
    """Return the path to a copy of the sample with nulls and duplicate rows; skip if missing."""
    if not (data_folder / "odd").is_dir():
        pytest.skip("the data folder has no odd copy of the tables")
    return str(data_folder / "odd")


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables(tmp_path_factory):
    """Write the given rows, keyed by table name, to a new directory. Other tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )


@pytest.fixture
def settings(spark):
    """Override the Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
