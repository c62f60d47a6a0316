"""Shared fixtures: one local Spark session, dataset folders and DuckDB views.

The folder holding the sf0.001, sf0.01 and sf0.1 datasets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["incident_reports", "area_profiles", "offence_categories", "theft_tiers", "location_categories"]


def dataset(name: str) -> str:
    path = os.path.join(DATA_DIR, name)
    if not os.path.isdir(path):
        pytest.skip(f"dataset {name} not present")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = tmp_path_factory.mktemp("checkpoint")
    session = (SparkSession.builder.master("local[4]").appName("blotter-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", str(checkpoint))
               # A zone with daylight saving: parsed times must not depend on it.
               .config("spark.sql.session.timeZone", "America/New_York")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return dataset("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return dataset("sf0.01")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.6g}")
    return v


def _row_key(row: tuple) -> str:
    return repr(tuple(_norm(v) for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Rows equal up to float rounding noise; order-insensitive unless ``ordered``."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_row_key), sorted(expected, key=_row_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        assert all(_close(x, y) for x, y in zip(a, e)), f"{a} != {e}"
