"""Shared fixtures: a local Spark session, table folders and a DuckDB checker.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime

import duckdb
import pytest

from galeworks.session import build_session, ensure_checkpoint_dir

TABLES = ["registrants", "disasters", "declared_areas", "svi_tracts", "acs_raw", "hazard",
          "exposure_pairs", "wind_exposure", "track_lines", "tract_shapes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "galeworks-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="galeworks-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(params=["sf0.001", "odd"], scope="session")
def any_dir(request) -> str:
    return os.path.join(data_root(), request.param)


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="galeworks-out-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every project table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if abs(value) < 1e-9:
            # Rounding noise around an exact zero (such as 1 - a/a) counts as zero.
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if hasattr(value, "item") and not isinstance(value, (list, tuple, dict)):
        return _norm(value.item(), digits)
    if isinstance(value, (datetime, date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return tuple(_norm(v, digits) for v in value.tolist())
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    return value


def rows_of_spark(df, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, digits: int = 9) -> None:
    """Compare a Spark result with DuckDB's result of ``sql`` as multisets of rows."""
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(df.columns) == len(con.execute(sql).description)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
