"""Shared fixtures: one local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from paystar.schemas import RAW_TABLES
from paystar.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """Folder of one data size below TEST_DATA_DIR (``sf0.01``, ``odd``, ...)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("paystar-tests", master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    yield session
    session.stop()


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw tables of ``location`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*RAW_TABLES, "fact_settlements"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((1, ""))
        elif isinstance(v, float):
            key.append((0, f"{v:.9e}"))
        else:
            key.append((0, str(v)))
    return key


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_rows_match(actual, expected, ordered=False, columns=None):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"column counts differ: {a} vs {e}"
        for j, (x, y) in enumerate(zip(a, e)):
            name = columns[j] if columns else j
            assert _same(x, y), f"row {i} column {name}: {x!r} != {y!r}\n{a}\n{e}"


def assert_matches_sql(df, location, sql, ordered=False):
    """The Spark result equals DuckDB's answer to ``sql`` over the same tables."""
    con = duck(location)
    assert_rows_match(rows_of_spark(df), rows_of_duck(con, sql), ordered=ordered, columns=df.columns)
