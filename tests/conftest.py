"""Shared fixtures: one local Spark session, table folders and DuckDB views over them."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from bidscope.sources.tables import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("bidscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bidscope-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Multiset equality of rows, floats compared to 1e-6."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duck(base_dir)
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


_DEFAULTS = {"string": "", "int": 0, "double": 0.0}


def make_log(spark, rows: list[dict]):
    """A typed log from partial rows; unspecified columns take ingest's empty values ('' or 0)."""
    from bidscope.schema import LOG_FIELDS, LOG_SCHEMA

    full = []
    for i, r in enumerate(rows):
        values = []
        for name, typ in LOG_FIELDS:
            if name in r:
                values.append(r[name])
            elif name == "sessionid":
                values.append(f"s{i}")
            else:
                values.append(_DEFAULTS[typ])
        full.append(tuple(values))
    return spark.createDataFrame(full, LOG_SCHEMA)
