"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB reader."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="fleetpulse-test-")
    session = (SparkSession.builder.master("local[4]").appName("fleetpulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(root: str, sf: str) -> str:
    return os.path.join(root, sf)


def duck(base_dir: str):
    import duckdb

    from fleetpulse.sources.schemas import TABLES

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual, expected, tol=1e-6):
    """Compare two lists of tuples as multisets; floats within tol (absolute or relative)."""
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, re_)
                assert abs(float(x) - float(y)) <= max(tol, tol * abs(float(y))), (ra, re_)
            else:
                assert x == y, (ra, re_)


def compare_with_sql(spark_df, con, sql, tol=1e-6):
    """Compare the Spark rows with the SQL rows on the columns the SQL returns."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = rows_of([dict(zip(cols, r)) for r in res.fetchall()], cols)
    actual = rows_of([r.asDict() for r in spark_df.select(*cols).collect()], cols)
    assert_same_rows(actual, expected, tol)
    return len(actual)
