"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile

import duckdb
import pandas as pd
import pytest

from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ["ad_views", "ad_clicks", "event_messages", "search_pages", "listing_messages",
          "ad_listings", "listing_ads"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="adstream-tests-", dir="/tmp")
    s = (SparkSession.builder.master("local[8]")
         .appName("adstream-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", work + "/checkpoints")
         .config("spark.sql.maxMetadataStringLength", "100000")  # plans are read by tests
         .config("spark.sql.warehouse.dir", work + "/warehouse")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(sf: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(sf)}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck01():
    return duck("sf0.01")


def _norm(v):
    """A sortable, comparable form of one value: (is_set, text).

    NULLs (None, NaN, NaT, NA) sort first; floats compare to 9 significant
    digits; timestamps compare as naive UTC; bytes as hex.
    """
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp, bytes)):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.9g}")
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return (1, ts.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (1, bytes(v).hex())
    return (1, str(v))


def rows_of(pdf: pd.DataFrame) -> tuple[list[str], list[tuple]]:
    cols = list(pdf.columns)
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    out.sort()
    return cols, out


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return rows_of(df.toPandas())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    return rows_of(con.execute(sql).df())


def assert_same(df, con, sql: str, check_columns: bool = True):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    if check_columns:
        assert scols == dcols, (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert a == b, (a, b)
