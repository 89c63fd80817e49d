"""Shared fixtures: one local Spark session, DuckDB over the same tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from starledger.session import build_session

TABLES = ("dim_supplier", "dim_product", "dim_store", "dim_sales_rep", "holiday_dates",
          "dim_customer", "fact_sales", "customer_updates", "fact_usage", "fact_upgrades",
          "fact_payments", "fact_feedback")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = build_session("local[8]", 8, checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "catalog")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    yield con
    con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, duck_con, sql: str, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    want = duck_con.execute(sql).fetchall()
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == \
            [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalise(got), normalise(want)
        assert len(g) == len(w), f"{len(g)} rows against {len(w)}"
        for a, b in zip(g, w):
            assert a == b, f"{a} != {b}"
