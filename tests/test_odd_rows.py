"""The same DuckDB SQL comparisons on a small copy of the tables with NULLs,
repeated rows and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from conftest import TABLES, assert_same_rows, data_dir
from test_reports_reference import CASES as REPORT_CASES
from test_warehouse_analyses import CASES as WAREHOUSE_CASES

CASES = WAREHOUSE_CASES + REPORT_CASES


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd_duck, odd_dir, job, sql, ordered):
    assert_same_rows(job(spark, odd_dir), odd_duck, sql, ordered=ordered)
