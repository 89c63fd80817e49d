"""Loading the warehouse: quarantine reasons and reruns."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from decimal import Decimal

from starledger.sources.schemas import RAW_SCHEMAS
from starledger.sources.warehouse import WAREHOUSE_TABLES, load_warehouse

from conftest import data_dir


def _tables(spark, location):
    return {t: sorted(map(tuple, spark.read.parquet(f"{location}/{t}").collect()), key=repr)
            for t in WAREHOUSE_TABLES}


def test_quarantine_reasons_and_rerun(spark):
    raw = data_dir("odd")
    location = tempfile.mkdtemp(prefix="run-load-", dir="/tmp") + "/wh"
    report = {r.table_name: (r.loaded_rows, r.rejected_rows)
              for r in load_warehouse(spark, raw, location).collect()}
    first = _tables(spark, location)
    reasons = {(r.table_name, r.reason) for r in
               spark.read.parquet(f"{location}/_quarantine/*").select("table_name", "reason")
               .distinct().collect()}
    # the odd tables carry an out-of-domain tier, repeated emails and orphan keys
    assert ("dim_customer", "bad_enum_customer_tier") in reasons
    assert ("dim_sales_rep", "duplicate_email") in reasons
    assert ("dim_product", "unknown_supplier") in reasons
    assert any(t == "fact_sales" and r.startswith("unknown_") for t, r in reasons)
    assert report["dim_date"] == (1827, 0)
    for t in WAREHOUSE_TABLES:
        assert report[t][0] == len(first[t])
    # a rerun into the same place gives the same tables
    load_warehouse(spark, raw, location).collect()
    assert _tables(spark, location) == first


def _sale(sale_id: int, customer_id: int = 1, date_id: int = 5, product_id: int | None = 1) -> dict:
    return {"sale_id": sale_id, "product_id": product_id, "customer_id": customer_id, "store_id": 1,
            "date_id": date_id, "sales_rep_id": 1, "quantity_sold": 1, "unit_price": Decimal("9.00"),
            "total_amount": Decimal("9.00"), "cost_of_goods": Decimal("4.00")}


def _load(spark, folder: str, sales: list[dict]) -> str:
    """Load a warehouse of customers 1 and 2, one row in each other dimension, and ``sales``."""
    place = {"country": "US", "region": "West", "city": "Reno"}
    rows = {
        "dim_supplier": [{"supplier_id": 1, "supplier_name": "s"}],
        "dim_product": [{"product_id": 1, "product_name": "p", "product_category": "c", "brand": "b"}],
        "dim_store": [{"store_id": 1, "store_name": "s", "store_type": "Online", **place}],
        "dim_sales_rep": [{"sales_rep_id": 1, "rep_name": "r", "rep_email": "r@example.com", "territory": "t",
                           "hire_date": dt.date(2020, 1, 1)}],
        "holiday_dates": [{"holiday_date": dt.date(2024, 1, 1), "holiday_name": "New Year"}],
        "dim_customer": [{"customer_id": i, "customer_name": "c", "customer_type": "B2B", **place} for i in (1, 2)],
        "fact_sales": sales,
    }
    for name, table in rows.items():
        schema = RAW_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in table], schema).write.parquet(
            f"{folder}/{name}.parquet")
    load_warehouse(spark, folder, f"{folder}/wh").collect()
    return f"{folder}/wh"


def test_whole_sales_are_written_once(spark, tmp_path):
    location = _load(spark, str(tmp_path), [_sale(i, customer_id=1 + i % 3) for i in range(30)])
    written = [spark.read.parquet(folder) for folder in
               {path.rsplit("/", 1)[0] for path in glob.glob(f"{location}/**/*.parquet", recursive=True)}]
    assert sum(df.count() for df in written if "total_amount" in df.columns) == 20
    rejected = spark.read.parquet(f"{location}/_quarantine/fact_sales")
    assert sorted(tuple(r) for r in rejected.select("row_key", "reason").collect()) == [
        (i, "unknown_customer") for i in range(2, 30, 3)]


def test_copies_that_disagree_are_one_sale(spark, tmp_path):
    sales = [_sale(1, date_id=5), _sale(1, date_id=9), _sale(2), _sale(2, product_id=None), _sale(2, customer_id=7),
             _sale(3, customer_id=7), _sale(3, date_id=9999), _sale(4), _sale(4)]
    location = _load(spark, str(tmp_path), sales)
    stored = spark.read.parquet(f"{location}/fact_sales").select("sale_id", "date_id", "customer_id", "product_id")
    assert sorted(map(tuple, stored.collect())) == [(1, 9, 1, 1), (2, 5, 1, 1), (4, 5, 1, 1)]
    assert [r.row_key for r in spark.read.parquet(f"{location}/_quarantine/fact_sales").collect()] == [3]
