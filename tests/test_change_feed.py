"""Customer history and domain checks on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starledger.operators import integrity, scd
from starledger.sources.schemas import CUSTOMER_BUSINESS_COLUMNS, RAW_SCHEMAS

DAY = dt.datetime(2024, 3, 1)


def customer(key, name, **stamps):
    return {**dict.fromkeys(CUSTOMER_BUSINESS_COLUMNS), "customer_id": key, "customer_name": name, **stamps}


@pytest.fixture(scope="module")
def tables(spark):
    known = [customer(1, "a", created_at=DAY, updated_at=DAY), customer(2, "a", created_at=None, updated_at=None)]
    feed = [customer(3, "first", update_id=1, changed_at=DAY), customer(3, "tie", update_id=2, changed_at=DAY),
            customer(3, "later", update_id=3, changed_at=DAY + dt.timedelta(1)),
            customer(1, "too early", update_id=4, changed_at=DAY), customer(2, "b", update_id=5, changed_at=DAY)]
    return (spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMAS["dim_customer"].names) for r in known],
                                  RAW_SCHEMAS["dim_customer"]),
            spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMAS["customer_updates"].names) for r in feed],
                                  RAW_SCHEMAS["customer_updates"]))


def test_history_starts_and_ties(tables):
    got = scd.customer_history(*tables).select("customer_id", "version", "customer_name", "valid_from", "is_current")
    later = DAY + dt.timedelta(1)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (1, 1, "a", DAY, True), (2, 1, "a", None, False), (2, 2, "b", DAY, True),
        (3, 1, "first", DAY, False), (3, 2, "later", later, True)]


def test_the_same_feed_twice_changes_nothing(tables):
    current, feed = tables
    assert (sorted(map(str, scd.customer_history(current, feed.union(feed)).collect()))
            == sorted(map(str, scd.customer_history(current, feed).collect())))
    once = scd.upsert_customers(current, feed)
    assert sorted(map(str, scd.upsert_customers(once, feed).collect())) == sorted(map(str, once.collect()))


def test_a_number_too_large_for_its_column_is_reported(spark):
    ratings = spark.createDataFrame([(Decimal("123.45"),), (Decimal("4.50"),), (None,)], "rating decimal(6,2)")
    assert [tuple(r) for r in integrity.check_domains({"dim_supplier": ratings}).collect()] == [
        ("dim_supplier", "rating", 1)]
