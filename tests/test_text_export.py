"""Importing a text export: records of many lines, divided files, broken records.

The lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starledger.sources.text_export import import_text_export, read_records
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

SCHEMA = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                     StructField("day", DateType())])
VALUES = ["a", "", "NULL", r"\N", "N", "\\", "\\\\", "a\tb", "\t", "a\nb", "\n", "\n\n", "\\\n", "\n\\", "é\r", " x ",
          "a\\\tb\\\n\\c", None]


def escaped(value):
    if value is None:
        return r"\N"
    return "".join("\\" + c if c in "\\\t\n" else c for c in str(value))


def lines_of(rows):
    return "".join("\t".join(map(escaped, r)) + "\n" for r in rows)


@pytest.mark.parametrize("split_bytes", [None, 64])
def test_every_value_comes_back(spark, tmp_path, split_bytes):
    rng = random.Random(4)
    rows = [(i, rng.choice(VALUES) if i % 3 else "\n".join(VALUES[:-1]), dt.date(2024, 1, 1 + i % 28))
            for i in range(300)]
    (tmp_path / "export").mkdir()
    for part in range(2):
        text = lines_of(rows[part::2]).encode()
        (tmp_path / "export" / f"part-{part}").write_bytes(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        if split_bytes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        got = import_text_export(spark, str(tmp_path / "export"), SCHEMA, str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got)) == rows
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 0


def test_broken_records_are_set_aside(spark, tmp_path):
    text = "1\ta\t2024-01-31\n2\tb\n3\tc\t2024-01-31\td\n4\td\t0000-00-00\nx\te\t\\N\n6\tf\t2024-02-31\n\n7\tg\t\\"
    (tmp_path / "export").write_text(text)
    got = import_text_export(spark, str(tmp_path / "export"), SCHEMA, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got)) == [(1, "a", dt.date(2024, 1, 31)), (4, "d", None)]
    reasons = {r["record"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()}
    assert reasons == {
        "2\tb": "2 columns instead of 3", "3\tc\t2024-01-31\td": "4 columns instead of 3",
        "x\te\t\\N": "id is no int", "6\tf\t2024-02-31": "day is no date", "": "1 columns instead of 3",
        "7\tg\t\\": "ends within a value"}


def test_a_record_over_several_blocks(spark):
    """Blocks without any beginning of a record, as a very long value makes them."""
    rows = [("f", 0, 10, "a"), ("f", 0, 11, "b\\"), ("f", 5, 2, "c\\"), ("f", 5, 3, "d\\"), ("f", 9, 20, "e\\"),
            ("f", 12, 1, "g"), ("f", 12, 4, "h"), ("other", 0, 30, "i")]
    lines = spark.createDataFrame(rows, "file string, block long, place long, value string")
    assert sorted(r[0] for r in read_records(lines).collect()) == ["a", "b\\\nc\\\nd\\\ne\\\ng", "h", "i"]
