"""Typed scans of the raw input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starledger.sources.schemas import RAW_SCHEMAS


def table_scan(spark: SparkSession, location: str, name: str,
               columns: Sequence[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read ``{location}/{name}.{fmt}`` with its declared schema.

    Selecting ``columns`` here lets Parquet read only those columns.
    """
    df = spark.read.schema(RAW_SCHEMAS[name]).format(fmt).load(f"{location}/{name}.{fmt}")
    return df.select(*columns) if columns else df


class RawTables:
    """Lazy accessor for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = table_scan(self.spark, self.location, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
