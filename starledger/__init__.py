"""starledger: sales-warehouse and product-usage analytics on Spark.

The library loads a star-schema sales warehouse from raw Parquet tables,
validates it, and answers business questions as plain functions that take
DataFrames (or a :class:`~starledger.sources.warehouse.Warehouse`) and return
lazy DataFrames.  Everything runs on Spark's built-in operators; money stays
in exact decimals.
"""

__version__ = "0.1.0"
