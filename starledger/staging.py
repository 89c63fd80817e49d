"""Intermediate tables in the cluster's shared checkpoint folder.

``stage`` writes a DataFrame once as Parquet and reads it back.  That cuts the
lineage, survives the loss of any executor, and gives the planner the true
size of the table, so that later joins are broadcast only where they are
really small.  Each folder is new and is deleted when the application ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starledger.session import checkpoint_dir


def new_folder(spark, label: str) -> str:
    """Name an unused folder on shared storage and have it deleted at exit."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and return it as read from there."""
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
