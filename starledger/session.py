"""Spark session helpers.

``build_session`` gives the settings every job here assumes: UTC session time,
adaptive query execution with skew-join splitting, and no web UI.
``checkpoint_dir`` reads the shared checkpoint folder from the session; jobs
that cut lineage write there and nowhere else.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "starledger",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``checkpoint_dir`` is only applied when the cluster has not named one.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.driver"):
            try:
                spark.conf.set(key, value)
            except Exception:  # static settings of an existing session stay as they are
                pass
    if checkpoint_dir is not None and not _configured_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    try:
        return spark.conf.get("spark.checkpoint.dir", None) or None
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, wiring it into the SparkContext.

    The folder comes from ``spark.checkpoint.dir`` (or an already set
    SparkContext checkpoint directory).  Raises if the cluster names none:
    a machine-local fallback would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured_checkpoint_dir(spark)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
