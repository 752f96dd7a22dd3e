"""Spark session settings and the shared work folder.

Jobs that write intermediate tables (runs, receipts, checkpoints, stream state) put them under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared storage on
a cluster. Only a local session (tests, a laptop) gets a private scratch folder when the setting
is absent.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the jobs rely on: UTC times, adaptive execution with skew-join splitting
# and partition coalescing, and Arrow for the few pandas UDFs.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "folioflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the library's settings (Spark UI off)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false").config(
        "spark.ui.showConsoleProgress", "false"
    )
    if master:
        builder = builder.master(master)
    for k, v in {**SQL_SETTINGS, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_sql_settings(spark)
    return spark


def apply_sql_settings(spark: SparkSession) -> None:
    for k, v in SQL_SETTINGS.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). When neither is set and the
    session is local, a private scratch folder is created and registered; a cluster session
    without the setting is an error, because a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="folioflow-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but keeps column pruning and compression. The schema is
    declared on reading, so an empty result comes back as an empty table instead of failing.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def few_rows_at_once(spark: SparkSession, rows: int = 50) -> Iterator[None]:
    """Actions inside send Python at most ``rows`` rows at a time (10,000 otherwise), for tables with large values."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_by_shard(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table partitioned by shard and read it back with its schema.

    Rows are dealt by shard first, and large shards over several tasks, so the number of files
    follows the amount of data rather than tasks times shards. An empty table reads back as empty.
    """
    df.hint("rebalance", "shard_id").write.mode("errorifexists").partitionBy("shard_id").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
