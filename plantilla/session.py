"""Spark session defaults for the workforce jobs.

The settings matter at scale: adaptive execution re-plans joins from real
shuffle sizes and splits skewed partitions (one shared kiosk badge or one
front-desk account can carry a large share of all rows), timestamps are UTC
and the web UI stays off for batch runs.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

TABLES_DIR_KEY = "spark.plantilla.tables.dir"


def build_session(master: str | None = None, app_name: str = "plantilla", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, for intermediate tables.

    This is the session's ``spark.checkpoint.dir``, or the checkpoint folder set
    on its context. In local mode every folder is shared, so the warehouse folder
    serves when neither is set. On a cluster a missing setting is an error:
    executors would write to disks that the others cannot read.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base and sc.master.split("[")[0] == "local":
        base = spark.conf.get("spark.sql.warehouse.dir")
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return base.rstrip("/")


def tables_root(spark: SparkSession) -> str:
    """Shared folder where jobs write new table versions and quarantines.

    ``spark.plantilla.tables.dir`` when set; else a ``plantilla-tables`` folder
    in the shared folder.
    """
    root = spark.conf.get(TABLES_DIR_KEY, None)
    return root.rstrip("/") if root else f"{shared_folder(spark)}/plantilla-tables"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set from the shared folder when the context has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_folder(spark)}/checkpoints")
    return sc.getCheckpointDir()


def scratch_table(df: DataFrame) -> DataFrame:
    """``df`` written among the session's checkpoints and read back, so that its size and files are known."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
