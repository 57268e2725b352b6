"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "helixframe") -> SparkSession:
    """A session with AQE, Arrow and UTC time; the web UI stays off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, naming a local one only when unset.

    ``spark.checkpoint.dir`` points at shared storage and is used as given.  A
    local session without it (a laptop, a test) gets a fresh folder; on a
    cluster, where executors could not see that folder, this is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="helixframe-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before on the storage that the driver and all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as a parquet table under the checkpoint folder and read it back.

    Iterative jobs call this once per round so the next round's plan starts
    from a file scan.  A written table survives executor loss, and, unlike
    ``Dataset.checkpoint``, it does not carry the replaced plan's size
    estimate forward: the estimate of a chain of joins is a product of
    products and grows by digits every round, which stalls planning.

    Parquet writers and readers hold many rows of a file at once, so rows of
    several megabytes need ``rows_per_file``; 0 sets no limit.
    """
    spark = df.sparkSession
    path = new_folder(spark, "tables")
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.parquet(path)
