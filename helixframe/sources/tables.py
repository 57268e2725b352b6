"""Parquet table access for a folder holding one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "run_requests", "sheet_lines", "observations", "gene_counts", "umi_reads",
    "precursors", "job_events", "run_log", "storage_listing", "genes",
    "gene_set_lines", "catalog",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_by(table: DataFrame, key: str, path: str) -> DataFrame:
    """Write ``table`` as Parquet with one folder for each ``key`` and return it as read back.

    Rows of a key are brought together first, so that it gets few files; a key
    that holds many rows is split over several tasks.  ``path`` must be new.
    """
    table.hint("rebalance", F.col(key)).write.partitionBy(key).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path).select(table.columns)


class Tables:
    """Lazy accessor: ``Tables(spark, root).gene_counts`` reads that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
