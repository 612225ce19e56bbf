"""Named tables in a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.session import spread
from logtide.sources.access import read_access


LINE_TABLES = ("access_raw", "access_tsv")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table; the access table is read with its declared schema.

    Log lines are parsed next, so a scan too narrow for the cluster is spread.
    """
    path = table_path(folder, name)
    if name == "access_fact":
        return read_access(spark, path)
    table = spark.read.parquet(path)
    return spread(table) if name in LINE_TABLES else table
