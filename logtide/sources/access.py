"""The clean access table and the text inputs of the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of the clean access table.  Reading with it keeps the ``day``
# partition column as text (partition discovery would make it an integer).
ACCESS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("cms_type", T.StringType()),
    T.StructField("cms_id", T.LongType()),
    T.StructField("traffic", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("day", T.StringType()),
])


def read_access(spark: SparkSession, path: str) -> DataFrame:
    """Read the access table (flat or partitioned by day) with ``day`` as text."""
    return spark.read.schema(ACCESS_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: log_file (its name) and value."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("log_file"), "value")
