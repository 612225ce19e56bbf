"""A small table that each micro-batch of a stream takes over from the batch before.

Two slots under the folder hold the rows after the latest even and the latest
odd batch.  A batch reads one and replaces the other, so a batch that is repeated
after a stop starts from the same rows, and old rows take no space.  Each
slot also has a row that holds nothing but its batch number, since a table
without rows must be told from one never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_state(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Store the rows that batch ``batch_id`` leaves to the next one."""
    number = rows.sparkSession.range(1).select(F.lit(batch_id).cast("bigint").alias("batch"))
    rows.unionByName(number, allowMissingColumns=True).write.mode("overwrite").parquet(f"{folder}/slot={batch_id % 2}")


def state_before(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that the batch before ``batch_id`` left; none for the first batch."""
    if not batch_id:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(f"{folder}/slot={(batch_id - 1) % 2}")
    return rows.where(F.col("batch").isNull()).drop("batch")


def latest_state(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows that the latest batch left."""
    rows = spark.read.schema(f"{schema}, batch bigint, slot int").parquet(folder)
    slot = rows.agg(F.max_by("slot", "batch")).first()[0]
    return rows.where((F.col("slot") == slot) & F.col("batch").isNull()).drop("batch", "slot")
