"""Log lines that the servers sent but the collector never received.

Both feeds are counted per line text.  A text with as many received as sent
lines leaves the state at once; any other waits for its counterparts for a given
time.  What leaves the state is stored as counts that add up, so a counterpart
that comes later still, or another copy of a matched line, corrects the result.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.streaming.jobs import triggered
from logtide.streaming.state import latest_state, state_before, write_state

COUNTS = "line string, sent bigint, received bigint"
WAITING = f"{COUNTS}, seen bigint"


def _side(lines: DataFrame, sent: int) -> DataFrame:
    return lines.where(F.col("line").isNotNull()).select(
        "line", F.lit(sent).cast("bigint").alias("sent"), F.lit(1 - sent).cast("bigint").alias("received"))


def _summed(counts: DataFrame, *more) -> DataFrame:
    return counts.groupBy("line").agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"), *more)


def match_feeds(sent: DataFrame, received: DataFrame, folder: str, checkpoint: str, wait_seconds: int = 86_400,
                available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Match the streams ``sent(line)`` and ``received(line)``; see :func:`lost_lines` for the result.

    A text is given up when none of its lines came within ``wait_seconds``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        now = int(time.time())
        before = state_before(batch.sparkSession, f"{folder}/waiting", WAITING, batch_id)
        arrived = batch.withColumn("seen", F.lit(now).cast("bigint"))
        counts = _summed(arrived.unionByName(before), F.max("seen").alias("seen")).persist()
        leaves = (F.col("sent") == F.col("received")) | (F.col("seen") + wait_seconds < now)
        counts.where(leaves).drop("seen").write.mode("overwrite").parquet(f"{folder}/settled/batch_id={batch_id}")
        write_state(counts.where(~leaves), f"{folder}/waiting", batch_id)
        counts.unpersist()

    both = _side(sent, 1).unionByName(_side(received, 0))
    writer = both.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return triggered(writer, available_now, interval).start()


def lost_lines(spark: SparkSession, folder: str, ended: bool = False) -> DataFrame:
    """Texts with more sent than received lines: line, sent, received and lost.

    Lines that still wait for a counterpart are not reported, unless both feeds
    have ``ended``.
    """
    counts = spark.read.schema(f"{COUNTS}, batch_id bigint").parquet(f"{folder}/settled").drop("batch_id")
    if ended:
        counts = counts.unionByName(latest_state(spark, f"{folder}/waiting", WAITING).drop("seen"))
    short = counts.where("sent > received").select("line").distinct()
    return _summed(counts.join(short, "line", "left_semi")).where("sent > received").select(
        "line", "sent", "received", (F.col("sent") - F.col("received")).alias("lost"))
