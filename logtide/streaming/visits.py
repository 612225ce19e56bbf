"""Client visits from the live feed, with late lines joined to the visits they belong to.

A visit stays open as long as a line that isn't too late may still extend it or
join it to another.  Each micro-batch turns its lines into short visits, joins
them with the open ones, stores those that can no longer change and keeps the
others for the next batch:

* ``closed/batch_id=N``: visits that became final in batch N;
* ``open``: the open visits (see :mod:`logtide.streaming.state`);
* ``late/batch_id=N``: lines that came too late to count.

The state has one row per open visit, whatever the number of lines.  It is kept
here rather than in a session window because a line dated in the future would
move the watermark of a window past lines that still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide import config
from logtide.functions.timefmt import exact_second
from logtide.operators.logclean import parse_formatted
from logtide.streaming.jobs import triggered
from logtide.streaming.state import latest_state, state_before, write_state

VISIT = "ip string, first bigint, last bigint, hits bigint, bytes bigint"


def _summed(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy("ip", *keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits"),
        F.sum("bytes").alias("bytes")).drop(*keys)


def timed_lines(lines: DataFrame, prefix: str = config.SITE_PREFIX) -> DataFrame:
    """The good lines with a readable time: arrived_at, value, ip, traffic and ``second`` since the epoch."""
    good = parse_formatted(lines, prefix).where(F.col("reason").isNull())
    return good.select("arrived_at", "value", F.col("_ip").alias("ip"), F.col("_traffic").alias("traffic"),
                       exact_second(F.col("_time")).alias("second")).where(F.col("second").isNotNull())


def short_visits(timed: DataFrame, gap: int) -> DataFrame:
    """Lines of one client within the same ``gap`` seconds of the clock as one visit.

    This leaves at most one row per client and gap, so that a client with a
    large part of all lines has no more to sort than any other.
    """
    return _summed(timed.select("ip", F.floor(F.col("second") / gap).alias("part"), F.col("second").alias("first"),
                                F.col("second").alias("last"), F.lit(1).cast("bigint").alias("hits"),
                                F.col("traffic").alias("bytes")), "part")


def joined_visits(parts: DataFrame, gap: int) -> DataFrame:
    """Visits of one client joined where at most ``gap`` seconds lie between them."""
    order = Window.partitionBy("ip").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") - before > gap, F.lit(True))
    begun = parts.withColumn("begin", F.when(begins, F.col("first")))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _summed(begun.withColumn("visit", F.max("begin").over(so_far)).drop("begin"), "visit")


def visits_to_table(lines: DataFrame, folder: str, checkpoint: str, gap: int = 1800, latest_hours: int = 72,
                    disorder: int = 3600, prefix: str = config.SITE_PREFIX, available_now: bool = False,
                    interval: str | None = None) -> StreamingQuery:
    """Keep the client visits of arriving formatted lines under ``folder``; see :func:`read_visits`.

    ``lines`` has ``arrived_at`` and ``value``.  Lines that arrive more than
    ``latest_hours`` after their time are set aside.  A visit is final once
    no line can join it any more, where batches may bring lines that arrived up to
    ``disorder`` seconds before those of earlier batches.
    """
    too_late = F.unix_micros("arrived_at") - F.col("second") * 1_000_000 > latest_hours * 3_600_000_000

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        timed = timed_lines(batch, prefix).persist()
        newest = timed.agg(F.unix_seconds(F.max("arrived_at"))).first()[0]
        timed.where(too_late).write.mode("overwrite").parquet(f"{folder}/late/batch_id={batch_id}")
        parts = short_visits(timed.where(~F.coalesce(too_late, F.lit(False))), gap)
        before = state_before(batch.sparkSession, f"{folder}/open", VISIT, batch_id)
        visits = joined_visits(parts.unionByName(before), gap).persist()
        final = F.lit(False) if newest is None else F.col("last") + gap + latest_hours * 3600 + disorder < newest
        visits.where(final).write.mode("overwrite").parquet(f"{folder}/closed/batch_id={batch_id}")
        write_state(visits.where(~final), f"{folder}/open", batch_id)
        visits.unpersist()
        timed.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return triggered(writer, available_now, interval).start()


def read_visits(spark: SparkSession, folder: str) -> DataFrame:
    """All visits so far, final and open ones: ip, session_start, session_end, hits and bytes."""
    closed = spark.read.schema(f"{VISIT}, batch_id bigint").parquet(f"{folder}/closed").drop("batch_id")
    visits = closed.unionByName(latest_state(spark, f"{folder}/open", VISIT))
    return visits.select("ip", F.timestamp_seconds("first").alias("session_start"),
                         F.timestamp_seconds("last").alias("session_end"), "hits", "bytes")


def read_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that came too late to count, with the batch that brought them."""
    return spark.read.schema("arrived_at timestamp, value string, ip string, traffic bigint, second bigint, batch_id bigint"
                             ).parquet(f"{folder}/late")
