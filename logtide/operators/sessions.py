"""Client visits: hits of one address split where it was idle for more than a gap.

Hits are first reduced to buckets of ``gap`` seconds per address.  Two hits in
one bucket are less than ``gap`` apart, so a visit can only break between
buckets; the break test compares a bucket's first hit with the previous
non-empty bucket's last hit.  The ordered window therefore runs over at most
one row per address and bucket (a number set by the time span, not by the
hit count), so an address with a third of all hits costs no more than any
other.  Distinct content per visit is counted from (address, bucket, item)
rows, which are reduced with a partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide import config
from logtide.session import checkpointed


def utc_seconds(time_text: F.Column) -> F.Column:
    """Epoch seconds of ``yyyy-MM-dd HH:mm:ss`` text read as UTC, NULL if unreadable."""
    ts = F.try_to_timestamp(F.concat(time_text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.unix_seconds(ts)


def client_sessions(access: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per visit: ip, session_start, session_end, hits, items, bytes.

    The access table is scanned once into one row per (address, bucket,
    item); buckets, visits and distinct items per visit all derive from it.
    """
    rows = (access.where(F.col("day").isNotNull() & (F.col("day") != config.EPOCH_DAY) & (F.col("ip") != ""))
            .withColumn("_t", utc_seconds(F.col("time")))
            .where(F.col("_t").isNotNull())
            .withColumn("_bucket", F.floor(F.col("_t") / gap_seconds)))
    per_item = rows.groupBy("ip", "_bucket", "cms_type", "cms_id").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.count(F.lit(1)).alias("_hits"), F.sum("traffic").alias("_bytes")).transform(checkpointed)
    buckets = per_item.groupBy("ip", "_bucket").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("_hits").alias("_hits"), F.sum("_bytes").alias("_bytes"))
    w = Window.partitionBy("ip").orderBy("_bucket")
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(w) > gap_seconds, F.lit(True))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumn("_start", F.when(starts, F.col("_first")))
    buckets = buckets.withColumn("_session", F.max("_start").over(running)).transform(checkpointed)
    visits = buckets.groupBy("ip", "_session").agg(
        F.max("_last").alias("_end"), F.sum("_hits").cast("bigint").alias("hits"),
        F.sum("_bytes").cast("bigint").alias("bytes"))
    items = (per_item.select("ip", "_bucket", "cms_type", "cms_id")
             .join(buckets.select("ip", "_bucket", "_session"), ["ip", "_bucket"])
             .groupBy("ip", "_session").agg(F.count_distinct("cms_type", "cms_id").alias("items")))
    return visits.join(items, ["ip", "_session"]).select(
        "ip", F.timestamp_seconds("_session").alias("session_start"),
        F.timestamp_seconds("_end").alias("session_end"), "hits", "items", "bytes")


# Check SQL (DuckDB): visits found by comparing each hit with the previous one.
CLIENT_SESSIONS_SQL = """
WITH r AS (SELECT ip, strptime("time", '%Y-%m-%d %H:%M:%S') AS t, cms_type, cms_id, traffic FROM access_fact
           WHERE "day" IS NOT NULL AND "day" <> '19700101' AND ip <> ''),
s AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch(t) - epoch(lag(t) OVER w) > 1800 THEN 1 ELSE 0 END AS nw
      FROM r WINDOW w AS (PARTITION BY ip ORDER BY t)),
g AS (SELECT *, sum(nw) OVER (PARTITION BY ip ORDER BY t, nw DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT ip, min(t) AS session_start, max(t) AS session_end, count(*) AS hits,
       count(DISTINCT (cms_type, cms_id)) AS items, CAST(sum(traffic) AS BIGINT) AS bytes
FROM g GROUP BY ip, sid
"""
