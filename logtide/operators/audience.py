"""Who watches what, and in which order: active clients, reach, articles before videos, learning paths."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide import config
from logtide.functions.timefmt import exact_second
from logtide.session import checkpointed

HOUR = 3600
#: Size of the stored client summaries: 2^14 entries, for a standard error of 0.8%.
SUMMARY_BITS = 14


def rolling_active_clients(access: DataFrame, days: int = 7) -> DataFrame:
    """Clients active on each calendar day, and on that day or the days - 1 before it.

    Every active day of a client counts it from that day on, until the window has
    passed or its next active day takes over.  So a client adds two entries per
    active day, whatever the window's length, and a running sum over the calendar
    gives the distinct clients.
    """
    date = F.try_to_date("day", "yyyyMMdd")
    seen = access.where((F.col("ip") != "") & F.col("day").rlike(r"^[0-9]{8}\z") & (F.col("day") != config.EPOCH_DAY)).select(
        "ip", date.alias("date")).where("date is not null").distinct()
    # A client has one row per day here, so this window stays small.
    following = F.lead("date").over(Window.partitionBy("ip").orderBy("date"))
    until = F.least(F.date_add("date", days), following)
    entry = lambda day, change, active: F.struct(day.alias("date"), F.lit(change).alias("change"), F.lit(active).alias("active"))
    changes = seen.select("date", until.alias("until")).select(
        F.inline(F.array(entry(F.col("date"), 1, 1), entry(F.col("until"), -1, 0)))).groupBy("date").agg(
        F.sum("change").alias("change"), F.sum("active").alias("active_1d"))
    # From here on there is one row per day.
    changes = changes.transform(checkpointed)
    calendar = changes.where("active_1d > 0").agg(F.min("date").alias("a"), F.max("date").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("date"))
    active = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("date"))
    return calendar.join(changes, "date", "left").select(
        "date", F.coalesce("active_1d", F.lit(0)).alias("active_1d"), active.alias("active_7d")).where("active_7d > 0").select(
        F.date_format("date", "yyyyMMdd").alias("day"), "active_1d", "active_7d", (F.col("active_1d") / F.col("active_7d")).alias("stickiness"))


def article_before_video(access: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """For each video hit, the article that the same client read last before it, counted per pair.

    A client's hits are cut into buckets of time.  Within a bucket, the latest
    article is found in time order; where there is none, that of the last earlier
    bucket counts.  So a client with a third of all hits is spread over as many
    tasks as it has buckets, and only one row per bucket meets in one place.
    """
    rows = access.where((F.col("ip") != "") & F.col("cms_type").isin("video", "article")).select(
        "ip", exact_second(F.col("time")).alias("t"), (F.col("cms_type") == "article").alias("is_article"), "cms_id").where("t is not null")
    hits = rows.groupBy("ip", F.floor(F.col("t") / bucket_seconds).alias("bucket"), "t", "is_article", "cms_id").agg(
        F.count("*").alias("hits")).transform(checkpointed)
    article = F.when(F.col("is_article"), F.struct("t", F.bitwise_not("cms_id").alias("least_id")))
    # At equal times videos come first, since the same second isn't earlier, and the smallest article last.
    before = Window.partitionBy("ip", "bucket").orderBy("t", "is_article", F.desc("cms_id")).rowsBetween(Window.unboundedPreceding, 0)
    videos = hits.withColumn("near", F.last(article, ignorenulls=True).over(before)).where("not is_article")
    earlier = Window.partitionBy("ip").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = hits.groupBy("ip", "bucket").agg(F.max(article).alias("latest")).select(
        "ip", "bucket", F.last("latest", ignorenulls=True).over(earlier).alias("far"))
    found = videos.join(carried, ["ip", "bucket"]).withColumn("read", F.coalesce("near", "far"))
    seconds = (F.col("t") - F.col("read.t")) * F.col("hits")
    return found.groupBy(F.bitwise_not("read.least_id").alias("article_id"), F.col("cms_id").alias("video_id")).agg(
        F.sum("hits").alias("hits"), (F.sum(seconds) / F.sum("hits")).alias("avg_seconds"))


def store_daily_reach(access: DataFrame, path: str, kind: str = config.DEFAULT_KIND) -> None:
    """Store a summary of the clients of every video and day of ``access``: cms_id, hits, clients, day.

    Summaries (theta sketches) can be merged over any days.  Only the days that occur in ``access`` are
    replaced in the table at ``path``, so one day is refreshed by passing its rows alone.
    """
    rows = access.where((F.col("cms_type") == kind) & (F.col("ip") != "") & F.col("day").isNotNull())
    daily = rows.groupBy("day", "cms_id").agg(F.count("*").alias("hits"), F.theta_sketch_agg("ip", SUMMARY_BITS).alias("clients"))
    daily.select("cms_id", "hits", "clients", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def video_reach_overlap(spark: SparkSession, path: str, first_day: str, last_day: str, chosen: int | None = None) -> DataFrame:
    """Estimated clients of each video over a range of days, and how many of them the chosen video reached too.

    Reads the stored summaries only.  By default the video with most hits in the range is chosen.
    """
    daily = spark.read.schema("cms_id long, hits long, clients binary, day string").parquet(path)
    merged = daily.where(F.col("day").between(first_day, last_day)).groupBy("cms_id").agg(
        F.sum("hits").alias("hits"), F.theta_union_agg("clients", SUMMARY_BITS).alias("clients")).transform(checkpointed)
    named = merged if chosen is None else merged.where(F.col("cms_id") == chosen)
    one = named.orderBy(F.desc("hits"), "cms_id").select("clients").first()
    estimate = lambda clients: F.theta_sketch_estimate(clients).cast("double")
    shared = estimate(F.theta_intersection("clients", F.lit(bytes(one["clients"])))) if one else F.lit(0.0)
    return merged.select("cms_id", estimate(F.col("clients")).alias("reach"), shared.alias("shared"))


def learning_paths(access: DataFrame, min_clients: int = 5, min_share: float = 0.01, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """The orders in which many clients start videos: path, videos, clients, share.

    A client follows a path if it started each of its videos in a later second
    than the one before.  Listed are all paths of two or more videos that at least
    ``min_clients`` clients and the share ``min_share`` of all clients follow.  A client
    has one entry per video, however often it watched it.
    """
    second = exact_second(F.col("time"))
    starts = access.where((F.col("cms_type") == kind) & (F.col("ip") != "")).select("ip", "cms_id", second.alias("t")).where(
        "t is not null").groupBy("ip", "cms_id").agg(F.min("t").alias("t"))
    together = starts.groupBy("ip", "t").agg(F.sort_array(F.collect_list("cms_id")).alias("videos"))
    ordered = together.groupBy("ip").agg(F.sort_array(F.collect_list(F.struct("t", "videos"))).alias("s")).select(
        F.col("s.videos").alias("sequence")).transform(checkpointed)
    clients = ordered.count()
    least = max(min_clients, math.ceil(min_share * clients - 1e-9))
    if clients < least:
        return ordered.sparkSession.createDataFrame([], "path string, videos int, clients bigint, share double")
    # Half a client less, so that rounding can't raise the limit.
    miner = PrefixSpan(minSupport=(least - 0.5) / clients, maxPatternLength=(1 << 31) - 1)
    found = miner.findFrequentSequentialPatterns(ordered)
    one_by_one = (F.size("sequence") > 1) & F.forall("sequence", lambda videos: F.size(videos) == 1)
    return found.where(one_by_one).select(
        F.array_join(F.transform("sequence", lambda videos: videos[0].cast("string")), ">").alias("path"),
        F.size("sequence").alias("videos"), F.col("freq").alias("clients"), (F.col("freq") / clients).alias("share"))


# Check SQL (DuckDB): distinct clients counted anew for every day's window.
ROLLING_ACTIVE_CLIENTS_SQL = """
WITH s AS (SELECT DISTINCT ip, CAST(try_strptime("day", '%Y%m%d') AS DATE) AS d FROM access_fact
           WHERE ip <> '' AND regexp_full_match("day", '[0-9]{8}') AND "day" <> '19700101' AND try_strptime("day", '%Y%m%d') IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS c FROM s)
SELECT strftime(c, '%Y%m%d') AS "day", count(DISTINCT ip) FILTER (WHERE d = c) AS active_1d, count(DISTINCT ip) AS active_7d,
       count(DISTINCT ip) FILTER (WHERE d = c) / count(DISTINCT ip) AS stickiness
FROM cal JOIN s ON d BETWEEN c - 6 AND c GROUP BY c
"""

# Check SQL: an as-of join of the video hits with the articles.
ARTICLE_BEFORE_VIDEO_SQL = """
WITH r AS (SELECT ip, cms_type, cms_id, try_strptime("time", '%Y-%m-%d %H:%M:%S') AS t FROM access_fact
           WHERE ip <> '' AND regexp_full_match("time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND "time" NOT LIKE '1970-01-01%'),
a AS (SELECT ip, t, min(cms_id) AS article_id FROM r WHERE cms_type = 'article' AND t IS NOT NULL GROUP BY ip, t),
v AS (SELECT ip, t, cms_id AS video_id FROM r WHERE cms_type = 'video' AND t IS NOT NULL)
SELECT a.article_id, v.video_id, count(*) AS hits, avg(epoch(v.t) - epoch(a.t)) AS avg_seconds
FROM v ASOF LEFT JOIN a ON v.ip = a.ip AND v.t > a.t GROUP BY a.article_id, v.video_id
"""
