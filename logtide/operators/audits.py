"""Traffic breakdowns and data-quality audits of the access table.

Every job here is one or two aggregations.  Distinct counts are planned by
Spark as an aggregation on (group, value) first, so a hot group is spread
over tasks by its values before the final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide import config
from logtide.functions.ip import ipv4_to_num
from logtide.operators import geo
from logtide.operators.reports import daily_city_views, daily_video_views, of_kind

ROW_COLUMNS = list(config.ACCESS_COLUMNS)


def _dated(access: DataFrame, drop_epoch: bool = False) -> DataFrame:
    rows = access.where(F.col("day").isNotNull())
    if drop_epoch:
        rows = rows.where(F.col("day") != config.EPOCH_DAY)
    return rows


def _distinct_clients() -> F.Column:
    return F.count_distinct(F.when(F.col("ip") != "", F.col("ip")))


def daily_kind_views(access: DataFrame) -> DataFrame:
    """Hits and bytes per (day, cms_type), kinds as stored."""
    return (_dated(access).groupBy("day", "cms_type")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum("traffic").alias("bytes")))


def city_daily_traffic(access: DataFrame) -> DataFrame:
    """Hits, bytes and distinct client addresses per (day, city)."""
    return (_dated(access, drop_epoch=True).groupBy("day", "city")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum("traffic").alias("bytes"),
                 _distinct_clients().alias("clients")))


def hourly_traffic_profile(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Hits, bytes and hits of one kind per (day, hour of the UTC time)."""
    hour = F.substring("time", 12, 2).try_cast("int")
    return (_dated(access, drop_epoch=True).withColumn("hour", hour).groupBy("day", "hour")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum("traffic").alias("bytes"),
                 F.count(F.when(F.col("cms_type") == kind, 1)).alias("video_hits")))


def hourly_city_video_views(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Hits of one kind per (day, hour of the UTC time, city); NULL city is its own group.

    The batch counterpart of the watermarked streaming view: it counts every
    line, so comparing the two shows what arrived too late for the stream.
    """
    hour = F.substring("time", 12, 2).try_cast("int")
    return (of_kind(access, kind).where(F.col("day") != config.EPOCH_DAY).withColumn("hour", hour)
            .groupBy("day", "hour", "city").agg(F.count(F.lit(1)).alias("views")))


def unique_visitors_per_video(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Hits and distinct non-empty client addresses per (day, cms_id)."""
    return (of_kind(access, kind).groupBy("day", "cms_id")
            .agg(F.count(F.lit(1)).alias("hits"), _distinct_clients().alias("visitors")))


def video_view_trend(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Hits per (day, video) next to the previous calendar day's hits and the change.

    Each video's history has at most one row per day, so the window over a
    video holds a bounded number of rows however hot the video is.
    """
    views = daily_video_views(access, kind).where(F.col("day") != config.EPOCH_DAY)
    views = views.withColumn("_date", F.try_to_date(F.col("day"), "yyyyMMdd"))
    w = Window.partitionBy("cms_id").orderBy("_date", "day")
    prev_date = F.lag("_date").over(w)
    prev_times = F.lag("times").over(w)
    is_yesterday = prev_date == F.date_sub(F.col("_date"), 1)
    prev = F.when(F.coalesce(is_yesterday, F.lit(False)), prev_times).otherwise(F.lit(0).cast("bigint"))
    return views.select("day", "cms_id", "times", prev.alias("prev_times")).withColumn(
        "change", F.col("times") - F.col("prev_times"))


def top_clients_per_day(access: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest client addresses of each day with bytes and distinct content.

    The rank filter becomes a window group limit, so each task sends only its
    own top n per day to the shuffle.
    """
    rows = _dated(access, drop_epoch=True).where(F.col("ip") != "")
    per_client = rows.groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("traffic").alias("bytes"),
        F.count_distinct("cms_type", "cms_id").alias("items"))
    w = Window.partitionBy("day").orderBy(F.desc("hits"), F.asc("ip"))
    ranked = per_client.withColumn("client_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("client_rank") <= n)


def log_quality_daily(access: DataFrame) -> DataFrame:
    """Per-day counts of bad lines, unreadable times, missing ids and unknown cities.

    Rows are first grouped by their full content (a partial aggregation), so
    the distinct-row count and the per-day sums read one row per distinct row.
    """
    copies = access.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

    empty = (F.col("url") == "") & (F.col("ip") == "") & (F.col("traffic") == 0)
    no_id = (F.col("cms_type") == "") & (F.col("url") != "")
    return copies.groupBy("day").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        count_if(empty).alias("empty_rows"),
        count_if(no_id).alias("no_id_rows"),
        count_if(F.col("city") == config.UNKNOWN_CITY).alias("unknown_city"),
        count_if(F.col("city").isNull()).alias("null_city"),
        F.count(F.lit(1)).alias("distinct_rows"))


def repeated_access_rows(access: DataFrame) -> DataFrame:
    """Rows that occur two or more times (bad-line rows left out), with their count."""
    rows = access.where(~((F.col("url") == "") & (F.col("ip") == "")))
    return (rows.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def video_first_seen(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Per day: videos seen, and videos seen for the first time in the table."""
    seen = (of_kind(access, kind).where(F.col("day") != config.EPOCH_DAY)
            .select("day", "cms_id").distinct())
    first = F.min("day").over(Window.partitionBy("cms_id"))
    flagged = seen.withColumn("_new", (F.col("day") == first).cast("int"))
    return flagged.groupBy("day").agg(F.count(F.lit(1)).alias("videos"),
                                      F.sum("_new").cast("bigint").alias("new_videos"))


def city_name_variants(access: DataFrame) -> DataFrame:
    """City texts whose trimmed, lower-cased form is shared with another city text."""
    cities = (access.where(F.col("city").isNotNull() & (F.col("city") != ""))
              .groupBy("city").agg(F.count(F.lit(1)).alias("hits")))
    norm = F.lower(F.regexp_replace("city", r"(?U)^\s+|\s+$", ""))
    cities = cities.withColumn("norm", norm)
    spread = F.count(F.lit(1)).over(Window.partitionBy("norm"))
    return cities.withColumn("_k", spread).where(F.col("_k") >= 2).select("norm", "city", "hits")


def video_views_range_total(access: DataFrame, first_day: str = "20240304", last_day: str = "20240317",
                            kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Hits, bytes and active days per video over an inclusive range of days."""
    rows = access.where((F.col("cms_type") == kind) & (F.col("day") >= first_day) & (F.col("day") <= last_day))
    return rows.groupBy("cms_id").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("traffic").alias("bytes"),
        F.count_distinct("day").alias("active_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def video_city_share(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Each city's share of a video's hits on a day."""
    views = daily_city_views(access, kind)
    total = F.sum("times").over(Window.partitionBy("day", "cms_id"))
    return views.select("day", "cms_id", "city", "times",
                        (F.col("times") / total).cast("double").alias("share"))


def isp_daily_views(access: DataFrame, ranges: DataFrame) -> DataFrame:
    """Hits, bytes and distinct clients per (day, network provider).

    Rows are first reduced to one per (day, ip), so the range lookup runs once
    per client and day instead of once per hit.
    """
    per_client = (_dated(access).groupBy("day", "ip")
                  .agg(F.count(F.lit(1)).alias("_hits"), F.sum("traffic").alias("_bytes")))
    block_rows = geo.check_ranges(ranges)
    located = geo.join_ranges(per_client, ipv4_to_num(F.col("ip")), ranges, ["isp"], block_rows=block_rows)
    return located.groupBy("day", F.col("_r_isp").alias("isp")).agg(
        F.sum("_hits").cast("bigint").alias("hits"), F.sum("_bytes").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("ip") != "", 1)).alias("clients"))


def ip_range_gaps(ranges: DataFrame, access: DataFrame) -> DataFrame:
    """Holes in the range table with their size and the access hits inside them."""
    geo.check_ranges(ranges)
    gaps = geo.range_gaps(ranges)
    addresses = access.select(ipv4_to_num(F.col("ip")).alias("ip_num")).where(F.col("ip_num").isNotNull())
    hit = geo.join_ranges(addresses, F.col("ip_num"), gaps.select(
        F.col("gap_start").alias("ip_start"), F.col("gap_end").alias("ip_end"),
        F.col("gap_start").alias("gap")), ["gap"])
    counts = (hit.where(F.col("_r_gap").isNotNull()).groupBy(F.col("_r_gap").alias("gap_start"))
              .agg(F.count(F.lit(1)).alias("hits")))
    return (gaps.join(counts, "gap_start", "left")
            .select("gap_start", "gap_end", "size", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


# Check SQL (DuckDB) for the audits with their default parameters.
DAILY_KIND_VIEWS_SQL = """
SELECT "day", cms_type, count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS bytes
FROM access_fact WHERE "day" IS NOT NULL GROUP BY "day", cms_type
"""

CITY_DAILY_TRAFFIC_SQL = """
SELECT "day", city, count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS bytes,
       count(DISTINCT CASE WHEN ip <> '' THEN ip END) AS clients
FROM access_fact WHERE "day" IS NOT NULL AND "day" <> '19700101' GROUP BY "day", city
"""

HOURLY_TRAFFIC_PROFILE_SQL = """
SELECT "day", TRY_CAST(substr("time", 12, 2) AS INTEGER) AS hour, count(*) AS hits,
       CAST(sum(traffic) AS BIGINT) AS bytes, count(*) FILTER (WHERE cms_type = 'video') AS video_hits
FROM access_fact WHERE "day" IS NOT NULL AND "day" <> '19700101' GROUP BY ALL
"""

UNIQUE_VISITORS_SQL = """
SELECT "day", cms_id, count(*) AS hits, count(DISTINCT CASE WHEN ip <> '' THEN ip END) AS visitors
FROM access_fact WHERE cms_type = 'video' AND "day" IS NOT NULL GROUP BY "day", cms_id
"""

VIDEO_VIEW_TREND_SQL = """
WITH v AS (SELECT "day", cms_id, count(*) AS times FROM access_fact
           WHERE cms_type = 'video' AND "day" IS NOT NULL AND "day" <> '19700101' GROUP BY "day", cms_id)
SELECT v."day", v.cms_id, v.times, coalesce(p.times, 0) AS prev_times, v.times - coalesce(p.times, 0) AS change
FROM v LEFT JOIN v p ON p.cms_id = v.cms_id
 AND try_strptime(p."day", '%Y%m%d') = try_strptime(v."day", '%Y%m%d') - INTERVAL 1 DAY
"""

TOP_CLIENTS_SQL = """
WITH c AS (SELECT "day", ip, count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS bytes,
                  count(DISTINCT (cms_type, cms_id)) AS items
           FROM access_fact WHERE "day" IS NOT NULL AND "day" <> '19700101' AND ip <> '' GROUP BY "day", ip)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY "day" ORDER BY hits DESC, ip) AS INTEGER) AS client_rank FROM c)
WHERE client_rank <= 10
"""

LOG_QUALITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM access_fact)
SELECT a."day", count(*) AS rows,
       count(*) FILTER (WHERE url = '' AND ip = '' AND traffic = 0) AS empty_rows,
       count(*) FILTER (WHERE cms_type = '' AND url <> '') AS no_id_rows,
       count(*) FILTER (WHERE city = 'unknown') AS unknown_city,
       count(*) FILTER (WHERE city IS NULL) AS null_city,
       (SELECT count(*) FROM d WHERE d."day" IS NOT DISTINCT FROM a."day") AS distinct_rows
FROM access_fact a GROUP BY a."day"
"""

REPEATED_ROWS_SQL = """
SELECT url, cms_type, cms_id, traffic, ip, city, "time", "day", count(*) AS copies
FROM access_fact WHERE NOT (url = '' AND ip = '') GROUP BY ALL HAVING count(*) >= 2
"""

VIDEO_FIRST_SEEN_SQL = """
WITH s AS (SELECT DISTINCT "day", cms_id FROM access_fact
           WHERE cms_type = 'video' AND "day" IS NOT NULL AND "day" <> '19700101'),
f AS (SELECT cms_id, min("day") AS first_day FROM s GROUP BY cms_id)
SELECT s."day", count(*) AS videos, count(*) FILTER (WHERE s."day" = f.first_day) AS new_videos
FROM s JOIN f USING (cms_id) GROUP BY s."day"
"""

VIDEO_RANGE_TOTAL_SQL = """
SELECT cms_id, count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS bytes, count(DISTINCT "day") AS active_days,
       min("day") AS first_day, max("day") AS last_day
FROM access_fact WHERE cms_type = 'video' AND "day" >= '20240304' AND "day" <= '20240317' GROUP BY cms_id
"""

VIDEO_CITY_SHARE_SQL = """
WITH v AS (SELECT "day", city, cms_id, count(*) AS times FROM access_fact
           WHERE cms_type = 'video' AND "day" IS NOT NULL GROUP BY "day", city, cms_id)
SELECT "day", cms_id, city, times, times / sum(times) OVER (PARTITION BY "day", cms_id) AS share FROM v
"""

ISP_DAILY_VIEWS_SQL = f"""
WITH r AS (SELECT "day", ip, traffic, {geo.ipv4_number_sql('ip')} AS ipn FROM access_fact WHERE "day" IS NOT NULL)
SELECT r."day", g.isp, count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS bytes,
       count(DISTINCT CASE WHEN r.ip <> '' THEN r.ip END) AS clients
FROM r LEFT JOIN ip_regions g ON r.ipn BETWEEN g.ip_start AND g.ip_end GROUP BY r."day", g.isp
"""

IP_RANGE_GAPS_SQL = f"""
WITH s AS (SELECT ip_start, ip_end, lead(ip_start) OVER (ORDER BY ip_start) AS nxt FROM ip_regions),
g AS (SELECT ip_end + 1 AS gap_start, nxt - 1 AS gap_end, nxt - ip_end - 1 AS size FROM s WHERE nxt > ip_end + 1),
a AS (SELECT {geo.ipv4_number_sql('ip')} AS ipn FROM access_fact)
SELECT gap_start, gap_end, size, count(a.ipn) AS hits
FROM g LEFT JOIN a ON a.ipn BETWEEN g.gap_start AND g.gap_end GROUP BY gap_start, gap_end, size
"""


def published_views_drift(access: DataFrame, published: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Compare a published views table with the views recomputed from the access table.

    One row per day found in either: published_rows, doubled_keys (videos
    with more than one published row, as left by a day loaded twice),
    computed_rows, missing (computed videos not published), extra
    (published videos not computed) and changed (videos in both whose
    published count differs from the recomputed one).
    """
    computed = daily_video_views(access, kind)
    pub = published.groupBy("day", "cms_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("times").alias("_lo"), F.max("times").alias("_hi"))
    both = pub.join(computed, ["day", "cms_id"], "full_outer")
    in_pub = F.col("_n").isNotNull()
    in_cmp = F.col("times").isNotNull()

    def count_if(cond):
        return F.count(F.when(cond, 1))

    return both.groupBy("day").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("published_rows"),
        count_if(F.col("_n") > 1).alias("doubled_keys"),
        count_if(in_cmp).alias("computed_rows"),
        count_if(in_cmp & ~in_pub).alias("missing"),
        count_if(in_pub & ~in_cmp).alias("extra"),
        count_if(in_pub & in_cmp & ((F.col("_lo") != F.col("times")) | (F.col("_hi") != F.col("times"))))
        .alias("changed"))


# Check SQL (DuckDB): the drift audit of the published views table.
PUBLISHED_VIEWS_DRIFT_SQL = """
WITH c AS (SELECT "day", cms_id, count(*) AS times FROM access_fact
           WHERE cms_type = 'video' AND "day" IS NOT NULL GROUP BY "day", cms_id),
p AS (SELECT "day", cms_id, count(*) AS n, min(times) AS lo, max(times) AS hi FROM published_views GROUP BY "day", cms_id),
b AS (SELECT coalesce(p."day", c."day") AS "day", p.n, p.lo, p.hi, c.times
      FROM p FULL OUTER JOIN c ON p."day" = c."day" AND p.cms_id = c.cms_id)
SELECT "day", CAST(coalesce(sum(n), 0) AS BIGINT) AS published_rows,
       count(*) FILTER (WHERE n > 1) AS doubled_keys,
       count(*) FILTER (WHERE times IS NOT NULL) AS computed_rows,
       count(*) FILTER (WHERE times IS NOT NULL AND n IS NULL) AS missing,
       count(*) FILTER (WHERE n IS NOT NULL AND times IS NULL) AS extra,
       count(*) FILTER (WHERE n IS NOT NULL AND times IS NOT NULL AND (lo <> times OR hi <> times)) AS changed
FROM b GROUP BY "day"
"""

# Check SQL (DuckDB): city texts sharing a trimmed, lower-cased form.
CITY_NAME_VARIANTS_SQL = r"""
WITH c AS (SELECT city, count(*) AS hits FROM access_fact WHERE city IS NOT NULL AND city <> '' GROUP BY city),
n AS (SELECT lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS norm, city, hits FROM c)
SELECT norm, city, hits FROM n WHERE norm IN (SELECT norm FROM n GROUP BY norm HAVING count(*) >= 2)
"""

# Check SQL (DuckDB): video hits per day, hour and city.
HOURLY_CITY_VIDEO_VIEWS_SQL = """
SELECT "day", TRY_CAST(substr("time", 12, 2) AS INTEGER) AS hour, city, count(*) AS views
FROM access_fact WHERE cms_type = 'video' AND "day" IS NOT NULL AND "day" <> '19700101' GROUP BY ALL
"""
