"""Daily reports over the access table: views, traffic and rankings per city.

All counts are hits (rows, repeats included), not distinct visitors.  Kinds
and days are compared exactly ('Video' is not 'video'); rows with a NULL day
(bad lines) never belong to a day.  Aggregations are partial on the map side,
so a hot video only costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide import config


def filter_day_kind(access: DataFrame, day: str = config.DEFAULT_DAY,
                    kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Rows of one day and one content kind, all columns unchanged."""
    return access.where((F.col("day") == F.lit(day)) & (F.col("cms_type") == F.lit(kind)))


def of_kind(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Rows of one content kind that belong to a day."""
    return access.where((F.col("cms_type") == F.lit(kind)) & F.col("day").isNotNull())


def daily_video_views(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Hits per (day, cms_id): day, cms_id, times."""
    return (of_kind(access, kind).groupBy("day", "cms_id")
            .agg(F.count(F.lit(1)).alias("times")))


def daily_video_traffic(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Bytes per (day, cms_id): day, cms_id, traffics."""
    return (of_kind(access, kind).groupBy("day", "cms_id")
            .agg(F.sum("traffic").alias("traffics")))


def daily_city_views(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Hits per (day, city, cms_id); a NULL city is a group of its own."""
    return (of_kind(access, kind).groupBy("day", "city", "cms_id")
            .agg(F.count(F.lit(1)).alias("times")))


def rank_in_city(city_views: DataFrame) -> DataFrame:
    """Add times_rank: 1, 2, ... per (day, city) by times descending, ties by cms_id."""
    w = Window.partitionBy("day", "city").orderBy(F.desc("times"), F.asc("cms_id"))
    return city_views.withColumn("times_rank", F.row_number().over(w).cast("int"))


def city_video_rank(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Every video of every (day, city) with its rank: day, city, cms_id, times, times_rank."""
    return rank_in_city(daily_city_views(access, kind)).select(
        "day", "city", "cms_id", "times", "times_rank")


def city_top_videos(access: DataFrame, kind: str = config.DEFAULT_KIND,
                    n: int = config.DEFAULT_TOP_N) -> DataFrame:
    """Top n videos per (day, city): day, cms_id, city, times, times_rank.

    The rank filter lets Spark keep only n rows per group on each side of the
    shuffle (a window group limit), so a large city costs n rows per task.
    """
    ranked = rank_in_city(daily_city_views(access, kind))
    return ranked.where(F.col("times_rank") <= n).select("day", "cms_id", "city", "times", "times_rank")


def day_views(access: DataFrame, day: str = config.DEFAULT_DAY,
              kind: str = config.DEFAULT_KIND) -> DataFrame:
    """One day's hits per video: day, cms_id, times."""
    return (filter_day_kind(access, day, kind).groupBy("day", "cms_id")
            .agg(F.count(F.lit(1)).alias("times")))


def day_traffic(access: DataFrame, day: str = config.DEFAULT_DAY,
                kind: str = config.DEFAULT_KIND) -> DataFrame:
    """One day's bytes per video: day, cms_id, traffics."""
    return (filter_day_kind(access, day, kind).groupBy("day", "cms_id")
            .agg(F.sum("traffic").alias("traffics")))


def day_city_top(access: DataFrame, day: str = config.DEFAULT_DAY, kind: str = config.DEFAULT_KIND,
                 n: int = config.DEFAULT_TOP_N) -> DataFrame:
    """One day's top n videos per city: day, cms_id, city, times, times_rank."""
    return city_top_videos(filter_day_kind(access, day, kind), kind, n)


def sorted_day_traffic(access: DataFrame, day: str = config.DEFAULT_DAY,
                       kind: str = config.DEFAULT_KIND) -> DataFrame:
    """One day's traffic per video, every video, largest first (ties by cms_id)."""
    return day_traffic(access, day, kind).orderBy(F.desc("traffics"), F.asc("cms_id"))


# The views report in SQL, parameterised by day and kind.
KIND_VIEWS_SQL = """
SELECT day, cms_id, count(1) AS times
FROM {view}
WHERE day = :day AND cms_type = :kind
GROUP BY day, cms_id
ORDER BY times DESC, cms_id ASC
"""


def sql_kind_views(spark: SparkSession, access: DataFrame, day: str = config.DEFAULT_DAY,
                   kind: str = "article", view: str = "access_log") -> DataFrame:
    """The views report as SQL over a temporary view, sorted by hits."""
    access.createOrReplaceTempView(view)
    return spark.sql(KIND_VIEWS_SQL.format(view=view), args={"day": day, "kind": kind})


# Check SQL (DuckDB) for the reports with the default day and kind.
FILTER_DAY_KIND_SQL = """
SELECT * FROM access_fact WHERE "day" = '20240311' AND cms_type = 'video'
"""

DAILY_VIDEO_VIEWS_SQL = """
SELECT "day", cms_id, count(*) AS times FROM access_fact
WHERE cms_type = 'video' AND "day" IS NOT NULL GROUP BY "day", cms_id
"""

DAILY_CITY_VIEWS_SQL = """
SELECT "day", city, cms_id, count(*) AS times FROM access_fact
WHERE cms_type = 'video' AND "day" IS NOT NULL GROUP BY "day", city, cms_id
"""

DAILY_VIDEO_TRAFFIC_SQL = """
SELECT "day", cms_id, CAST(sum(traffic) AS BIGINT) AS traffics FROM access_fact
WHERE cms_type = 'video' AND "day" IS NOT NULL GROUP BY "day", cms_id
"""

CITY_VIDEO_RANK_SQL = f"""
SELECT "day", city, cms_id, times,
       CAST(row_number() OVER (PARTITION BY "day", city ORDER BY times DESC, cms_id) AS INTEGER) AS times_rank
FROM ({DAILY_CITY_VIEWS_SQL})
"""

CITY_TOP_VIDEOS_SQL = f"""
SELECT "day", cms_id, city, times, times_rank FROM ({CITY_VIDEO_RANK_SQL}) WHERE times_rank <= 3
"""

SORTED_DAY_TRAFFIC_SQL = """
SELECT "day", cms_id, CAST(sum(traffic) AS BIGINT) AS traffics FROM access_fact
WHERE "day" = '20240311' AND cms_type = 'video' GROUP BY "day", cms_id
ORDER BY traffics DESC, cms_id
"""

ARTICLE_VIEWS_SQL = """
SELECT "day", cms_id, count(*) AS times FROM access_fact
WHERE "day" = '20240311' AND cms_type = 'article' GROUP BY "day", cms_id
ORDER BY times DESC, cms_id
"""
