"""Days on which a video's share of the site's video hits changed level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide import config
from logtide.session import checkpointed


def video_level_shifts(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """The clearest change of each video's share: cms_id, change_day, share_before, share_after, score.

    Levels are shares of all hits of the kind, so the site's weekly rhythm cancels
    out.  The score of a day is the gain in log-likelihood when the share may differ
    before it and from it on.  Hits are counted per video and day first; after that
    the work is one row per video and day.
    """
    dated = F.col("day").rlike(r"^[0-9]{8}\z") & (F.col("day") != config.EPOCH_DAY) & F.try_to_date("day", "yyyyMMdd").isNotNull()
    daily = access.where((F.col("cms_type") == kind) & dated).groupBy("cms_id", "day").agg(F.count("*").alias("x")).transform(checkpointed)
    before = F.coalesce(F.sum("s").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = daily.groupBy("day").agg(F.sum("x").alias("s")).select("day", before.alias("s_before"), F.sum("s").over(Window.partitionBy()).alias("s_all"))
    # One entry per day of the data, so this list grows with the calendar only.
    splits = [F.struct(F.lit(r["day"]).alias("day"), F.lit(r["s_before"]).cast("long").alias("s1"),
                       F.lit(r["s_all"] - r["s_before"]).cast("long").alias("s2")) for r in days.orderBy("day").collect()]
    grid = daily.select("cms_id").distinct().select("cms_id", F.inline(F.array(*splits))) if splits else daily.selectExpr(
        "cms_id", "day", "x AS s1", "x AS s2")
    video = Window.partitionBy("cms_id")
    counted = grid.join(daily, ["cms_id", "day"], "left").withColumn("x", F.coalesce("x", F.lit(0)))
    x1 = F.coalesce(F.sum("x").over(video.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = counted.withColumn("x1", x1).withColumn("x2", F.sum("x").over(video) - F.col("x1")).where("s1 > 0")
    term = lambda x, s: F.when(x > 0, x * F.log(x / s)).otherwise(0.0)
    part = lambda n: term(F.col(f"x{n}"), F.col(f"s{n}"))
    score = part(1) + part(2) - term(F.col("x1") + F.col("x2"), F.col("s1") + F.col("s2"))
    scored = counted.withColumn("score", score).withColumn("best", F.max("score").over(video))
    first = F.min_by(F.struct("day", (F.col("x1") / F.col("s1")).alias("a"), (F.col("x2") / F.col("s2")).alias("b"), "score"), "day")
    return scored.where(F.col("score") >= F.col("best") - 1e-9).groupBy("cms_id").agg(first.alias("c")).select(
        "cms_id", F.col("c.day").alias("change_day"), F.col("c.a").alias("share_before"), F.col("c.b").alias("share_after"), "c.score")


# Check SQL (DuckDB): every video and day compared directly.
VIDEO_LEVEL_SHIFTS_SQL = """
WITH r AS (SELECT "day", cms_id FROM access_fact WHERE cms_type = 'video' AND regexp_full_match("day", '[0-9]{8}')
             AND "day" <> '19700101' AND try_strptime("day", '%Y%m%d') IS NOT NULL),
v AS (SELECT "day", cms_id, count(*) AS x FROM r GROUP BY ALL), s AS (SELECT "day", count(*) AS s FROM r GROUP BY ALL),
c AS (SELECT "day" AS c, (SELECT sum(s) FROM s WHERE "day" < d."day") AS s1, (SELECT sum(s) FROM s WHERE "day" >= d."day") AS s2 FROM s d),
p AS (SELECT cms_id, c, s1, s2, coalesce(sum(x) FILTER (WHERE "day" < c), 0) AS x1, coalesce(sum(x) FILTER (WHERE "day" >= c), 0) AS x2
      FROM v CROSS JOIN c WHERE s1 IS NOT NULL GROUP BY ALL),
q AS (SELECT *, CASE WHEN x1 > 0 THEN x1 * ln(x1 / s1) ELSE 0 END + CASE WHEN x2 > 0 THEN x2 * ln(x2 / s2) ELSE 0 END
             - (x1 + x2) * ln((x1 + x2) / (s1 + s2)) AS score FROM p),
b AS (SELECT *, max(score) OVER (PARTITION BY cms_id) AS best FROM q)
SELECT cms_id, min(c) AS change_day, min_by(x1 / s1, c) AS share_before, min_by(x2 / s2, c) AS share_after, min_by(score, c) AS score
FROM b WHERE score >= best - 1e-9 GROUP BY cms_id
"""
