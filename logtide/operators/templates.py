"""Shapes of the URLs in the raw log.

URLs are compared segment by segment from the left.  Where one place of the path
has many different values, such as ids, they are written as ``*``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide import config
from logtide.functions.urls import with_url_parts
from logtide.operators.arrivals import dedupe_raw_lines
from logtide.operators.logformat import extract_raw_fields
from logtide.session import written_once

#: Groups are broadcast while their templates have fewer characters than this in all.
BROADCAST_CHARS = 8 << 20


def raw_urls(raw: DataFrame, prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Every distinct URL of the raw log with its hits, and whether the clean stage can read it."""
    accepted, _ = extract_raw_fields(dedupe_raw_lines(raw))
    urls = accepted.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    return with_url_parts(urls, "url", prefix).select("url", "hits", F.col("_url_ok").alias("readable"))


def url_templates(urls: DataFrame, most_values: int = 20) -> DataFrame:
    """Group ``urls(url, hits, readable)`` by template.

    Of the URLs that agree so far, those with a next segment are told apart by it
    if it has at most ``most_values`` different values; otherwise it becomes ``*``.  A
    group of at most ``most_values`` URLs can have no ``*`` further on, so its URLs
    are finished at once.  The steps are therefore as many as the segments
    that large groups share, not those of the longest URL.
    """
    segments = F.split("url", "/", -1)
    rows = written_once(urls.withColumn("template", F.lit("")), "url-groups")
    finished, depth = [], 0
    while True:
        following = F.get(segments, F.lit(depth))
        values = rows.where(following.isNotNull()).groupBy("template", following.alias("value")).agg(
            F.count(F.lit(1)).alias("urls"))
        large = written_once(values.groupBy("template").agg(
            F.sum("urls").alias("urls"), (F.count(F.lit(1)) > most_values).alias("many"))
            .where(F.col("urls") > most_values).drop("urls"), "large-url-groups")
        groups, chars = large.agg(F.count(F.lit(1)), F.sum(F.length("template") + 16)).first()
        known = F.broadcast(large) if (chars or 0) < BROADCAST_CHARS else large
        placed = rows.join(known, "template", "left")
        ends = following.isNull()
        rest = F.slice(segments, depth + 1, F.greatest(F.size(segments) - depth, F.lit(0)))
        step = F.when(ends, F.array().cast("array<string>")).when(F.col("many").isNull(), rest).when(
            F.col("many"), F.array(F.lit("*"))).otherwise(F.array(following))
        written = F.array_join(F.concat(F.array("template") if depth else F.array().cast("array<string>"), step), "/")
        placed = written_once(placed.select(
            "url", "hits", "readable", written.alias("template"), (ends | F.col("many").isNull()).alias("done")), "url-groups")
        finished.append(placed.where("done").drop("done"))
        if not groups:
            break
        rows, depth = placed.where("not done").drop("done"), depth + 1
    return reduce(DataFrame.unionByName, finished).groupBy("template").agg(
        F.count(F.lit(1)).alias("urls"), F.sum("hits").alias("hits"),
        F.sum(F.when(F.col("readable"), 0).otherwise(F.col("hits"))).alias("unreadable_hits"), F.min("url").alias("example"))
