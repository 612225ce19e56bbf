"""Connected components of a link table, entirely as Spark joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links(a, b)``; the component is its smallest id.

    Alternates two steps until the links no longer change: every vertex hands
    its larger neighbours to its smallest neighbour, then its smaller ones.  The
    number of steps grows with the logarithm of the longest chain.  Links with
    a null end and links of an id with itself are ignored.
    """
    links = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        handed = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = handed.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(
            handed.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
            .where("a != b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
