"""How many requests and bytes a video cache of a given size would have served.

A cache that drops the least recently requested video depends on the order of
all requests.  What it holds at any moment is just the latest distinct videos,
though.  The requests are therefore cut into consecutive chunks, the videos held
at the start of each chunk are found from the chunks before it, and all chunks
are then served at the same time.
"""

from __future__ import annotations

from collections import OrderedDict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide import config
from logtide.functions.timefmt import exact_second
from logtide.session import written_once

#: So many requests at a time are held as Python numbers, which take several times their place in a column.
AT_ONCE = 10_000
SERVED = "cache_size int, requests bigint, hits bigint, saved_bytes bigint"


def ordered_requests(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Requests of the same second and content as one row, with the smallest of them first.

    They follow each other directly, so only the first can miss, and no
    second or video can have more rows than others.
    """
    rows = access.where(F.col("cms_type") == kind).select(
        exact_second(F.col("time")).alias("second"), "cms_id", F.coalesce("traffic", F.lit(0)).alias("traffic"))
    return rows.where(F.col("second").isNotNull()).groupBy("second", "cms_id").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("traffic").alias("bytes"), F.min("traffic").alias("first_bytes"))


def _latest(rows: DataFrame, size: int) -> DataFrame:
    """Of each chunk's videos, the ``size`` requested last."""
    order = Window.partitionBy("chunk").orderBy(F.desc("second"), F.desc("cms_id"))
    return (rows.groupBy("chunk", "cms_id").agg(F.max("second").alias("second"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place"))


def held_at_start(requests: DataFrame, chunks: int, size: int) -> DataFrame:
    """The latest ``size`` videos requested before each chunk: chunk, cms_id and second.

    Each step doubles the number of earlier chunks taken into account, so the
    number of steps grows with the logarithm of the number of chunks.
    """
    shifted = lambda rows, by: rows.withColumn("chunk", F.col("chunk") + by).where(F.col("chunk") < chunks)
    held = written_once(_latest(shifted(requests.select("chunk", "cms_id", "second"), 1), size), "cache-starts")
    reach = 1
    while reach < chunks - 1:
        held = written_once(_latest(held.unionByName(shifted(held, reach)), size), "cache-starts")
        reach *= 2
    return held


def _serve(sizes: list[int]):
    def run(requests: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        requests = requests.sort_values(["second", "cms_id"])
        recent = held.sort_values(["second", "cms_id"])["cms_id"].tolist()
        count, served_bytes = int(requests["requests"].sum()), int(requests["bytes"].sum())
        videos, first_bytes = requests["cms_id"].to_numpy(), requests["first_bytes"].to_numpy()
        del requests
        out = []
        for size in sizes:
            cache = OrderedDict.fromkeys(recent[-size:])
            misses = missed_bytes = 0
            for at in range(0, len(videos), AT_ONCE):
                part = slice(at, at + AT_ONCE)
                for video, traffic in zip(videos[part].tolist(), first_bytes[part].tolist()):
                    if video in cache:
                        cache.move_to_end(video)
                        continue
                    misses, missed_bytes = misses + 1, missed_bytes + traffic
                    cache[video] = None
                    if len(cache) > size:
                        cache.popitem(last=False)
            out.append((size, count, count - misses, served_bytes - missed_bytes))
        return pd.DataFrame(out, columns=["cache_size", "requests", "hits", "saved_bytes"])
    return run


def cache_hit_rates(access: DataFrame, sizes: tuple[int, ...] = (10, 100, 1000, 10_000),
                    kind: str = config.DEFAULT_KIND, chunk_rows: int = 1_000_000) -> DataFrame:
    """Share of requests, and the bytes, that caches of several sizes would have served.

    Sizes are numbers of videos, from 1.  All clients share one cache, which
    starts empty.  Requests count in order of time, then id, then traffic; those
    without a readable time are left out.  Without requests the share is NULL.
    """
    spark = access.sparkSession
    rows = written_once(ordered_requests(access, kind), "cache-requests")
    chunks = max(1, -(-rows.count() // chunk_rows))
    placed = written_once(rows.repartitionByRange(chunks, "second", "cms_id").withColumn(
        "chunk", F.spark_partition_id()), "cache-chunks")
    held = held_at_start(placed, chunks, max(sizes))
    served = placed.groupBy("chunk").cogroup(held.groupBy("chunk")).applyInPandas(_serve(sorted(sizes)), SERVED)
    nothing = spark.createDataFrame([(size, 0, 0, 0) for size in sizes], SERVED)
    total = served.unionByName(nothing).groupBy("cache_size").agg(
        *[F.sum(c).alias(c) for c in ("requests", "hits", "saved_bytes")])
    return total.select("cache_size", "requests", "hits", F.try_divide("hits", "requests").alias("hit_share"), "saved_bytes")
