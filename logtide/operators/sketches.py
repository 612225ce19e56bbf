"""Approximate answers that stay cheap at any scale.

* distinct visitors per video and day: DataSketches HLL (``hll_sketch_agg``),
  which keeps small groups as compact exact lists and switches to a
  fixed-size sketch (2^14 registers, about 0.8% standard error) only for
  large ones; each task ships one sketch per group, however hot the group is;
* traffic quantiles per day: Greenwald-Khanna summaries (``percentile_approx``)
  with a rank error of ``1 / accuracy``;
* heavy videos per day: exact partial counts per (day, video) compared with
  the day's total, which meets any error bound the sketch version would;
* hits per kind from a seeded sample of rows, scaled by the fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide import config
from logtide.operators.reports import of_kind


def approx_unique_visitors(access: DataFrame, kind: str = config.DEFAULT_KIND,
                           lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-empty client addresses per (day, cms_id)."""
    ip = F.when(F.col("ip") != "", F.col("ip"))
    sketch = F.hll_sketch_agg(ip, lg_config_k)
    return (of_kind(access, kind).groupBy("day", "cms_id")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("visitors")))


def approx_traffic_quantiles(access: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact row count and approximate 50th, 95th and 99th traffic percentiles."""
    rows = access.where(F.col("day").isNotNull() & (F.col("url") != ""))
    q = F.percentile_approx("traffic", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def heavy_videos(access: DataFrame, kind: str = config.DEFAULT_KIND, phi: float = 0.01) -> DataFrame:
    """Videos with at least ``phi`` of a day's hits of the kind: day, cms_id, times_est, n."""
    per_video = of_kind(access, kind).groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("times_est"))
    per_day = per_video.groupBy("day").agg(F.sum("times_est").cast("bigint").alias("n"))
    return (per_video.join(per_day, "day")
            .where(F.col("times_est") >= F.lit(phi) * F.col("n"))
            .select("day", "cms_id", "times_est", "n"))


def sampled_daily_hits(access: DataFrame, fraction: float = 0.01, seed: int = 20240304) -> DataFrame:
    """Hits per (day, cms_type) estimated from a seeded sample of the dated rows.

    ``access`` must be a direct scan of Parquet files: a row is drawn by a hash of
    its file's name, its place in that file and the seed, so the sample does
    not depend on how the files are split over tasks.
    """
    draw = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(1 << 40))
    sample = access.where(F.col("day").isNotNull() & (draw < int(fraction * (1 << 40))))
    return (sample.groupBy("day", "cms_type")
            .agg((F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("hits_est")))
