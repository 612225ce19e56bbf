"""Models over the access table: bot scoring, behaviour clusters, recommendations
and a next-day forecast.

Features are built with Spark aggregations (one row per client address or
video); training uses Spark ML, so data stays distributed and nothing is
collected to the driver except model coefficients and metrics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide import config
from logtide.operators.reports import daily_video_views
from logtide.session import NotConvergedError, checkpointed

CLIENT_FEATURES = [
    "log_hits", "log_hits_per_day", "active_days", "item_ratio", "log_items", "log_mean_bytes",
    "night_share", "hour_spread", "video_share", "kind_count", "log_peak_hour_hits", "first_share",
]


def client_features(access: DataFrame) -> DataFrame:
    """One row per non-empty client address with behaviour features.

    Volume, spread over days and hours, content variety, response sizes, the
    share of night-time hits, the busiest hour and how often a hit is the first
    on its item in an hour.  Rows are grouped once by client, hour and item; all
    counts come from those groups.
    """
    rows = (access.where(F.col("day").isNotNull() & (F.col("ip") != ""))
            .withColumn("_hour", F.substring("time", 12, 2).try_cast("int")))
    visits = rows.groupBy("ip", "day", "_hour", "cms_type", "cms_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("traffic").alias("_bytes"))
    hours = (visits.groupBy("ip", "day", "_hour").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_visits"))
             .groupBy("ip").agg(
                 F.max("_n").alias("peak_hour_hits"), F.sum("_visits").alias("visits"),
                 F.size(F.collect_set("day")).alias("active_days"), F.size(F.collect_set("_hour")).alias("hours"),
                 F.sum(F.when(F.col("_hour") < 6, F.col("_n")).otherwise(0)).alias("night_hits")))
    contents = (visits.groupBy("ip", "cms_type", "cms_id").agg(F.sum("_n").alias("_n"), F.sum("_bytes").alias("_bytes"))
                .groupBy("ip", "cms_type").agg(
                    F.sum("_n").alias("_n"), F.sum("_bytes").alias("_bytes"), F.count(F.lit(1)).alias("_items"))
                .groupBy("ip").agg(
                    F.sum("_n").alias("hits"), F.sum("_bytes").alias("bytes"), F.sum("_items").alias("items"),
                    F.count(F.lit(1)).alias("kind_count"),
                    F.sum(F.when(F.col("cms_type") == "video", F.col("_n")).otherwise(0)).alias("video_hits")))
    return contents.join(hours, "ip").select(
        "ip", "hits", "items",
        F.log1p("hits").alias("log_hits"),
        F.log1p(F.col("hits") / F.col("active_days")).alias("log_hits_per_day"),
        F.col("active_days").cast("double").alias("active_days"),
        (F.col("items") / F.col("hits")).alias("item_ratio"),
        F.log1p("items").alias("log_items"),
        F.log1p(F.coalesce(F.col("bytes") / F.col("hits"), F.lit(0.0))).alias("log_mean_bytes"),
        (F.col("night_hits") / F.col("hits")).alias("night_share"),
        (F.col("hours") / 24.0).alias("hour_spread"),
        (F.col("video_hits") / F.col("hits")).alias("video_share"),
        F.col("kind_count").cast("double").alias("kind_count"),
        F.log1p("peak_hour_hits").alias("log_peak_hour_hits"),
        (F.col("visits") / F.col("hits")).alias("first_share"))


def holdout_flag(ip: F.Column, buckets: int = 5) -> F.Column:
    """True for the fifth of addresses (by a fixed hash of the text) kept out of training."""
    return F.pmod(F.xxhash64(ip), F.lit(buckets)) == 0


@dataclass
class BotModel:
    model: PipelineModel
    auc: float | None
    accuracy: float | None
    holdout_bots: int
    holdout_humans: int


def train_bot_classifier(features: DataFrame, verdicts: DataFrame) -> tuple[BotModel, DataFrame]:
    """Fit a scaled logistic regression on labelled addresses outside the hold-out.

    Returns the model with its hold-out AUC and accuracy, and the hold-out
    predictions.  Labels are the reviewers' ``is_bot`` verdicts.
    """
    labelled = (features.join(verdicts.select("ip", F.col("is_bot").cast("double").alias("label")), "ip")
                .withColumn("_holdout", holdout_flag(F.col("ip"))))
    train = labelled.where(~F.col("_holdout"))
    test = labelled.where(F.col("_holdout"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLIENT_FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=200),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test).withColumn("bot_score", vector_to_array("probability")[1])
    counts = test.groupBy().agg(F.sum("label").alias("bots"), F.count(F.lit(1)).alias("n")).collect()[0]
    bots = int(counts["bots"] or 0)
    humans = int(counts["n"] or 0) - bots
    auc = accuracy = None
    if bots and humans:
        auc = BinaryClassificationEvaluator(rawPredictionCol="bot_score", labelCol="label").evaluate(scored)
        accuracy = scored.agg(F.avg(((F.col("bot_score") >= 0.5).cast("double") == F.col("label"))
                                    .cast("double"))).collect()[0][0]
    return BotModel(model, auc, accuracy, bots, humans), scored


def score_clients(model: PipelineModel, features: DataFrame) -> DataFrame:
    """ip, bot_score in [0, 1] and is_bot_pred (score >= 0.5) for every address."""
    scored = model.transform(features).withColumn("bot_score", vector_to_array("probability")[1])
    return scored.select("ip", "bot_score", (F.col("bot_score") >= 0.5).alias("is_bot_pred"))


def behaviour_clusters(features: DataFrame, k: int = 6, seed: int = 7, max_iter: int = 500) -> DataFrame:
    """k-means clusters of client addresses on scaled behaviour features.

    Lloyd iterations run until the centres move less than the tolerance; if
    ``max_iter`` do not suffice, :class:`NotConvergedError` is raised.  Returns
    ip, cluster and the main features.
    """
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLIENT_FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter, tol=1e-6),
    ])
    model = pipeline.fit(features)
    if model.stages[-1].summary.numIter >= max_iter:
        raise NotConvergedError(f"clusters still change after {max_iter} iterations")
    return model.transform(features).select(
        "ip", F.col("cluster").cast("int").alias("cluster"), "hits", "items",
        F.round("night_share", 4).alias("night_share"), F.round("item_ratio", 4).alias("item_ratio"))


def dense_ids(values: DataFrame, column: str, id_column: str) -> DataFrame:
    """Number the distinct values of a column 0..n-1 without a single-task sort.

    Values are numbered within each partition, and each partition's offset is
    the running total of the sizes of the partitions before it (one row per
    partition).  The result is checkpointed so the numbering is fixed.
    """
    distinct = values.select(column).distinct().withColumn("_part", F.spark_partition_id()).transform(checkpointed)
    numbered = distinct.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1)
    sizes = distinct.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .select(column, (F.col("_offset") + F.col("_rn")).cast("int").alias(id_column)))


def implicit_ratings(access: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Hits per (ip, cms_id) of the kind: the implicit feedback for recommendations."""
    return (access.where((F.col("cms_type") == kind) & F.col("day").isNotNull() & (F.col("ip") != ""))
            .groupBy("ip", "cms_id").agg(F.count(F.lit(1)).cast("float").alias("hits")))


def recommend_unseen(access: DataFrame, k: int = 10, groups: int = 24, rank: int = 16, max_iter: int = 10,
                     reg: float = 0.1, alpha: float = 10.0, prior: float = 150.0, seed: int = 11,
                     kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Top k videos per address that it has not watched: ip, cms_id, rank (1 = best), score.

    Implicit-feedback ALS gives every address a taste, and addresses of like
    taste form ``groups``.  Each group ranks all videos once, by the share of its
    addresses that watched them, weighed with ``prior`` addresses of average
    taste.  An address gets the first k videos of that ranking that it has not
    watched.  For that it needs only as many places as it has watched videos,
    and k more, so the work grows with the watched pairs.  An address that has
    watched all but a few videos gets fewer than k.
    """
    ratings = implicit_ratings(access, kind).transform(checkpointed)
    users, items = dense_ids(ratings, "ip", "user"), dense_ids(ratings, "cms_id", "item")
    coded = ratings.join(users, "ip").join(items, "cms_id").select("user", "item", "hits").transform(checkpointed)
    n_users, n_items = users.count(), items.count()
    if not n_users:
        return access.sparkSession.createDataFrame([], "ip string, cms_id bigint, rank int, score double")
    als = ALS(userCol="user", itemCol="item", ratingCol="hits", implicitPrefs=True, rank=rank,
              maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    tastes = als.fit(coded).userFactors.select(
        F.col("id").alias("user"),
        array_to_vector(F.transform("features", lambda x: x / F.greatest(length, F.lit(1e-9)))).alias("taste"))
    if n_users > groups:
        means = KMeans(featuresCol="taste", predictionCol="group", k=groups, seed=seed).fit(tastes)
        grouped = means.transform(tastes).select("user", "group").transform(checkpointed)
    else:
        grouped = tastes.select("user", F.lit(0).alias("group"))

    watched = coded.join(grouped, "user")
    sizes = grouped.groupBy("group").count().collect()  # one row per group of likes
    all_groups = F.array(*(F.struct(F.lit(r["group"]).alias("group"), F.lit(r["count"]).alias("members")) for r in sizes))
    every = coded.groupBy("item").agg((F.count(F.lit(1)) / n_users).alias("average")).select(
        "item", "average", F.inline(all_groups))
    seen_by = watched.groupBy("group", "item").agg(F.count(F.lit(1)).alias("seen"))
    share = (F.coalesce("seen", F.lit(0)) + prior * F.col("average")) / (F.col("members") + prior)
    best_first = Window.partitionBy("group").orderBy(F.desc("score"), "item")
    ranking = every.join(seen_by, ["group", "item"], "left").withColumn("score", share).select(
        "group", "item", "score", F.row_number().over(best_first).alias("place"))

    needed = watched.groupBy("user", "group").agg(F.least(F.count(F.lit(1)) + k, F.lit(n_items)).cast("int").alias("n"))
    places = needed.select("user", "group", F.explode(F.sequence(F.lit(1), "n")).alias("place"))
    unseen = places.join(ranking, ["group", "place"]).join(coded, ["user", "item"], "left_anti")
    top = unseen.withColumn("rank", F.row_number().over(Window.partitionBy("user").orderBy("place"))).where(F.col("rank") <= k)
    return (top.join(users, "user").join(items, "item")
            .select("ip", "cms_id", F.col("rank").cast("int").alias("rank"), F.col("score").cast("double")))


def forecast_next_day(access: DataFrame, window_days: int = 7, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Next-day hits per video: the recent daily mean scaled by a weekday factor.

    The recent mean covers the last ``window_days`` days of the table, days
    without hits counting as zero.  The weekday factor is the average total
    of all videos on the target day's weekday over the average daily total,
    so a quiet weekend is forecast as quiet.  The least-squares trend over
    the same window is reported next to it; it needs only sums over the days
    with hits, since zero days add nothing to them.  Returns cms_id,
    forecast_day, forecast_times, recent_mean, weekday_factor and trend.
    """
    views = daily_video_views(access, kind).where(F.col("day") != config.EPOCH_DAY)
    views = views.withColumn("_date", F.try_to_date(F.col("day"), "yyyyMMdd")).where(F.col("_date").isNotNull())
    last_day = views.agg(F.max("_date")).collect()[0][0]
    if last_day is None:
        return views.sparkSession.createDataFrame(
            [], "cms_id bigint, forecast_day string, forecast_times double, recent_mean double, "
                "weekday_factor double, trend double")
    target = F.date_add(F.lit(last_day), 1)
    totals = views.groupBy("_date").agg(F.sum("times").alias("_tot"))
    f = totals.agg(F.avg("_tot").alias("all"),
                   F.avg(F.when(F.dayofweek("_date") == F.dayofweek(target), F.col("_tot"))).alias("same")
                   ).collect()[0]
    factor = float(f["same"]) / float(f["all"]) if f["same"] is not None and f["all"] else 1.0
    recent = views.withColumn("_t", F.datediff("_date", F.lit(last_day)) + (window_days - 1))
    recent = recent.where(F.col("_t") >= 0)
    n = float(window_days)
    sum_t = n * (n - 1) / 2.0
    sum_tt = (n - 1) * n * (2 * n - 1) / 6.0
    fitted = recent.groupBy("cms_id").agg(
        F.sum("times").cast("double").alias("_sy"), F.sum(F.col("_t") * F.col("times")).cast("double").alias("_sty"))
    slope = (F.lit(n) * F.col("_sty") - F.lit(sum_t) * F.col("_sy")) / F.lit(n * sum_tt - sum_t * sum_t)
    mean = F.col("_sy") / F.lit(n)
    return fitted.select(
        "cms_id", F.date_format(target, "yyyyMMdd").alias("forecast_day"),
        (mean * F.lit(factor)).alias("forecast_times"), mean.alias("recent_mean"),
        F.lit(factor).alias("weekday_factor"), slope.alias("trend"))
