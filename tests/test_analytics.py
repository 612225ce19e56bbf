"""Sessions, co-viewing, ranking, sketches and models against brute-force versions.

Access rows built here are made up for the tests; the sketch checks read the
sf0.01 tables from TEST_DATA_DIR.
"""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.operators import audits, models, sessions, sketches
from logtide.session import NotConvergedError
from logtide.sources.access import read_access
from logtide.sources.tables import read_table

ACCESS_SCHEMA = ("url string, cms_type string, cms_id bigint, traffic bigint, ip string, "
                 "city string, time string, day string")


def _row(ip, t: datetime, vid=1, kind="video", traffic=10):
    return ("u", kind, vid, traffic, ip, "C", t.strftime("%Y-%m-%d %H:%M:%S"), t.strftime("%Y%m%d"))


def test_sessions_match_brute_force(spark):
    rng = random.Random(3)
    base = datetime(2024, 3, 4, 23, 0, 0)
    rows = []
    # A busy client, a client with gaps of exactly 1800 and 1801 seconds, one crossing midnight.
    for i in range(400):
        rows.append(_row("9.9.9.9", base + timedelta(seconds=rng.randint(0, 20000)), vid=rng.randint(1, 30)))
    t = base
    for gap in [1800, 1801, 5, 1800, 3600]:
        rows.append(_row("8.8.8.8", t, vid=gap))
        t += timedelta(seconds=gap)
    rows.append(_row("8.8.8.8", t, vid=1))
    rows += [_row("7.7.7.7", base + timedelta(minutes=50)), _row("7.7.7.7", base + timedelta(minutes=70))] * 2
    rows.append(("", "", 0, 0, "", "", "", None))
    df = spark.createDataFrame(rows, ACCESS_SCHEMA)
    visits = sessions.client_sessions(df).select(
        "ip", F.unix_seconds("session_start").alias("start"), "hits", "items", "bytes")
    got = sorted(tuple(r) for r in visits.collect())

    by_ip = defaultdict(list)
    for r in rows:
        if r[7] and r[4]:
            by_ip[r[4]].append((datetime.strptime(r[6], "%Y-%m-%d %H:%M:%S"), (r[1], r[2]), r[3]))
    want = []
    for ip, hits in by_ip.items():
        hits.sort()
        visits = [[hits[0]]]
        for h in hits[1:]:
            if (h[0] - visits[-1][-1][0]).total_seconds() > 1800:
                visits.append([])
            visits[-1].append(h)
        want += [(ip, int(v[0][0].replace(tzinfo=timezone.utc).timestamp()), len(v),
                  len({h[1] for h in v}), sum(h[2] for h in v)) for v in visits]
    assert got == sorted(want)


def _baskets_rows(rng):
    rows = []
    day = datetime(2024, 3, 5, 10)
    for c in range(60):
        for _ in range(rng.randint(1, 8)):
            rows.append(_row(f"1.1.1.{c}", day, vid=rng.randint(1, 12)))
    # One client that watched every video: a basket far bigger than the chunk size below.
    rows += [_row("6.6.6.6", day, vid=v) for v in range(1, 40)]
    rows += [_row("6.6.6.6", day + timedelta(days=1), vid=v) for v in range(1, 40)]
    rows.append(_row("", day, vid=3))
    return rows


def _brute_pairs(rows, min_support):
    baskets = defaultdict(set)
    for r in rows:
        if r[1] == "video" and r[4] != "" and r[7] is not None:
            baskets[(r[7], r[4])].add(r[2])
    counts = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= min_support}


def test_sketches_stay_within_their_bounds(spark, sf001):
    access = read_table(spark, sf001, "access_fact")
    exact = {(r["day"], r["cms_id"]): r["visitors"] for r in audits.unique_visitors_per_video(access).collect()}
    approx = {(r["day"], r["cms_id"]): r["visitors"] for r in sketches.approx_unique_visitors(access).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (1 if n < 20 else 0.05 * n)

    rows = access.where(F.col("day").isNotNull() & (F.col("url") != "")).select("day", "traffic").collect()
    per_day = defaultdict(list)
    for r in rows:
        per_day[r["day"]].append(r["traffic"])
    for r in sketches.approx_traffic_quantiles(access).collect():
        values = sorted(per_day[r["day"]])
        n = len(values)
        assert r["n"] == n
        slack = max(1, 0.005 * n)
        for q, v in [(0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])]:
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= slack + 1

    heavy = sketches.heavy_videos(access).collect()
    counts = Counter((r["day"], r["cms_id"]) for r in access.where(
        (F.col("cms_type") == "video") & F.col("day").isNotNull()).select("day", "cms_id").collect())
    totals = Counter()
    for (d, _), c in counts.items():
        totals[d] += c
    listed = {(r["day"], r["cms_id"]) for r in heavy}
    assert listed == {k for k, c in counts.items() if c >= 0.01 * totals[k[0]]}

    sampled = sketches.sampled_daily_hits(access, 0.01, 7).collect()
    exact_kind = Counter((r["day"], r["cms_type"]) for r in access.where(F.col("day").isNotNull())
                         .select("day", "cms_type").collect())
    for r in sampled:
        n = exact_kind[(r["day"], r["cms_type"])]
        if n <= 5:  # one drawn row already stands for a hundred
            continue
        assert abs(r["hits_est"] - n) <= 4 * math.sqrt(n * 0.99 / 0.01)


def test_forecast_matches_its_definition(spark):
    rows = []
    for d in range(14):
        day = datetime(2024, 3, 1) + timedelta(days=d)
        rows += [_row("1.1.1.1", day, vid=1)] * (d + 1)
        if d % 3 == 0:
            rows += [_row("1.1.1.1", day, vid=2)] * 4
    df = spark.createDataFrame(rows, ACCESS_SCHEMA)
    got = {r["cms_id"]: r for r in models.forecast_next_day(df, 7).collect()}
    totals = Counter(r[7] for r in rows)
    target = datetime(2024, 3, 15)
    same = [t for d, t in totals.items() if datetime.strptime(d, "%Y%m%d").weekday() == target.weekday()]
    factor = (sum(same) / len(same)) / (sum(totals.values()) / len(totals))
    for vid in (1, 2):
        y = [sum(1 for r in rows if r[2] == vid and r[7] == (datetime(2024, 3, 8) + timedelta(days=t)).strftime("%Y%m%d"))
             for t in range(7)]
        slope, _ = np.polyfit(np.arange(7), y, 1)
        assert math.isclose(got[vid]["trend"], slope, abs_tol=1e-9)
        assert math.isclose(got[vid]["recent_mean"], sum(y) / 7, abs_tol=1e-9)
        assert math.isclose(got[vid]["forecast_times"], sum(y) / 7 * factor, abs_tol=1e-9)
        assert got[vid]["forecast_day"] == "20240315"


def test_forecast_beats_the_plain_mean_on_held_out_days(spark, sf001):
    from logtide.operators import reports
    access = read_table(spark, sf001, "access_fact")
    ours = plain = 0.0
    for last in ["20240314", "20240315", "20240316", "20240317"]:
        history = access.where(F.col("day") < last)
        actual = (reports.daily_video_views(access).where(F.col("day") == last)
                  .select("cms_id", F.col("times").alias("y")))
        joined = models.forecast_next_day(history, 7).join(actual, "cms_id", "left").fillna(0, ["y"])
        err = joined.agg(F.avg(F.abs(F.col("forecast_times") - F.col("y"))).alias("ours"),
                         F.avg(F.abs(F.col("recent_mean") - F.col("y"))).alias("plain")).collect()[0]
        ours += err["ours"]
        plain += err["plain"]
    assert ours < plain


def test_dense_ids_are_a_permutation(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).cast("string").alias("k")).repartition(7)
    ids = models.dense_ids(df, "k", "i").collect()
    assert sorted(r["i"] for r in ids) == list(range(1000))
    assert len({r["k"] for r in ids}) == 1000


def test_recommendations_skip_watched_videos(spark):
    rng = random.Random(9)
    rows = []
    for c in range(30):
        for v in rng.sample(range(1, 25), 6):
            rows += [_row(f"2.2.2.{c}", datetime(2024, 3, 5, 8), vid=v)] * rng.randint(1, 3)
    rows += [_row("3.3.3.3", datetime(2024, 3, 5, 8), vid=v) for v in range(1, 24)]
    df = spark.createDataFrame(rows, ACCESS_SCHEMA)
    recs = models.recommend_unseen(df, k=5, max_iter=5).collect()
    watched = {(r[4], r[2]) for r in rows}
    assert not any((r["ip"], r["cms_id"]) in watched for r in recs)
    per_ip = Counter(r["ip"] for r in recs)
    assert per_ip["3.3.3.3"] == 1
    assert all(n == 5 for ip, n in per_ip.items() if ip != "3.3.3.3")
    assert len(per_ip) == 31


def test_bot_classifier_scores_every_address(spark):
    rng = random.Random(4)
    rows, verdicts = [], []
    for c in range(400):
        bot = c % 3 == 0
        ip = f"4.4.{c // 250}.{c % 250}"
        for _ in range(rng.randint(80, 160) if bot else rng.randint(1, 12)):
            hour = rng.randint(0, 23) if bot else rng.randint(8, 22)
            rows.append(_row(ip, datetime(2024, 3, 5, hour, rng.randint(0, 59)), vid=rng.randint(1, 500)))
        verdicts.append((ip, bot, datetime(2024, 2, 20)))
    features = models.client_features(spark.createDataFrame(rows, ACCESS_SCHEMA))
    assert "Expand" not in features._jdf.queryExecution().executedPlan().toString()
    fitted, held = models.train_bot_classifier(
        features, spark.createDataFrame(verdicts, "ip string, is_bot boolean, reviewed_at timestamp"))
    assert fitted.holdout_bots >= 20 and fitted.holdout_humans >= 20
    assert fitted.auc >= 0.85 and fitted.accuracy >= 0.8
    assert held.count() == fitted.holdout_bots + fitted.holdout_humans
    scores = models.score_clients(fitted.model, features).collect()
    assert len(scores) == 400 and all(0.0 <= r["bot_score"] <= 1.0 for r in scores)


@pytest.mark.parametrize("job", [
    lambda spark, rows: models.behaviour_clusters(models.client_features(rows), k=3, max_iter=1),
    ])
def test_too_few_iterations_are_an_error(spark, job):
    rng = random.Random(8)
    rows = [_row(f"5.5.5.{rng.randint(1, 40)}", datetime(2024, 3, 5, rng.randint(0, 23)), vid=rng.randint(1, 12)) for _ in range(400)]
    with pytest.raises(NotConvergedError):
        job(spark, spark.createDataFrame(rows, ACCESS_SCHEMA))


def test_sample_does_not_depend_on_file_splits(spark, scratch):
    rows = [_row(f"6.6.{i % 9}.{i % 200}", datetime(2024, 3, 5, i % 24), vid=i) for i in range(20000)]
    options = {"parquet.block.size": 4096, "parquet.page.size": 512}
    spark.createDataFrame(rows, ACCESS_SCHEMA).coalesce(2).write.options(**options).parquet(f"{scratch}/a")
    found = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(tuple, sketches.sampled_daily_hits(read_access(spark, f"{scratch}/a"), 0.05).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and 15000 < sum(r[2] for r in found[0]) < 25000


def test_recommendations_find_held_out_videos(spark, sf001):
    from pyspark.sql import Window
    access = read_table(spark, sf001, "access_fact")
    videos = access.where((F.col("cms_type") == "video") & F.col("day").isNotNull() & (F.col("ip") != ""))
    watched = videos.select("ip", "cms_id").distinct()
    order = Window.partitionBy("ip").orderBy(F.xxhash64("ip", "cms_id"))
    ranked = (watched.withColumn("_r", F.row_number().over(order))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("ip"))))
    held = ranked.where((F.col("_r") == 1) & (F.col("_n") >= 3)).select("ip", "cms_id").checkpoint()
    train = videos.join(held, ["ip", "cms_id"], "left_anti")
    recs = models.recommend_unseen(train, k=10)
    hit_rate = recs.join(held, ["ip", "cms_id"]).count() / held.count()
    catalogue = train.select("cms_id").distinct().count()
    # Ten random unwatched videos would find the held-out one about 10 / catalogue of the time.
    assert hit_rate > 5 * 10 / catalogue


def test_behaviour_clusters_cover_every_client_and_are_stable(spark, sf001):
    access = read_table(spark, sf001, "access_fact")
    features = models.client_features(access).checkpoint()
    first = {r["ip"]: r["cluster"] for r in models.behaviour_clusters(features, k=4).collect()}
    again = {r["ip"]: r["cluster"] for r in models.behaviour_clusters(features, k=4).collect()}
    clients = access.where(F.col("day").isNotNull() & (F.col("ip") != "")).select("ip").distinct().count()
    assert len(first) == clients
    assert first == again
    assert set(first.values()) <= {0, 1, 2, 3}
