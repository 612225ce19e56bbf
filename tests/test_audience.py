"""Audience reports against reference SQL, plain Python and exact counts."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logtide import jobs
from logtide.operators import audience, shifts, traffic
from logtide.sources.access import ACCESS_SCHEMA
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.traffic_subtotals, traffic.TRAFFIC_SUBTOTALS_SQL), (jobs.rolling_active_clients, audience.ROLLING_ACTIVE_CLIENTS_SQL),
    (jobs.article_before_video, audience.ARTICLE_BEFORE_VIDEO_SQL), (jobs.video_level_shifts, shifts.VIDEO_LEVEL_SHIFTS_SQL)])
def test_reports_equal_their_reference(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def hit(ip, second, video, kind="video", day="20240311"):
    return ("u", kind, video, 1, ip, "x", f"2024-03-11 {second // 3600:02d}:{second // 60 % 60:02d}:{second % 60:02d}", day)


def test_the_last_article_is_found_across_buckets_and_ties(spark):
    rows = [hit("a", 10, 5, "article"), hit("a", 10, 4, "article"), hit("a", 10, 9), hit("a", 11, 9), hit("a", 20_000, 9),
            hit("a", 20_000, 9), hit("b", 5, 9), hit("b", 6, 1, "article"), hit("", 7, 9), hit("a", 9, 8, "article")]
    access = spark.createDataFrame(rows, ACCESS_SCHEMA)
    for bucket in (1, 60, 86_400):
        found = {tuple(r) for r in audience.article_before_video(access, bucket).collect()}
        assert found == {(8, 9, 1, 1.0), (4, 9, 3, (1 + 2 * 19_990) / 3), (None, 9, 1, None)}


def test_learning_paths_equal_a_count_of_all_orders(spark):
    rng = random.Random(8)
    rows = [hit(f"c{rng.randrange(40)}", rng.randrange(12), rng.randrange(6)) for _ in range(260)]
    starts: dict = defaultdict(dict)
    for _, _, video, _, ip, _, time, _ in rows:
        starts[ip][video] = min(starts[ip].get(video, time), time)
    followers: dict = defaultdict(int)
    for started in starts.values():
        for n in range(2, 7):
            for path in itertools.permutations(started, n):
                followers[path] += all(started[a] < started[b] for a, b in zip(path, path[1:]))
    expected = {(">".join(map(str, p)), len(p), n, n / len(starts)) for p, n in followers.items() if n >= 6}
    access = spark.createDataFrame(rows + [hit("", 1, 1), hit("z", 1, 1, "article")], ACCESS_SCHEMA)
    assert {tuple(r) for r in audience.learning_paths(access, 6, 0.01).collect()} == expected and expected
    assert {tuple(r) for r in audience.learning_paths(access, 1, 6 / len(starts)).collect()} == expected
    assert audience.learning_paths(access.limit(0)).collect() == []


def test_reach_stays_within_its_error_and_days_are_replaced(spark, scratch):
    rng = random.Random(10)
    clients = {1: range(30_000), 2: range(25_000, 60_000), 3: range(12), 4: range(70_000, 70_005)}
    rows = [(f"20240{rng.randrange(308, 311)}", video, f"ip{c}") for video, ips in clients.items() for c in ips for _ in range(1 + (c < 12))]
    table = spark.createDataFrame(rows, "day string, cms_id long, ip string").withColumn("cms_type", F.lit("video"))
    path = f"{scratch}/reach"
    audience.store_daily_reach(table.withColumn("ip", F.concat("ip", F.lit("old"))), path)
    for day in ("20240308", "20240309", "20240310"):
        audience.store_daily_reach(table.where(F.col("day") == day), path)
    found = {r["cms_id"]: r for r in audience.video_reach_overlap(spark, path, "20240308", "20240310", chosen=1).collect()}
    for video, ips in clients.items():
        both, either = len(set(ips) & set(clients[1])), len(set(ips) | set(clients[1]))
        assert abs(found[video]["reach"] - len(ips)) <= max(1, 0.05 * len(ips))
        assert abs(found[video]["shared"] - both) <= 1 + 0.1 * (both * either) ** 0.5
    by_default = audience.video_reach_overlap(spark, path, "20240308", "20240310").where("cms_id = 2").first()
    assert by_default["shared"] == by_default["reach"]
    assert audience.video_reach_overlap(spark, path, "20250101", "20250102").collect() == []
