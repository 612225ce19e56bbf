"""Visits from the live feed, cache sizes and URL shapes against plain Python.

All log lines and URLs here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

from logtide import jobs
from logtide.operators import caching, templates
from logtide.sources.access import ACCESS_SCHEMA
from logtide.streaming import lost, visits

START = datetime(2024, 3, 4)


def plain_visits(lines):
    by_ip = defaultdict(list)
    for arrived, value in lines:
        time, _, traffic, ip = value.split("\t")
        time = datetime.fromisoformat(time)
        if arrived - time <= timedelta(hours=72):
            by_ip[ip].append((time, int(traffic)))
    out = []
    for ip, hits in by_ip.items():
        last = None
        for time, traffic in sorted(hits):
            if last is None or time - last > timedelta(seconds=1800):
                out.append([ip, time, time, 0, 0])
            out[-1][2:] = time, out[-1][3] + 1, out[-1][4] + traffic
            last = time
    return sorted(map(tuple, out))


def test_visits_of_the_feed_equal_one_pass_over_all_lines(spark, scratch):
    pick = random.Random(5)
    lines = []
    for _ in range(600):
        arrived = START + timedelta(seconds=pick.randrange(20 * 86_400))
        late = pick.choice([0, 60, 1800, 40_000, 72 * 3600, 72 * 3600 + 1, -400_000 if pick.random() < 0.1 else 5])
        time = arrived - timedelta(seconds=late)
        lines.append((arrived, f"{time:%Y-%m-%d %H:%M:%S}\thttp://www.site.test/video/1\t{pick.randrange(9)}\t10.0.0.{pick.randrange(3)}"))
    edge = START + timedelta(days=3)
    lines += [(edge, f"{edge + timedelta(seconds=s):%Y-%m-%d %H:%M:%S}\thttp://www.site.test/video/1\t1\t10.0.0.9") for s in (0, 1800, 3601)]
    lines.sort()
    src, folder, checkpoint = f"{scratch}/src", f"{scratch}/visits", f"{scratch}/checkpoint"
    for at in range(0, len(lines), 151):
        batch = lines[at:at + 151] + [(lines[at][0], "junk")]
        spark.createDataFrame(batch, "arrived_at timestamp, value string").coalesce(1).write.mode("append").parquet(src)
        feed = spark.readStream.schema("arrived_at timestamp, value string").parquet(src)
        query = visits.visits_to_table(feed, folder, checkpoint, available_now=True)
        query.awaitTermination()
        assert query.exception() is None
    found = visits.read_visits(spark, folder)
    assert sorted(map(tuple, found.collect())) == plain_visits(lines)
    late = sum(arrived - datetime.fromisoformat(value[:19]) > timedelta(hours=72) for arrived, value in lines)
    assert visits.read_late_lines(spark, folder).count() == late > 0
    assert spark.read.parquet(f"{folder}/closed").count() > found.count() / 2


@pytest.mark.parametrize("wait", [-1, 86_400])
def test_lost_lines_don_t_depend_on_the_order_of_arrival(spark, scratch, wait):
    pick = random.Random(9)
    sent = [f"line {pick.randrange(60)}" for _ in range(150)] + ["line 1 "]
    received = [line for line in sent if pick.random() < 0.8]
    pick.shuffle(received)
    for at in range(0, 151, 60):
        for name, lines in (("sent", sent), ("received", received)):
            spark.createDataFrame([(x,) for x in lines[at:at + 60]], "line string").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        feeds = [spark.readStream.schema("line string").parquet(f"{scratch}/{name}") for name in ("sent", "received")]
        query = lost.match_feeds(*feeds, f"{scratch}/out", f"{scratch}/checkpoint", wait, available_now=True)
        query.awaitTermination()
        assert query.exception() is None
    n, m = Counter(sent), Counter(received)
    expected = {(line, n[line], m[line], n[line] - m[line]) for line in n if n[line] > m[line]}
    assert {tuple(r) for r in lost.lost_lines(spark, f"{scratch}/out", ended=True).collect()} == expected
    early = {tuple(r) for r in lost.lost_lines(spark, f"{scratch}/out").collect()}
    assert early == (expected if wait < 0 else set())


def plain_rates(requests, sizes):
    out = set()
    for size in sizes:
        cache, hits, saved = [], 0, 0
        for _, video, traffic in sorted(requests):
            if video in cache:
                cache.remove(video)
                hits, saved = hits + 1, saved + traffic
            cache = [*cache, video][-size:]
        out.add((size, len(requests), hits, hits / len(requests) if requests else None, saved))
    return out


@pytest.mark.parametrize("n,chunk_rows", [(0, 10), (900, 10_000), (900, 60)])
def test_cache_rates_equal_one_cache_serving_all_requests(spark, n, chunk_rows):
    pick = random.Random(n)
    requests = [(f"2024-03-04 00:{pick.randrange(60):02d}:{pick.randrange(60):02d}", int(pick.paretovariate(0.5)) % 90, pick.randrange(50))
                for _ in range(n)]
    rows = [("u", "video", video, traffic, "a", "x", time, "20240304") for time, video, traffic in requests]
    rows += [("u", "article", 1, 5, "a", "x", "2024-03-04 00:00:00", "20240304"), ("u", "video", 1, 5, "a", "x", "1970-01-01 00:00:00", "19700101"),
             ("u", "video", 1, 5, "a", "x", "2024-02-30 00:00:00", "20240230"), ("", "", 0, 0, "", "", "", "")]
    found = caching.cache_hit_rates(spark.createDataFrame(rows, ACCESS_SCHEMA), (1, 5, 40, 1000), chunk_rows=chunk_rows)
    assert {tuple(r) for r in found.collect()} == plain_rates(requests, (1, 5, 40, 1000))


def test_serving_a_chunk_takes_little_more_than_its_columns():
    n = 200_000
    requests = pd.DataFrame({"second": range(n), "cms_id": [i * i % 5003 for i in range(n)], "requests": 1,
                             "bytes": range(1000, n + 1000), "first_bytes": range(1000, n + 1000)})
    columns = requests.memory_usage(index=False).sum()
    tracemalloc.start()
    served = caching._serve([10, 100])(requests, requests.iloc[:0])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert served["requests"].tolist() == [n, n] and most < 3 * columns


def plain_templates(urls, most):
    out = {}

    def split(group, depth, written):
        ended = [u for u in group if len(u.split("/")) == depth]
        if ended:
            out["/".join(written)] = (len(ended), sum(urls[u][0] for u in ended), sum(urls[u][0] for u in ended if not urls[u][1]), min(ended))
        following = defaultdict(list)
        for u in group:
            if len(u.split("/")) > depth:
                following[u.split("/")[depth]].append(u)
        if len(following) > most:
            split([u for us in following.values() for u in us], depth + 1, [*written, "*"])
        else:
            for value, us in following.items():
                split(us, depth + 1, [*written, value])

    split(list(urls), 0, [])
    return {(template, *values) for template, values in out.items()}


def test_url_templates_equal_a_plain_walk_over_all_segments(spark):
    pick = random.Random(3)
    urls = {"": (1, False), "/": (2, True), "*": (1, True), "a//": (1, False), "a/" * 30: (4, True)}
    for _ in range(400):
        url = "/".join(pick.choice(["", "a", "b", "*", str(pick.randrange(40))]) for _ in range(pick.randrange(1, 6)))
        urls[url] = (pick.randrange(1, 9), pick.random() < 0.5)
    rows = spark.createDataFrame([(u, *v) for u, v in urls.items()], "url string, hits bigint, readable boolean")
    for most in (3, 20):
        assert {tuple(r) for r in templates.url_templates(rows, most).collect()} == plain_templates(urls, most)
    assert templates.url_templates(rows.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_url_templates_count_every_accepted_line_once(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    urls = {r.url: (r.hits, r.readable) for r in templates.raw_urls(spark.read.parquet(f"{data_dir}/access_raw.parquet")).collect()}
    assert {tuple(r) for r in jobs.raw_url_templates(spark, data_dir).collect()} == plain_templates(urls, 20)
