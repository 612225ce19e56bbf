"""Address-range lookups, gap listings and the daily reports.

Ranges, addresses and access rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtide.operators import audits, reports

RANGE_SCHEMA = "ip_start bigint, ip_end bigint, city string, isp string"
ACCESS_SCHEMA = ("url string, cms_type string, cms_id bigint, traffic bigint, ip string, "
                 "city string, time string, day string")


def _ranges(spark):
    return spark.createDataFrame([
        (167772160, 167772415, "Tenville", "NetA"),          # 10.0.0.0 - 10.0.0.255
        (167772416, 167837695, "Ålborg", None),               # 10.0.1.0 - 10.0.255.255 (touches blocks)
        (167903232, 168034303, " Spaced", "NetB"),            # 10.2.0.0 - 10.3.255.255, gap before
        (0, 0, "Zero", "NetZ"),
        (4294967295, 4294967295, "Top", "NetT"),
    ], RANGE_SCHEMA)


def _brute(ip_num, ranges):
    for s, e, city, isp in ranges:
        if ip_num is not None and s <= ip_num <= e:
            return city, isp
    return "unknown", None


def test_gaps_and_hits_in_them(spark):
    ranges = spark.createDataFrame([
        (100, 199, "A", None), (200, 299, "B", None), (400, 499, "C", None),
        (200000, 300000, "D", None), (300002, 300010, "E", None)], RANGE_SCHEMA)
    access = spark.createDataFrame(
        [("", "", 0, 0, "0.0.1.44", "", "", "d")] * 2 + [("", "", 0, 0, "0.4.147.225", "", "", "d"),
                                                        ("", "", 0, 0, "0.0.0.150", "", "", "d")],
        ACCESS_SCHEMA)
    got = sorted(tuple(r) for r in audits.ip_range_gaps(ranges, access).collect())
    assert got == [(300, 399, 100, 2), (500, 199999, 199500, 0), (300001, 300001, 1, 1)]


def _access_rows(spark):
    rows = []
    # Two days; on day 1 city X has a tie across ranks 3 and 4, city Y has one video,
    # a NULL city forms its own group; 'Video' is another kind.
    for vid, n in [(1, 5), (2, 4), (3, 2), (4, 2), (5, 1)]:
        rows += [("u", "video", vid, 10, "1.1.1.1", "X", "2024-03-11 10:00:00", "20240311")] * n
    rows += [("u", "video", 9, 7, "1.1.1.2", "Y", "2024-03-11 10:00:00", "20240311")]
    rows += [("u", "video", 9, 7, "1.1.1.3", None, "2024-03-11 11:00:00", "20240311")] * 2
    rows += [("u", "Video", 9, 7, "1.1.1.3", "X", "2024-03-11 11:00:00", "20240311")] * 3
    rows += [("u", "video", 2, 3, "1.1.1.1", "X", "2024-03-12 10:00:00", "20240312")]
    rows += [("", "", 0, 0, "", "", "", None)] * 4
    return spark.createDataFrame(rows, ACCESS_SCHEMA)


def test_city_ranking_ties_small_cities_and_null_city(spark):
    access = _access_rows(spark)
    top = {(r["day"], r["city"], r["times_rank"]): (r["cms_id"], r["times"])
           for r in reports.city_top_videos(access, "video", 3).collect()}
    assert top[("20240311", "X", 1)] == (1, 5)
    assert top[("20240311", "X", 3)] == (3, 2)
    assert ("20240311", "X", 4) not in top
    assert top[("20240311", "Y", 1)] == (9, 1)
    assert top[("20240311", None, 1)] == (9, 2)
    assert top[("20240312", "X", 1)] == (2, 1)
    assert len(top) == 6


def test_city_views_sum_to_daily_views(spark):
    access = _access_rows(spark)
    by_city = (reports.daily_city_views(access).groupBy("day", "cms_id")
               .agg(F.sum("times").alias("times")))
    daily = reports.daily_video_views(access)
    assert sorted(map(tuple, by_city.collect())) == sorted(map(tuple, daily.collect()))


def test_sorted_day_traffic_is_ordered(spark):
    access = _access_rows(spark)
    got = [(r["cms_id"], r["traffics"]) for r in reports.sorted_day_traffic(access, "20240311").collect()]
    assert got == [(1, 50), (2, 40), (9, 21), (3, 20), (4, 20), (5, 10)]


def test_sql_views_equal_dataframe_views(spark):
    access = _access_rows(spark)
    sql = reports.sql_kind_views(spark, access, "20240311", "video")
    assert [tuple(r) for r in sql.collect()] == [
        tuple(r) for r in reports.day_views(access, "20240311", "video").orderBy(F.desc("times"), "cms_id").collect()]


def test_published_views_drift(spark):
    access = _access_rows(spark)
    published = spark.createDataFrame(
        [("20240311", 1, 5), ("20240311", 2, 9), ("20240311", 2, 4), ("20240311", 77, 1), ("20240310", 1, 3)],
        "day string, cms_id bigint, times bigint")
    got = {r["day"]: tuple(r)[1:] for r in audits.published_views_drift(access, published).collect()}
    # 20240311 computes videos 1, 2, 3, 4, 5, 9; video 2 was loaded twice with different counts.
    assert got["20240311"] == (4, 1, 6, 4, 1, 1)
    assert got["20240310"] == (1, 0, 0, 0, 1, 0)
    assert got["20240312"] == (0, 0, 1, 1, 0, 0)


def test_hourly_city_video_views(spark):
    got = {(r["day"], r["hour"], r["city"]): r["views"]
           for r in audits.hourly_city_video_views(_access_rows(spark)).collect()}
    assert got == {("20240311", 10, "X"): 14, ("20240311", 10, "Y"): 1, ("20240311", 11, None): 2,
                   ("20240312", 10, "X"): 1}
