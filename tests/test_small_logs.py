"""Reports and audits over a few made-up rows, with results worked out by hand; the command line."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F
from logtide.functions.ip import ipv4_to_num
from logtide.functions.text import strict_long
from logtide.operators import audits, reports, traffic
from logtide.sources.access import ACCESS_SCHEMA
from logtide.sources.files import load_json_table

D1, D2, EPOCH = "20240311", "20240312", "19700101"
RANGES = [(16843008, 16843263, "Ulm", "NetA"), (33686016, 33686271, "Bonn", None)]
ACCESS = [
    ("u", "video", 1, 100, "1.1.1.1", "Ulm", "2024-03-11 09:05:00", D1),
    ("u", "video", 1, 50, "1.1.1.1", "ulm ", "2024-03-11 09:20:00", D1),
    ("u", "video", 2, 10, "2.2.2.2", "Ulm", "2024-03-11 10:00:00", D1),
    ("u", "article", 7, 5, "2.2.2.2", "unknown", "2024-03-11 10:00:00", D1),
    ("u", "video", 1, 200, "1.1.1.1", "Ulm", "2024-03-12 00:10:00", D2),
    ("u", "video", 1, 200, "1.1.1.1", "Ulm", "2024-03-12 00:10:00", D2),
    ("u", "video", 3, 1, "", None, "2024-03-12 23:00:00", D2),
    ("", "", 0, 0, "", "", "", None),
    ("u", "", 0, 1, "3.3.3.3", "Ulm", "1970-01-01 00:00:00", EPOCH),
]


@pytest.fixture(scope="module")
def access(spark):
    return spark.createDataFrame(ACCESS, ACCESS_SCHEMA)


@pytest.fixture(scope="module")
def ranges(spark):
    return spark.createDataFrame(RANGES, "ip_start long, ip_end long, city string, isp string")


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


@pytest.mark.parametrize("job,expected", [
    (audits.daily_kind_views, {(D1, "video", 3, 160), (D1, "article", 1, 5), (D2, "video", 3, 401), (EPOCH, "", 1, 1)}),
    (audits.city_daily_traffic, {(D1, "Ulm", 2, 110, 2), (D1, "ulm ", 1, 50, 1), (D1, "unknown", 1, 5, 1), (D2, "Ulm", 2, 400, 1), (D2, None, 1, 1, 0)}),
    (audits.hourly_traffic_profile, {(D1, 9, 2, 150, 2), (D1, 10, 2, 15, 1), (D2, 0, 2, 400, 2), (D2, 23, 1, 1, 1)}),
    (audits.unique_visitors_per_video, {(D1, 1, 2, 1), (D1, 2, 1, 1), (D2, 1, 2, 1), (D2, 3, 1, 0)}),
    (reports.daily_video_traffic, {(D1, 1, 150), (D1, 2, 10), (D2, 1, 400), (D2, 3, 1)}),
    (audits.video_view_trend, {(D1, 1, 2, 0, 2), (D1, 2, 1, 0, 1), (D2, 1, 2, 2, 0), (D2, 3, 1, 0, 1)}),
    (lambda a: audits.top_clients_per_day(a, 1), {(D1, "1.1.1.1", 2, 150, 1, 1), (D2, "1.1.1.1", 2, 400, 1, 1)}),
    (audits.log_quality_daily, {(D1, 4, 0, 0, 1, 0, 4), (D2, 3, 0, 0, 0, 1, 2), (None, 1, 1, 0, 0, 0, 1), (EPOCH, 1, 0, 1, 0, 0, 1)}),
    (audits.repeated_access_rows, {(*ACCESS[4], 2)}),
    (audits.video_first_seen, {(D1, 2, 2), (D2, 2, 1)}),
    (audits.city_name_variants, {("ulm", "Ulm", 5), ("ulm", "ulm ", 1)}),
    (lambda a: audits.video_views_range_total(a, D1, D2).select("cms_id", "hits", "bytes", "active_days"), {(1, 4, 550, 2), (2, 1, 10, 1), (3, 1, 1, 1)}),
    (audits.video_city_share, {(D1, 1, "Ulm", 1, 0.5), (D1, 1, "ulm ", 1, 0.5), (D1, 2, "Ulm", 1, 1.0), (D2, 1, "Ulm", 2, 1.0), (D2, 3, None, 1, 1.0)}),
    (traffic.retention_cohorts, {(D1, 0, 2, 2, 1.0), (D1, 1, 2, 1, 0.5)}),
])
def test_report_worked_out_by_hand(access, job, expected):
    assert rows(job(access)) == expected


def test_provider_reports(access, ranges):
    assert rows(audits.isp_daily_views(access, ranges)) == {
        (D1, "NetA", 2, 150, 1), (D1, None, 2, 15, 1), (D2, "NetA", 2, 400, 1), (D2, None, 1, 1, 0), (EPOCH, None, 1, 1, 1)}
    # One day has 288 intervals, of which 14 are set aside: three busy ones leave nothing.
    billed = {r[0]: r[1:] for r in rows(traffic.billed_bandwidth(access, ranges, "2024-03-11", "2024-03-11"))}
    assert billed["NetA"] == (150, 0.0, pytest.approx(100 * 8 / 300 / 1e6))


RAW = '%s - - [%s] "GET /v HTTP/1.1" %s %s "h" "http://www.site.test/video/%s" "agent"'


def test_content_error_rates(spark):
    time = "11/Mar/2024:12:00:00 +0000"
    lines = [RAW % ("1.1.1.1", time, status, 5, video) for status, video in [(200, 1), (404, 1), (503, 1), (200, 2), (302, "x"), ("-", 2)]]
    raw = spark.createDataFrame([("f", i, v) for i, v in enumerate([*lines, "too short"])] + [("f", 1, lines[1])], "log_file string, line_no long, value string")
    assert {r[:6] for r in rows(traffic.content_error_rates(raw))} == {
        (D1, "video", 1, 3, 1, 1), (D1, "video", 2, 1, 0, 0), (D1, None, None, 1, 0, 0)}


def test_a_line_break_after_a_number_is_not_part_of_it(spark):
    for text in ("31\r", "31\n", "1.2.3.4\r", "1.2.3.4\n"):
        row = spark.createDataFrame([(text,)], "t string").select(strict_long("t"), ipv4_to_num(F.col("t"))).first()
        assert tuple(row) == (None, None), repr(text)


def test_only_lines_of_one_json_object_become_rows(spark, scratch):
    bad = ['[{"name":"a"},{"name":"b"}]', '{"name":"c"} x', '{"name":"d"}{"name":"e"}', '{"name":', "1", '{"name":"f"},"g":{}']
    spark.createDataFrame([(x,) for x in [*bad, '{"name":"ok","age":3}', "", ' {"name":"too"} ']], "value string").write.text(f"{scratch}/in")
    table = load_json_table(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/bad")
    assert rows(table.select("name", "age")) == {("ok", 3), ("too", None)}
    assert rows(spark.read.parquet(f"{scratch}/bad")) == {(x,) for x in bad}


MASKED = [("-", "010.1.1.0"), (D1, ""), (D1, ""), (D1, ""), (D1, "9.13.52.0"), (D1, "9.13.52.0"), (D2, "9.13.52.119")]


def without_null(found: list[tuple]) -> list[tuple]:
    return [r for r in found if r[1] is not None]
