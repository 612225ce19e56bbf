"""Plan shapes: the address lookup is an equi-join, filters reach the scan,
parsing stays inside code-generated expressions and the top-k is limited per group."""

from __future__ import annotations


from logtide import jobs
from logtide.operators import reports
from logtide.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_are_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.filter_day_kind(spark, sf001))
    assert "PushedFilters: [IsNotNull(day), IsNotNull(cms_type), EqualTo(day,20240311), EqualTo(cms_type,video)]" in plan


def test_reports_read_only_the_columns_they_need(spark, sf001):
    plan = _plan(jobs.daily_video_traffic(spark, sf001))
    assert "ReadSchema: struct<cms_type:string,cms_id:bigint,traffic:bigint,day:string>" in plan


def test_city_top_is_limited_before_the_shuffle(spark, sf001):
    access = read_table(spark, sf001, "access_fact")
    plan = _plan(reports.city_top_videos(access))
    assert "WindowGroupLimit" in plan


def test_raw_pipeline_parses_each_line_once(spark, sf001):
    df = jobs.raw_to_city_top3(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("split(") <= 8
    assert "NestedLoopJoin" not in _plan(df)


def test_top_clients_are_limited_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_clients_per_day(spark, sf001))
    assert "WindowGroupLimit" in plan
