"""Failing content, returning clients and billed bandwidth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide import config
from logtide.functions.ip import ipv4_to_num
from logtide.functions.text import field, split_fields
from logtide.functions.timefmt import normalize_log_time
from logtide.functions.urls import with_url_parts
from logtide.operators import geo
from logtide.operators.arrivals import dedupe_raw_lines
from logtide.operators.logformat import with_raw_fields

STATUS_TOKEN = 8
INTERVAL_SECONDS = 300


def content_error_rates(raw: DataFrame, prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Client and server errors per day and content, from the status codes of raw log lines.

    A line delivered more than once counts once.  URLs that can't be read form
    one group with NULL kind and id.  Content without errors is listed too.
    """
    lines = with_raw_fields(dedupe_raw_lines(raw)).where("accepted").withColumn(
        "status", field(split_fields("value", " "), STATUS_TOKEN)).where(F.col("status").rlike(r"^[0-9]{3}\z"))
    day = F.replace(F.substring(normalize_log_time(F.col("time_text")), 1, 10), F.lit("-"), F.lit(""))
    parts = with_url_parts(lines.select("url", day.alias("day"), F.col("status").cast("int").alias("status")), "url", prefix)
    errors = lambda lo, hi: F.count_if(F.col("status").between(lo, hi))
    return parts.groupBy(
        "day", F.when(F.col("_url_ok"), F.col("_cms_type")).alias("cms_type"),
        F.when(F.col("_url_ok"), F.col("_cms_id")).alias("cms_id"),
    ).agg(F.count("*").alias("hits"), errors(400, 499).alias("client_errors"), errors(500, 599).alias("server_errors")).withColumn(
        "error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("hits"))


def retention_cohorts(access: DataFrame) -> DataFrame:
    """For the clients first seen on each day, how many are active again on each later day."""
    date = F.try_to_date("day", "yyyyMMdd")
    seen = access.where((F.col("ip") != "") & F.col("day").rlike(r"^[0-9]{8}\z") & (F.col("day") != config.EPOCH_DAY)).select(
        "ip", date.alias("date")).where("date is not null").distinct()
    # A client has one row per day here, so this window stays small.
    first = F.min("date").over(Window.partitionBy("ip"))
    active = seen.withColumn("first", first).groupBy("first", F.datediff("date", "first").alias("days_after")).agg(
        F.count("*").alias("clients"))
    size = F.max(F.when(F.col("days_after") == 0, F.col("clients"))).over(Window.partitionBy("first"))
    return active.select(F.date_format("first", "yyyyMMdd").alias("cohort_day"), "days_after", size.alias("cohort_size"),
                         "clients", (F.col("clients") / size).alias("share"))


def billed_bandwidth(access: DataFrame, ranges: DataFrame, first_day: str = "2024-03-04", last_day: str = "2024-03-17") -> DataFrame:
    """Per network provider: bytes, and the peak and 95th percentile of its five-minute rates in Mbit/s.

    The busiest twentieth of the period's intervals is set aside, as transit
    contracts do; intervals without traffic count in the period.
    """
    start, end = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day) + dt.timedelta(days=1)
    aside = (end - start).days * 86400 // INTERVAL_SECONDS // 20
    second = F.unix_seconds(F.try_to_timestamp(F.concat("time", F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))
    epoch = lambda day: (day - dt.date(1970, 1, 1)).days * 86400
    rows = access.where(F.col("time").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")).withColumn("second", second)
    rows = rows.where((F.col("second") >= epoch(start)) & (F.col("second") < epoch(end)))
    per_client = rows.groupBy("ip", F.floor(F.col("second") / INTERVAL_SECONDS).alias("interval")).agg(F.sum("traffic").alias("bytes"))
    located = geo.join_ranges(per_client, ipv4_to_num(F.col("ip")), ranges, ["isp"], block_rows=geo.check_ranges(ranges))
    rates = located.groupBy(F.col("_r_isp").alias("isp"), "interval").agg(F.sum("bytes").alias("bytes")).withColumn(
        "mbps", F.col("bytes") * 8 / INTERVAL_SECONDS / 1_000_000)
    # A provider has one row per interval of the period here.
    place = F.row_number().over(Window.partitionBy("isp").orderBy(F.desc("mbps")))
    return rates.withColumn("place", place).groupBy("isp").agg(
        F.sum("bytes").alias("bytes"), F.coalesce(F.max(F.when(F.col("place") == aside + 1, F.col("mbps"))), F.lit(0.0)).alias("p95_mbps"),
        F.max("mbps").alias("peak_mbps"))


def traffic_subtotals(access: DataFrame) -> DataFrame:
    """Hits, bytes and distinct clients per day, city and kind, with every subtotal and the grand total.

    A row that covers all values of a column has NULL there and true in all_days,
    all_cities or all_kinds, which tells it from the group of rows without a city.
    Hits are first reduced to one row per client within each group, before they are
    counted once for each subtotal.
    """
    rows = access.where(F.col("day").isNotNull() & (F.col("day") != config.EPOCH_DAY))
    clients = rows.groupBy("day", "city", "cms_type", "ip").agg(F.count("*").alias("hits"), F.sum("traffic").alias("bytes"))
    return clients.cube("day", "city", "cms_type").agg(
        *((F.grouping(column) == 1).alias(name) for column, name in (("day", "all_days"), ("city", "all_cities"), ("cms_type", "all_kinds"))),
        F.sum("hits").alias("hits"), F.sum("bytes").alias("bytes"), F.count_distinct(F.when(F.col("ip") != "", F.col("ip"))).alias("clients"))


# Check SQL (DuckDB): the same subtotals from the single rows.
TRAFFIC_SUBTOTALS_SQL = """
SELECT "day", city, cms_type, grouping("day") = 1 AS all_days, grouping(city) = 1 AS all_cities, grouping(cms_type) = 1 AS all_kinds,
       count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS bytes, count(DISTINCT ip) FILTER (WHERE ip <> '') AS clients
FROM access_fact WHERE "day" IS NOT NULL AND "day" <> '19700101' GROUP BY CUBE ("day", city, cms_type)
"""
