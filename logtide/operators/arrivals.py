"""Delivery of log lines: redelivered raw lines and lines that arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide import config
from logtide.operators.logclean import parse_formatted


def dedupe_raw_lines(raw: DataFrame) -> DataFrame:
    """One row per (log_file, line_no): copies of a delivered line collapse to one.

    Equal text at different positions is kept.  The duplicate removal is an
    aggregation with a map-side partial step, so a line delivered many times
    is reduced before the shuffle.
    """
    return raw.dropDuplicates(["log_file", "line_no"]).select("log_file", "line_no", "value")


def late_line_days(lines: DataFrame, grace_hours: float = 1.0, prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Days that received good formatted lines after their end plus a grace period.

    A line's day is the first ten characters of its time without '-'; the
    epoch day and strings that are not a yyyyMMdd date are skipped.  Returns
    day, late_lines and the largest delay (arrival minus event time) in hours.
    """
    parsed = parse_formatted(lines, prefix).where(F.col("reason").isNull())
    day = F.replace(F.substring("_time", 1, 10), F.lit("-"), F.lit(""))
    rows = parsed.select("arrived_at", F.col("_time").alias("time"), day.alias("day"))
    rows = rows.withColumn("_date", F.try_to_date(F.col("day"), "yyyyMMdd"))
    rows = rows.where(F.col("_date").isNotNull() & (F.col("day") != config.EPOCH_DAY))
    deadline_us = ((F.unix_date("_date") + 1) * 86400 + int(grace_hours * 3600)).cast("bigint") * 1_000_000
    arrived_us = F.unix_micros("arrived_at")
    event = F.try_to_timestamp(F.concat(F.col("time"), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    late = rows.where(arrived_us > deadline_us)
    delay_hours = (arrived_us - F.unix_micros(event)) / F.lit(3_600_000_000.0)
    return late.groupBy("day").agg(F.count(F.lit(1)).alias("late_lines"),
                                   F.max(delay_hours).cast("double").alias("max_delay_hours"))


def _late_sql() -> str:
    from logtide.operators.logclean import cleaned_rows_sql
    return f"""
WITH c AS (SELECT arrived_at, "time", "day" FROM ({cleaned_rows_sql('access_tsv', keep='arrived_at,')})
           WHERE reason IS NULL AND regexp_full_match("day", '[0-9]{{8}}')
             AND try_strptime("day", '%Y%m%d') IS NOT NULL AND "day" <> '19700101'),
l AS (SELECT *, epoch_us(arrived_at) AS a_us,
             epoch_us(try_strptime("day", '%Y%m%d') + INTERVAL 1 DAY + INTERVAL 1 HOUR) AS deadline_us,
             epoch_us(try_strptime("time", '%Y-%m-%d %H:%M:%S')) AS e_us
      FROM c)
SELECT "day", count(*) AS late_lines, max((a_us - e_us) / 3600000000.0) AS max_delay_hours
FROM l WHERE a_us > deadline_us GROUP BY "day"
"""


# Check SQL (DuckDB): late lines per day, grace one hour.
LATE_LINE_DAYS_SQL = _late_sql()

# Check SQL (DuckDB): one row per file position of the raw log.
DEDUPED_RAW_LINES_SQL = "SELECT DISTINCT log_file, line_no, value FROM access_raw"
