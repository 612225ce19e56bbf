"""Named jobs over a data folder of Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns the result as a DataFrame.  Jobs
whose result is a stored table write it under a new folder in the shared
working area (see :mod:`logtide.session`) and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide import config
from logtide.functions.text import field, split_fields
from logtide.functions.urls import with_url_parts
from logtide.operators import (arrivals, audience, audits, caching, coview, geo, logclean, logformat, models, reports, sessions,
                               shifts, sketches, tables, templates, traffic)
from logtide.plans import raw_logs
from logtide.session import checkpointed, new_run_dir
from logtide.sinks.files import write_by_day, write_parquet, write_text_by_kind
from logtide.sources.access import read_access
from logtide.sources.tables import read_table


def _access(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_fact")


# ---------------------------------------------------------------- log pipeline

def format_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one: raw lines to tab-separated lines, written as a text folder.

    Formatted lines and rejected lines leave in one pass over the raw table,
    as ``kind=lines`` and ``kind=rejects`` under the output folder.
    """
    raw = read_table(spark, data_dir, "access_raw")
    out = f"{new_run_dir(spark, 'format')}/formatted"
    write_text_by_kind(logformat.formatted_or_rejected(raw, config.DEFAULT_TZ), out, kinds=("lines", "rejects"))
    return spark.read.text(f"{out}/kind=lines").withColumnRenamed("value", "line")


def clean_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two: formatted lines to the access table, stored as Parquet by day."""
    lines = read_table(spark, data_dir, "access_tsv")
    ranges = read_table(spark, data_dir, "ip_regions")
    clean = logclean.clean_lines(lines, ranges, config.SITE_PREFIX)
    path = f"{new_run_dir(spark, 'clean')}/access"
    write_by_day(clean, path, replace="all")
    return read_access(spark, path)


def build_access_table_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines formatted and cleaned straight into the day-partitioned table."""
    raw = read_table(spark, data_dir, "access_raw")
    ranges = read_table(spark, data_dir, "ip_regions")
    return raw_logs.build_access_table(spark, raw, ranges, new_run_dir(spark, "build"))


def raw_to_city_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-viewed videos per city on the report day, from raw lines in one job."""
    raw = read_table(spark, data_dir, "access_raw")
    ranges = read_table(spark, data_dir, "ip_regions")
    return raw_logs.raw_to_city_top(raw, ranges, config.DEFAULT_DAY, config.DEFAULT_KIND,
                                    config.DEFAULT_TOP_N)


def normalize_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line's bracketed time normalised to UTC text."""
    raw = read_table(spark, data_dir, "access_raw")
    return logformat.normalize_raw_times(raw, config.DEFAULT_TZ)


def extract_raw_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address, time text, byte count and URL of every raw line with 12+ tokens.

    The fields and the rejected raw rows are written in one pass, as
    ``kind=fields`` and ``kind=rejects``; the fields are returned as stored.
    """
    raw = read_table(spark, data_dir, "access_raw")
    out = f"{new_run_dir(spark, 'extract')}/fields"
    found = logformat.fields_or_rejected(raw)
    found.write.partitionBy("kind").parquet(out)
    return spark.read.schema(found.schema).parquet(out).where("kind = 'fields'").drop("kind", "value")


def classify_content_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content kind and id of every distinct URL in the formatted log."""
    lines = read_table(spark, data_dir, "access_tsv")
    urls = (lines.select(field(split_fields(F.col("value"), "\t"), 1).alias("url"))
            .where(F.col("url").isNotNull()).distinct())
    ok = F.col("_url_ok")
    return with_url_parts(urls, "url", config.SITE_PREFIX).select(
        "url", F.when(ok, F.col("_cms_type")).alias("cms_type"), F.when(ok, F.col("_cms_id")).alias("cms_id"),
        ok.alias("ok"))


def geolocate_ip_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and provider of every distinct client address in the access table."""
    return geo.geolocate_distinct_ips(_access(spark, data_dir), read_table(spark, data_dir, "ip_regions"))


def quarantine_bad_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted lines the cleaning stage would empty, with the first rule broken."""
    lines = read_table(spark, data_dir, "access_tsv")
    bad = logclean.quarantine(lines, config.SITE_PREFIX).select("arrived_at", "value", "reason")
    path = f"{new_run_dir(spark, 'quarantine')}/bad_lines"
    write_parquet(bad, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- daily reports

def filter_day_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access rows of the report day and kind."""
    return reports.filter_day_kind(_access(spark, data_dir), config.DEFAULT_DAY, config.DEFAULT_KIND)


def daily_video_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per video for every day."""
    return reports.daily_video_views(_access(spark, data_dir))


def daily_city_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per city and video for every day."""
    return reports.daily_city_views(_access(spark, data_dir)).select("day", "city", "cms_id", "times")


def daily_video_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per video for every day."""
    return reports.daily_video_traffic(_access(spark, data_dir))


def city_video_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every video ranked by hits within each city and day."""
    return reports.city_video_rank(_access(spark, data_dir))


def city_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three videos per city for every day."""
    return reports.city_top_videos(_access(spark, data_dir), config.DEFAULT_KIND, config.DEFAULT_TOP_N)


def sorted_day_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report day's traffic per video, largest first."""
    return reports.sorted_day_traffic(_access(spark, data_dir), config.DEFAULT_DAY, config.DEFAULT_KIND)


def sql_article_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The views report for articles, in SQL over a temporary view."""
    return reports.sql_kind_views(spark, _access(spark, data_dir), config.DEFAULT_DAY, "article")


# ---------------------------------------------------------------- traffic and audits

def daily_kind_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and bytes per content kind and day."""
    return audits.daily_kind_views(_access(spark, data_dir))


def city_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, bytes and distinct clients per city and day."""
    return audits.city_daily_traffic(_access(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and bytes per hour of each day."""
    return audits.hourly_traffic_profile(_access(spark, data_dir))


def hourly_city_video_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video hits per city and hour of each day."""
    return audits.hourly_city_video_views(_access(spark, data_dir))


def unique_visitors_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client addresses and hits per video and day."""
    return audits.unique_visitors_per_video(_access(spark, data_dir))


def video_view_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change in hits per video."""
    return audits.video_view_trend(_access(spark, data_dir))


def top_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest client addresses of each day."""
    return audits.top_clients_per_day(_access(spark, data_dir), 10)


def log_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day data-quality counts of the access table."""
    return audits.log_quality_daily(_access(spark, data_dir))


def repeated_access_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access rows that occur more than once."""
    return audits.repeated_access_rows(_access(spark, data_dir))


def video_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos seen per day, and how many of them for the first time."""
    return audits.video_first_seen(_access(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names differing only in case or surrounding spaces."""
    return audits.city_name_variants(_access(spark, data_dir))


def video_views_range_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, bytes and active days per video over the whole span."""
    return audits.video_views_range_total(_access(spark, data_dir), "20240304", "20240317")


def video_city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's share of a video's daily hits."""
    return audits.video_city_share(_access(spark, data_dir))


def isp_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, bytes and clients per network provider and day."""
    return audits.isp_daily_views(_access(spark, data_dir), read_table(spark, data_dir, "ip_regions"))


def ip_range_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in the address-range table and the hits that fell into them."""
    return audits.ip_range_gaps(read_table(spark, data_dir, "ip_regions"), _access(spark, data_dir))


# ---------------------------------------------------------------- sketches

def approx_unique_visitors_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client addresses per video and day."""
    return sketches.approx_unique_visitors(_access(spark, data_dir))


def approx_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile response size per day."""
    return sketches.approx_traffic_quantiles(_access(spark, data_dir))


def approx_heavy_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos with at least one percent of a day's video hits."""
    return sketches.heavy_videos(_access(spark, data_dir), config.DEFAULT_KIND, 0.01)


def sampled_daily_hits_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per content kind and day estimated from a one-percent sample."""
    return sketches.sampled_daily_hits(_access(spark, data_dir), 0.01, 20240304)


# ---------------------------------------------------------------- clients and co-viewing

def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client visits separated by more than thirty idle minutes."""
    return sessions.client_sessions(_access(spark, data_dir), 1800)


def co_viewed_video_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video pairs watched by one client on one day, in at least three client-days."""
    return coview.co_viewed_pairs(_access(spark, data_dir), config.DEFAULT_KIND, 3)


def video_coview_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centrality score of each video in the co-viewing graph."""
    pairs = coview.co_viewed_pairs(_access(spark, data_dir), config.DEFAULT_KIND, 3)
    return coview.coview_rank(pairs)


# ---------------------------------------------------------------- student and info files

def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.students(read_table(spark, data_dir, "student_lines").select("value"))


def _infos(spark: SparkSession, data_dir: str, from_record: bool = False) -> DataFrame:
    return tables.infos(read_table(spark, data_dir, "info_lines").select("value"), from_record)


def student_name_email_top30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and email of the first 30 students in name order."""
    return tables.names_and_emails_first(_students(spark, data_dir), 30)


def student_blank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose name is empty or the text 'null'."""
    return tables.blank_names(_students(spark, data_dir))


def student_names_starting_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose name starts with a capital A."""
    return tables.names_starting_with(_students(spark, data_dir), "A")


def info_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Info lines as a typed (id, name, age) table, schema taken from a record type."""
    return _infos(spark, data_dir, from_record=True)


def info_age_over_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """People of the info file older than 30."""
    return tables.older_than(_infos(spark, data_dir), 30)


def info_age_over_30_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """People of the info file older than 30, selected in SQL."""
    return tables.older_than_sql(spark, _infos(spark, data_dir), 30)


# ---------------------------------------------------------------- deliveries

def dedupe_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with redelivered copies removed, stored as the new raw input."""
    deduped = arrivals.dedupe_raw_lines(read_table(spark, data_dir, "access_raw"))
    path = f"{new_run_dir(spark, 'raw-deduped')}/access_raw"
    deduped.write.parquet(path)
    return spark.read.parquet(path)


def late_line_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that received formatted lines more than an hour after they ended."""
    return arrivals.late_line_days(read_table(spark, data_dir, "access_tsv"), 1.0)


# ---------------------------------------------------------------- models

def bot_client_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot score of every client address, from a model trained on reviewed addresses.

    The model and its hold-out metrics are saved under the run folder.
    """
    features = models.client_features(_access(spark, data_dir)).transform(checkpointed)
    fitted, _ = models.train_bot_classifier(features, read_table(spark, data_dir, "ip_verdicts"))
    run = new_run_dir(spark, "bot-model")
    fitted.model.save(f"{run}/model")
    spark.createDataFrame(
        [(fitted.auc, fitted.accuracy, fitted.holdout_bots, fitted.holdout_humans)],
        "holdout_auc double, holdout_accuracy double, holdout_bots int, holdout_humans int",
    ).write.json(f"{run}/metrics")
    return models.score_clients(fitted.model, features)


def client_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client addresses grouped into behaviour clusters."""
    features = models.client_features(_access(spark, data_dir)).transform(checkpointed)
    return models.behaviour_clusters(features)


def video_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unwatched videos recommended to every client address."""
    return models.recommend_unseen(_access(spark, data_dir), k=10)


def bot_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of the bot model: AUC, accuracy and class counts of the hold-out."""
    features = models.client_features(_access(spark, data_dir)).transform(checkpointed)
    fitted, _ = models.train_bot_classifier(features, read_table(spark, data_dir, "ip_verdicts"))
    return spark.createDataFrame(
        [(fitted.auc, fitted.accuracy, fitted.holdout_bots, fitted.holdout_humans)],
        "holdout_auc double, holdout_accuracy double, holdout_bots int, holdout_humans int")


def published_views_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the published views table has drifted from the access table, per day."""
    return audits.published_views_drift(_access(spark, data_dir), read_table(spark, data_dir, "published_views"))


def daily_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day hits per video from the last week's trend."""
    return models.forecast_next_day(_access(spark, data_dir))


def content_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client and server errors per content and day, from the raw log."""
    return traffic.content_error_rates(read_table(spark, data_dir, "access_raw"))


def client_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new clients that come back on later days."""
    return traffic.retention_cohorts(_access(spark, data_dir))


def isp_bandwidth_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed bandwidth per network provider over the two weeks of the log."""
    return traffic.billed_bandwidth(_access(spark, data_dir), read_table(spark, data_dir, "ip_regions"))


# ---------------------------------------------------------------- audience

def traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic by day, city and content kind with every subtotal."""
    return traffic.traffic_subtotals(_access(spark, data_dir))


def rolling_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients active on each day and within the last seven days."""
    return audience.rolling_active_clients(_access(spark, data_dir), 7)


def article_before_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which article clients read last before each video."""
    return audience.article_before_video(_access(spark, data_dir))


def video_reach_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that each video shares with the most-viewed one in a week, from stored daily summaries."""
    path = f"{new_run_dir(spark, 'reach')}/daily"
    audience.store_daily_reach(_access(spark, data_dir), path)
    return audience.video_reach_overlap(spark, path, "20240308", "20240314")


def course_learning_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders in which many clients of the course site start its videos."""
    return audience.learning_paths(read_table(spark, data_dir, "course_access"))


def video_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each video's share of all video hits changed most clearly."""
    return shifts.video_level_shifts(_access(spark, data_dir))


def coview_core_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each video lies in the dense cores of the co-viewing graph."""
    return coview.coview_cores(coview.co_viewed_pairs(_access(spark, data_dir), config.DEFAULT_KIND, 3))


def cache_size_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What video caches of 10 to 10,000 videos would have served."""
    return caching.cache_hit_rates(_access(spark, data_dir))


def raw_url_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes of the URLs in the raw log, with the hits that the clean stage can't read."""
    return templates.url_templates(templates.raw_urls(read_table(spark, data_dir, "access_raw")))
