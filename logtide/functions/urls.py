"""Content kind and content id from a site URL.

The content path is the text after the first occurrence of the site prefix.
When the prefix is missing the path starts where it would have ended had the
URL begun with it (character ``len(prefix)``, 1-based), which keeps URLs of a
host with an equally long name.  A URL shorter than ``len(prefix) - 1``
characters cannot be cut and is unreadable.  The path is split on ``/``
(trailing empty segments dropped); two or more segments give
``(segment 1, segment 2 as a 64-bit integer)``, fewer give ``('', 0)``, and a
second segment that is not an integer makes the URL unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.text import field, split_fields, strict_long


def content_path(url: Column, prefix: str) -> Column:
    """Path after the first ``prefix``, or from character ``len(prefix)`` when absent."""
    return url.substr(F.instr(url, prefix) + len(prefix), F.length(url) + 1)


def url_too_short(url: Column, prefix: str) -> Column:
    """True when the URL is too short to cut a path out of it."""
    return F.length(url) < len(prefix) - 1


def with_url_parts(df: DataFrame, url: str, prefix: str) -> DataFrame:
    """Add the URL's parts as columns, splitting the path once per row.

    ``_url_ok`` tells whether the URL is readable, ``_cms_type`` and
    ``_cms_id`` are its kind and id; ``_bad_id`` marks a second segment that is
    not an integer.  The split array lives in its own projection so the parts
    taken from it share one split.
    """
    segs = df.select("*", split_fields(content_path(F.col(url), prefix), "/").alias("_seg"))
    seg = F.col("_seg")
    parts = segs.select(*df.columns, "_seg", F.size(seg).alias("_ns"), strict_long(field(seg, 1)).alias("_id2"))
    two = F.col("_ns") >= 2
    bad_id = two & F.col("_id2").isNull()
    ok = F.coalesce(~url_too_short(F.col(url), prefix) & ~bad_id, F.lit(False))
    return parts.select(
        *df.columns, ok.alias("_url_ok"), bad_id.alias("_bad_id"),
        F.when(two, field(seg, 0)).otherwise(F.lit("")).alias("_cms_type"),
        F.when(two, F.col("_id2")).otherwise(F.lit(0).cast("bigint")).alias("_cms_id"))
