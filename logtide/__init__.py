"""logtide: web access-log analytics on Spark.

The package turns raw server logs into a typed, day-partitioned access table
and computes daily reports from it (views, traffic and top videos per city),
plus traffic audits, client behaviour and co-viewing analyses.  Every job is
written with the DataFrame and SQL APIs so that Catalyst plans it and the work
is spread over the cluster.

Subpackages:

* ``functions``  column expressions (field splitting, strict integers, log
  time normalisation, URL classification, IPv4 numbers)
* ``sources``    readers for the access table and for text, JSON, CSV and
  delimited files
* ``operators``  DataFrame-to-DataFrame jobs: formatting, cleaning, address
  lookup, reports, audits, sketches, sessions, graph and model jobs
* ``sinks``      Parquet, text and JDBC writers that are safe to rerun
* ``plans``      multi-stage jobs: raw log to reports, publishing, backfills
* ``streaming``  Structured Streaming versions of the cleaning and counting
* ``jobs``       one function per named query, taking (spark, data_dir)
"""

__all__ = ["config"]
