"""Intermediate tables in the cluster's shared folder.

A table written there survives the loss of any executor and cuts the lineage of
what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logtide.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared root and read it back."""
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
