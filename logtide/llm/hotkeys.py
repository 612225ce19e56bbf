"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds more than one in this many rows, so there are fewer hot keys than this.
HOT_KEYS = 1000


def join_hot_keys(rows: DataFrame, table: DataFrame, keys: list[str], count: str, total: int) -> DataFrame:
    """Add the values of ``table`` to ``rows``, without gathering the rows of a hot key in one task.

    ``table`` has one row for every key that occurs in ``rows``, with the number
    of the key's rows in ``count``; ``total`` is the number of all rows, or less.  Hot
    keys are broadcast, and their rows are spread over all tasks.  Rows with a
    null key are spread too, and get null values.
    """
    values = [c for c in table.columns if c not in keys and c != count]
    hot = F.col(count) * HOT_KEYS > total
    near = table.where(hot).select(*keys, F.struct(*values).alias("_near"))
    far = table.where(~hot).select(*keys, F.lit(0).cast("long").alias("_part"), F.struct(*values).alias("_far"))
    cold = F.col("_near").isNull()
    for key in keys:
        cold &= F.col(key).isNotNull()
    part = F.when(cold, 0).otherwise(1 + F.pmod(F.xxhash64(*rows.columns), F.lit(HOT_KEYS)))
    joined = rows.join(F.broadcast(near), keys, "left").withColumn("_part", part.cast("long")).join(
        far, [*keys, "_part"], "left")
    found = F.coalesce("_near", "_far")
    return joined.select(*rows.columns, *[found[c].alias(c) for c in values])
