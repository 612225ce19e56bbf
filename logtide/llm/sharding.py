"""Shards of near-equal bytes, by Karmarkar-Karp differencing of document groups.

Documents with equal texts form a group that stays in one shard.  Differencing
keeps partial partitions: lists of shard totals.  Again and again the two with
the largest spread are combined, the fullest shard of one with the emptiest of
the other, until one partition is left.

Groups are dealt to cells by their key, and each cell is differenced by one
task.  Where there are many cells, the largest groups come first, in one cell or
a few, and smaller ones follow in more cells.  Each cell starts from its part of
the shard totals that larger groups have led to, as one more partial partition,
so the cells even out what was left uneven.  No task takes more groups than a set
number on average, and no list of groups reaches the driver.  A group too large for any even
partition, one above a shard's fair share, is first cut into pieces of at most
that share.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from logtide.llm.hotkeys import join_hot_keys
from logtide.llm.store import stored

#: Groups that one task differences at a time, on average.
CELL_GROUPS = 50_000


def difference(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (rows of shard totals) into one.

    Returns the final shard totals and, for each row, the final shard of each of
    its own shards.  Ties are broken by row order.
    """
    n, k = totals.shape
    if not n:
        return np.zeros(k, dtype=np.int64), np.zeros((0, k), dtype=np.int64)
    order = np.argsort(totals, axis=1, kind="stable")
    rows = np.take_along_axis(totals, order, axis=1).tolist()
    heap = [(row[0] - row[-1], i, row) for i, row in enumerate(rows)]
    heapq.heapify(heap)
    merges = []
    for new in range(n, 2 * n - 1):
        _, a, x = heapq.heappop(heap)
        _, b, y = heapq.heappop(heap)
        y.reverse()
        both = [p + q for p, q in zip(x, y)]
        by_size = sorted(range(k), key=both.__getitem__)
        row = [both[i] for i in by_size]
        merges.append((a, b, by_size))
        heapq.heappush(heap, (row[0] - row[-1], new, row))
    # Walk back from the last partition: where each position of each part ends up.
    places = {2 * n - 2: list(range(k))}
    final = np.empty((n, k), dtype=np.int64)
    if n == 1:
        final[0, order[0]] = places[0]
    for new, (a, b, by_size) in zip(range(2 * n - 2, n - 1, -1), reversed(merges)):
        at = [0] * k
        for i, place in zip(by_size, places.pop(new)):
            at[i] = place
        for part, there in ((a, at), (b, at[::-1])):
            if part < n:
                final[part, order[part]] = there
            else:
                places[part] = there
    return np.array(heap[0][2], dtype=np.int64), final


def _cell(rows: pa.Table) -> pa.Table:
    """Shards for the groups of one cell.

    One row, without a group, holds the shard totals that larger groups began;
    it comes back with the totals that this cell leads to.
    """
    rows = rows.sort_by([("group", "ascending"), ("piece", "ascending")])  # the row without a group comes last
    start = rows.column("totals")[-1].as_py()
    totals = np.zeros((len(rows), len(start)), dtype=np.int64)
    totals[:-1, 0] = rows.column("bytes")[:-1].to_numpy()
    totals[-1] = start
    reached, final = difference(totals)
    shards = np.argsort(final[-1])[final[:-1, 0]].tolist()
    return pa.table({
        "cell": rows.column("cell"), "group": rows.column("group").cast(pa.binary()), "piece": rows.column("piece"),
        "shard": pa.array([*shards, None], pa.int32()),
        "totals": pa.array([None] * len(shards) + [reached[final[-1]].tolist()], pa.list_(pa.int64()))})


def _levels(cells: int, shards: int) -> list[int]:
    """Numbers of cells, each a multiple of the one before, from 1 to at least ``cells``."""
    widths = [1]
    while widths[-1] < cells:
        widths.append(widths[-1] * min(max(CELL_GROUPS // shards, 2), math.ceil(cells / widths[-1])))
    return widths


def place_groups(units: DataFrame, n: int, everything: int, shards: int) -> DataFrame:
    """(group, piece, shard) for the ``n`` rows of ``units(group, piece, bytes)``, ``everything`` bytes in all."""
    widths = _levels(math.ceil(n / CELL_GROUPS), shards)
    # A level takes the groups above a shard's part of a cell of the next level: few for each of its cells.
    limits = [everything // (width * shards) for width in widths[1:]] + [-1]
    left, placed, above = units, None, None
    for at, (width, limit) in enumerate(zip(widths, limits)):
        dealt = left.withColumn("cell", F.pmod(F.xxhash64("group"), F.lit(width)))
        cells = dealt.groupBy("cell").agg(F.sum("bytes").alias("bytes"))
        if above is None:
            begun = cells.select("cell", F.array_repeat(F.lit(0).cast("long"), shards).alias("totals"))
        else:
            siblings = Window.partitionBy("parent")
            begun = cells.withColumn("parent", F.pmod("cell", F.lit(widths[at - 1]))).withColumn(
                "share", F.col("bytes") / F.sum("bytes").over(siblings)).join(above, "parent").select(
                "cell", F.transform("totals", lambda t: (t * F.col("share")).cast("long")).alias("totals"))
        done = stored(dealt.where(F.col("bytes") > limit).unionByName(begun, allowMissingColumns=True).groupBy(
            "cell").applyInArrow(_cell, "cell long, group binary, piece int, shard int, totals array<long>"), "placed-groups")
        above = done.where("group is null").select(F.col("cell").alias("parent"), "totals")
        found = done.where("group is not null").select("group", "piece", "shard")
        placed = found if placed is None else placed.union(found)
        left = left.where(F.col("bytes") <= limit)
    return placed


def text_group() -> Column:
    """The key of a document's group: equal texts have equal keys; null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every row of ``docs(doc_id, text)`` into a shard.

    Returns doc_id, size (bytes of the text as UTF-8 and one more), text_crc32,
    shard and slot, a number without gaps from 0 in each shard.  Shards are near
    equal in bytes, and equal texts share a shard unless together they exceed a
    shard's fair share.  A null text counts as empty.  Rows with equal ids are
    numbered apart.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), text_group().alias("group")), "sharded-rows")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "text-groups")
    everything = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    share = max(everything // shards, 1)
    # Fewer groups than there are shards can exceed the fair share.
    large = groups.where(F.col("bytes") > share).select("group", F.ceil(F.col("bytes") / share).cast("int").alias("pieces"))
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0)).cast("int")
    rows = rows.join(F.broadcast(large), "group", "left").withColumn("piece", piece).drop("pieces")

    units = stored(rows.groupBy("group", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "shard-units")
    n_units, n_rows = units.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    placed = place_groups(units.select("group", "piece", "bytes"), n_units, everything, shards).join(
        units.select("group", "piece", "n"), ["group", "piece"])
    return number_slots(join_hot_keys(rows, placed, ["group", "piece"], "n", n_rows).drop("group", "piece"))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, seen = TaskContext.get().partitionId(), np.zeros(0, dtype=np.int64)
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        counts = np.bincount(shard, minlength=len(seen))
        seen = np.pad(seen, (0, len(counts) - len(seen)))
        order = np.argsort(shard, kind="stable")
        place = np.empty(len(shard), dtype=np.int64)
        place[order] = np.arange(len(shard)) - (np.cumsum(counts) - counts)[shard[order]] + seen[shard[order]]
        seen += counts
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(shard), part, np.int32)), pa.array(place)],
            [*batch.schema.names, "part", "place"])


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each shard, in no particular order.

    Each task numbers its own rows of a shard; the counts of the tasks before it
    are then added, so no shard is gathered or sorted in one place.
    """
    schema = StructType([*rows.schema, StructField("part", IntegerType()), StructField("place", LongType())])
    rows = stored(rows.mapInArrow(_numbered, schema), "numbered-rows")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    first = stored(
        counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "first-slots")
    # A number per task and shard; Spark broadcasts them unless they are too many.
    return rows.join(first, ["shard", "part"]).withColumn(
        "slot", F.col("first") + F.col("place")).drop("part", "place", "first")
