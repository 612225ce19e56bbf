"""Hard negatives for contrastive training, found through zone maps.

All vectors are put in order along a Hilbert curve and stored as Parquet files of
small blocks, so that a block holds vectors that lie close together.  A zone map
notes the least and greatest value of each dimension and the labels of every
block.  For an anchor, interval arithmetic over these gives bounds on every
score that a block can hold.  Only blocks that may hold a score the anchor still
looks for are read.

An anchor's best rows of its own label are its positives.  Each positive opens a
window of scores below its own, in which the best rows of other labels are
its hard negatives: close to the anchor, but not closer than the positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.files import open_file, write_file
from logtide.llm.search import block_scores
from logtide.llm.store import stored
from logtide.session import new_run_dir

#: Vectors of a block, and of a file.
BLOCK, FILE_ROWS = 512, 1 << 15
#: Dimensions that the curve runs through (those that vary most), and bits of each.
CURVE_DIMS, CURVE_BITS = 8, 4
#: Most anchor bytes broadcast at a time.
BATCH_BYTES = 32 << 20
_LEAST, _MOST = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max
_FOUND = "anchor_id long, positive_rank int, id long, score long"


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of ``cells``, whole numbers below 2^bits.

    The coordinates are turned into the curve's transposed index in place
    (Skilling, 2004), whose bits are then interleaved.
    """
    x = cells.T.astype(np.uint64).copy()
    place = np.zeros(x.shape[1], dtype=np.uint64)
    if not len(x):
        return place
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for row in x:
            flip = (row >> np.uint64(bit) & one).astype(bool)
            swap = np.where(flip, np.uint64(0), (x[0] ^ row) & low)
            x[0] ^= np.where(flip, low, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(place)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> np.uint64(bit) & one, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = place << one | row >> np.uint64(bit) & one
    return place


def _curve_axes(vectors: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per vector length: the dimensions that vary most, with mean and deviation of each."""
    spread = vectors.select(F.size("vector").alias("dim"), F.posexplode("vector").alias("axis", "x")).groupBy("dim", "axis").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation"))
    widest = Window.partitionBy("dim").orderBy(F.desc("deviation"), "axis")
    rows = spread.withColumn("n", F.row_number().over(widest)).where(F.col("n") <= CURVE_DIMS).orderBy("dim", "n").collect()
    return {dim: tuple(np.array([row[c] for row in rows if row["dim"] == dim]) for c in ("axis", "mean", "deviation"))
            for dim in {row["dim"] for row in rows}}


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dim)


def _placed(axes: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims, place = batch.column("dim").to_numpy(), np.zeros(batch.num_rows, dtype=np.int64)
            for dim in np.unique(dims).tolist():
                if dim in axes:
                    at, (axis, mean, deviation) = np.flatnonzero(dims == dim), axes[dim]
                    values = _matrix(batch.column("vector").take(pa.array(at)), dim)[:, axis]
                    cells = ((values - mean) / np.maximum(deviation, 1e-9) / 4 + 0.5) * (1 << CURVE_BITS)
                    place[at] = hilbert_place(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield batch.append_column("place", pa.array(place))
    return run


def _blocks_written(folder: str):
    """Write sorted rows as files of one vector length; yields the zone map of each file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, waiting, last = TaskContext.get().partitionId(), 0, [], None

        def flush() -> pa.RecordBatch | None:
            nonlocal number, last
            table = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            dim = table["dim"][0].as_py()
            rows = np.column_stack([table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"].combine_chunks(), dim)])
            new = np.append(last is None or not np.array_equal(rows[0], last), (rows[1:] != rows[:-1]).any(axis=1))
            last = rows[-1]
            if not new.any():
                return None
            rows, out, name = rows[new], pa.BufferOutputStream(), f"vectors-{part:06d}-{number:06d}.parquet"
            number += 1
            pq.write_table(table.select(["id", "label", "anchor", "vector"]).filter(pa.array(new)), out, row_group_size=BLOCK)
            write_file(folder, name, out.getvalue().to_pybytes())
            firsts = np.arange(0, len(rows), BLOCK)
            lows, highs = np.minimum.reduceat(rows, firsts), np.maximum.reduceat(rows, firsts)
            return pa.RecordBatch.from_pydict({
                "file": [name], "dim": pa.array([dim], pa.int32()), "label_lows": [lows[:, 1]], "label_highs": [highs[:, 1]],
                "lows": pa.array([lows[:, 2:].ravel()], pa.list_(pa.int64())), "highs": pa.array([highs[:, 2:].ravel()], pa.list_(pa.int64()))})

        for batch in batches:
            dims = batch.column("dim").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(dims)) + 1).tolist(), len(dims)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if waiting and (sum(len(x) for x in waiting) >= FILE_ROWS or waiting[0]["dim"][0].as_py() != dims[lo]):
                    if (zones := flush()) is not None:
                        yield zones
                if hi > lo:
                    waiting.append(batch.slice(lo, hi - lo))
        if waiting and (zones := flush()) is not None:
            yield zones
    return run


def write_blocks(vectors: DataFrame, folder: str) -> DataFrame:
    """Store ``vectors(id, label, anchor, vector)`` as ordered blocks below ``folder``.

    Returns the plan of one row per file: file, dim, and the zone map of its
    blocks (label_lows, label_highs, lows, highs).  The files are written when it
    runs.  A row that occurs several times is stored once.
    """
    rows = vectors.select("id", "label", "anchor", "vector", F.size("vector").alias("dim"))
    placed = rows.mapInArrow(_placed(_curve_axes(vectors)), "id long, label long, anchor boolean, vector array<long>, dim int, place long")
    order = ["dim", "label", "place", "id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order, "vector").mapInArrow(
        _blocks_written(folder), "file string, dim int, label_lows array<long>, label_highs array<long>, lows array<long>, highs array<long>")


class _Best:
    """The k best rows found so far for every anchor and window; better scores first, then smaller ids."""

    def __init__(self, anchors: pa.StructArray, dim: int, k: int):
        self.ids, self.labels = (anchors.field(c).to_numpy() for c in ("id", "label"))
        self.vectors = _matrix(anchors.field("vector"), dim)
        self.lows, self.highs = (_matrix(anchors.field(c), len(anchors.field(c)[0])) for c in ("lows", "highs"))
        self.found = np.full((*self.lows.shape, k), _MOST)
        self.scores = np.full((*self.lows.shape, k), _LEAST)

    def score_bounds(self, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score of each anchor with any vector between lows and highs."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        return block_scores(up, lows) + block_scores(down, highs), block_scores(up, highs) + block_scores(down, lows)

    def wanted(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Anchors with a window that may still gain from a score between least and most."""
        return ((np.maximum(self.lows, self.scores[:, :, -1]) <= most[:, None]) & (self.highs >= least[:, None])).any(axis=1)

    def take(self, rows: np.ndarray, same_label: bool, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score a block for the anchors at ``rows`` and keep what belongs to the best of a window."""
        k, scores = self.found.shape[2], block_scores(self.vectors[rows], vectors)
        fits = ((self.labels[rows, None] == labels) == same_label) & (self.ids[rows, None] != ids)
        for w in range(self.lows.shape[1]):
            floor = np.maximum(self.lows[rows, w], self.scores[rows, w, -1])
            here = np.where(fits & (scores >= floor[:, None]) & (scores <= self.highs[rows, w, None]), scores, _LEAST)
            cut = np.partition(here, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rows), _LEAST)
            at, column = np.nonzero((here >= cut[:, None]) & (here > _LEAST))
            row = np.append(at, np.repeat(np.arange(len(rows)), k))
            score = np.append(here[at, column], self.scores[rows, w])
            found = np.append(ids[column], self.found[rows, w])
            order = np.lexsort((found, -score, row))
            row = row[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            order, row, rank = (x[rank < k] for x in (order, row, rank))
            self.scores[rows[row], w, rank], self.found[rows[row], w, rank] = score[order], found[order]


def _searched(folder: str, same_label: bool, k: int):
    """For each window of every anchor, the k best rows among the files that this task gets.

    Rows of the anchor's own label are searched, or those of all other labels.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[str, _Best] = {}
        name, file, blocks = None, None, {}
        for batch in batches:
            for i in range(batch.num_rows):
                cell = lambda column: batch.column(column)[i]
                dim, group = cell("dim").as_py(), cell("group").as_py()
                if group not in best:
                    best[group] = _Best(cell("anchors").values, dim, k)
                if name != cell("file").as_py():
                    name, file, blocks = cell("file").as_py(), None, {}
                anchors, zone = best[group], lambda column: cell(column).values.to_numpy()
                firsts, lasts = zone("label_lows"), zone("label_highs")
                least, most = anchors.score_bounds(*(zone(c).reshape(len(firsts), dim) for c in ("lows", "highs")))
                labels = anchors.labels[:, None]
                reach = (firsts <= labels) & (labels <= lasts) if same_label else (firsts != labels) | (labels != lasts)
                for b in np.argsort(-most.max(axis=0), kind="stable").tolist():
                    rows = np.flatnonzero(reach[:, b] & anchors.wanted(least[:, b], most[:, b]))
                    if len(rows):
                        if b not in blocks:
                            file = file or pq.ParquetFile(open_file(folder, name))
                            table = file.read_row_group(b, columns=["id", "label", "vector"])
                            blocks[b] = table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"].combine_chunks(), dim)
                        anchors.take(rows, same_label, *blocks[b])
        for anchors in best.values():
            row, window, place = np.nonzero(anchors.scores > _LEAST)
            yield pa.RecordBatch.from_pydict({
                "anchor_id": anchors.ids[row], "positive_rank": pa.array(window + 1, pa.int32()),
                "id": anchors.found[row, window, place], "score": anchors.scores[row, window, place]})
    return run


def _best_rows(zones: DataFrame, anchors: DataFrame, folder: str, same_label: bool, k: int) -> DataFrame:
    """The k best rows of all files per anchor and window, with their rank.

    ``anchors`` has file, dim, id, label, vector and the windows' lows and highs.
    The anchors of a file form a group, which lie close together.  Groups are
    broadcast in batches of bounded size.
    """
    spark = zones.sparkSession
    groups = stored(anchors.groupBy("dim", F.col("file").alias("group")).agg(
        F.collect_list(F.struct("id", "label", "vector", "lows", "highs")).alias("anchors")), "anchor-groups")
    before = F.sum(8 * F.size("anchors") * (F.col("dim") + 16)).over(Window.orderBy("group"))
    batches = stored(groups.select("group", F.floor(before / BATCH_BYTES).alias("batch")), "anchor-batches")
    # Few tasks keep good scores early, and so read and return less.
    zones = zones.repartition(2 * spark.sparkContext.defaultParallelism)
    parts = [zones.join(F.broadcast(groups.join(batches.where(F.col("batch") == row["batch"]), "group")), "dim").mapInArrow(
        _searched(folder, same_label, k), _FOUND) for row in batches.select("batch").distinct().orderBy("batch").collect()]
    found = reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vectors`` has id, label (whole numbers) and vector, an array of whole
    numbers; ``is_anchor`` says which rows are anchors too.  The score of two rows is the
    inner product of their vectors.  An anchor's positives are its ``positives``
    best other rows of its label.  A positive's negatives are the ``negatives``
    best rows of other labels that score at most as high as the positive, and at
    least ``percent`` % of it.  A positive below zero has none.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Ties go to the smaller id.  Rows with a null id, label or
    vector take no part, and vectors of unlike length are not compared.  A row
    that occurs several times counts once; apart from that, ids must be unique.
    Scores must fit in 57 bits.
    """
    spark, folder = vectors.sparkSession, f"{new_run_dir(vectors.sparkSession, 'vector-blocks')}/files"
    rows = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"), "vector")
    zones = stored(write_blocks(rows.dropna(), folder), "zone-maps")
    if zones.isEmpty():
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    anchors = spark.read.schema("id long, label long, anchor boolean, vector array<long>").parquet(folder).where("anchor").select(
        "id", "label", "vector", F.size("vector").alias("dim"), F.col("_metadata.file_name").alias("file"))
    everything = [F.array(F.lit(int(x))).alias(c) for x, c in ((_LEAST, "lows"), (_MOST, "highs"))]
    best = stored(_best_rows(zones, anchors.select("*", *everything), folder, True, positives).select(
        "anchor_id", F.col("rank").alias("positive_rank"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    tops = best.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(
        F.collect_list(F.struct("positive_rank", "positive_score"))).alias("tops"))
    # An anchor with fewer positives gets windows that hold nothing.
    highs = F.array(*(F.coalesce(F.try_element_at("tops", F.lit(n + 1)), F.lit(-1).cast("long")) for n in range(positives)))
    lows = F.expr(f"transform(highs, x -> IF(x < 0, 0L, (x * {percent} + 99) div 100))")
    windows = anchors.join(tops, "id").withColumn("highs", highs).withColumn("lows", lows)
    found = _best_rows(zones, windows, folder, False, negatives)
    return found.join(best, ["anchor_id", "positive_rank"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
