"""Exact top-k search by distributed histogram selection.

All vectors are scored for all queries, in blocks.  The k-th highest score of a
query is located by counting: a histogram over coarse score intervals, summed
over all blocks, shows the interval that holds it; the next, finer histogram
looks into that interval only, until an interval is a single score.  A last pass
keeps the scores at or above it and breaks ties by vector id.

Queries are broadcast in batches of bounded size, and vectors are never
shuffled.  A block reports at most the intervals down to its own k-th score,
because the global k-th score can't lie below that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.store import stored

BLOCK = 2048
#: Most query bytes broadcast at a time.
BATCH_BYTES = 64 << 20
#: Bits that each histogram adds to the score interval.
STEP_BITS = 11
_LEAST = np.iinfo(np.int64).min


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("vector")
        sizes = np.diff(column.offsets.to_numpy())
        for dim in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == dim)
            for at in range(0, len(rows), BLOCK):
                here = pa.array(rows[at:at + BLOCK])
                values = column.take(here).flatten().to_numpy(zero_copy_only=False)
                ids = batch.column("id").take(here).to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "dim": pa.array([dim], pa.int32()), "ids": pa.array([ids], pa.list_(pa.int64())),
                    "vectors": [values.astype("<i8" if np.abs(values).max(initial=0) > 1 << 30 else "<i4").tobytes()]})


def pack_blocks(vectors: DataFrame) -> DataFrame:
    """Pack ``vectors(id, vector)`` of whole numbers into blocks of equal dimension."""
    return vectors.mapInArrow(_packed, "dim int, ids array<long>, vectors binary")


def _matrix(content: bytes, n: int, dim: int) -> np.ndarray:
    return np.frombuffer(content, "<i4" if len(content) == 4 * n * dim else "<i8").reshape(n, dim)


def block_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; floating point is used only where it is exact."""
    top = lambda x: int(np.abs(x).max(initial=0))
    if top(queries) * top(vectors) * max(queries.shape[1], 1) < 1 << 53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _scored(batches: Iterator[pa.RecordBatch]):
    """(query ids, located intervals, vector ids, scores) of each pair of blocks.

    A vector's score with itself is replaced by the least possible number.
    """
    for batch in batches:
        for i in range(batch.num_rows):
            cell = lambda name: batch.column(name)[i]
            dim, edges = cell("dim").as_py(), cell("edges")
            q, ids = cell("query_ids").values.to_numpy(), cell("ids").values.to_numpy()
            scores = block_scores(_matrix(cell("queries").as_py(), len(q), dim), _matrix(cell("vectors").as_py(), len(ids), dim))
            scores[q[:, None] == ids[None, :]] = _LEAST
            yield q, edges.values.to_numpy()[:, None] if edges.is_valid else None, ids, scores


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    if scores.shape[1] <= k:
        return scores.min(axis=1, initial=np.iinfo(np.int64).max)
    return np.partition(scores, -k, axis=1)[:, -k]


def _histogram(k: int, shift: int, above: int):
    """Counts per query and interval of 2^shift, within the located interval of 2^above."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q, edges, _, scores in _scored(batches):
            if edges is not None:
                scores[scores >> above != edges] = _LEAST
            at, column = np.nonzero((scores >= _kth(scores, k)[:, None]) & (scores != _LEAST))
            bins = scores[at, column] >> shift
            order = np.lexsort((bins, at))
            at, bins = at[order], bins[order]
            first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (bins[1:] != bins[:-1]))[:len(at)])
            yield pa.RecordBatch.from_pydict({
                "query_id": q[at[first]], "bin": bins[first], "n": np.diff(np.append(first, len(at)))})
    return run


def _select(k: int):
    """Scores at or above each query's k-th; of a block's ties at it, the k smallest ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q, edges, ids, scores in _scored(batches):
            by_id = np.argsort(ids, kind="stable")
            ids, scores = ids[by_id], scores[:, by_id]
            ties = scores == edges
            wanted = (scores > edges) | (ties & (np.cumsum(ties, axis=1) <= k))
            at, column = np.nonzero(wanted & (scores != _LEAST))
            yield pa.RecordBatch.from_pydict({"query_id": q[at], "vec_id": ids[column], "score": scores[at, column]})
    return run


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null if any component is null or not finite.

    An error if a scaled component doesn't fit in 63 bits.
    """
    wide = F.transform(vector, lambda x: x.cast("double") * float(scale))
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    too_large = F.raise_error(F.lit("a vector component is too large to become a whole number")).cast("long")
    return F.when(fine, F.transform(wide, lambda x: F.when(F.abs(x) < 9e18, F.floor(x)).otherwise(too_large)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    ``vectors`` has id and vector, an array of whole numbers; ``is_query`` says
    which rows are queries too.  Returns query_id, rank (from 1), vec_id and
    score; a query with fewer than k others gets them all.  Ties go to the
    smaller id.  Vectors that are null take no part, and vectors of another
    dimension are not compared.  Ids are expected to be unique.  Scores must fit
    in 64 bits.
    """
    vectors = vectors.select("id", "vector").where("id is not null and vector is not null")
    blocks = stored(pack_blocks(vectors), "vector-blocks")
    packed = stored(pack_blocks(vectors.where(is_query)).withColumn("block", F.monotonically_increasing_id()), "query-blocks")
    packed = packed.select("dim", "block", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    most = vectors.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.max(F.size("vector"))).first()
    bits = max(1, int((most[0] or 1) ** 2 * (most[1] or 1)).bit_length())

    size = F.octet_length("queries") + 16 * F.size("query_ids")
    before = F.sum(size).over(Window.orderBy("block"))
    batches = packed.select("block", F.floor(before / BATCH_BYTES).alias("batch"))
    packed = stored(packed.join(F.broadcast(batches), "block"), "query-batches")
    numbers = [row["batch"] for row in packed.select("batch").distinct().orderBy("batch").collect()]
    places = packed.select("block", F.posexplode("query_ids").alias("place", "query_id"))

    def scan(queries: DataFrame, task, schema: str) -> DataFrame:
        parts = [blocks.join(F.broadcast(queries.where(F.col("batch") == b)), "dim").mapInArrow(task, schema) for b in numbers]
        return reduce(DataFrame.union, parts) if parts else vectors.sparkSession.createDataFrame([], schema)

    edges, shift, queries = None, bits, packed.withColumn("edges", F.lit(None).cast("array<long>"))
    while shift > 0:
        above, shift = shift, max(0, shift - STEP_BITS)
        counts = scan(queries, _histogram(k, shift, above), "query_id long, bin long, n long").groupBy(
            "query_id", "bin").agg(F.sum("n").alias("n"))
        if edges is not None:
            counts = counts.join(edges.select("query_id", "higher"), "query_id")
        else:
            counts = counts.withColumn("higher", F.lit(0).cast("long"))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        found = counts.withColumn("upto", F.col("higher") + F.sum("n").over(down))
        # The interval in which the count reaches k, or the lowest one if it never does.
        reached = F.struct((F.col("upto") >= k).alias("full"), F.when(F.col("upto") >= k, F.col("bin")).otherwise(-F.col("bin")))
        edges = stored(found.groupBy("query_id").agg(
            F.max_by(F.struct("bin", (F.col("upto") - F.col("n")).alias("higher")), reached).alias("e")).select(
                "query_id", "e.bin", "e.higher"), "score-edges")
        held = places.join(edges, "query_id", "left").groupBy("block").agg(F.transform(
            F.sort_array(F.collect_list(F.struct("place", F.coalesce("bin", F.lit(0)).alias("bin")))), lambda x: x["bin"]).alias("edges"))
        queries = stored(packed.join(held, "block"), "located-queries")
    best = scan(queries, _select(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
