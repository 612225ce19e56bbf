"""Mix sources to target weights with Pareto order sampling.

Each source gets a target number of words.  A target above the source's own
size first takes whole copies of every document.  The rest is drawn without
replacement and with unequal probabilities: a document's chance grows with its
number of words, so that long documents, which hold most of the words, are not
left to luck.  Documents whose chance reaches one are taken for certain.  The others are
ranked by their random odds divided by the odds of being included, and taken in
that order until the words still missing are filled.  The draw depends on the
document id and the seed only, so reruns agree whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.store import stored
from logtide.llm.words import word_counts

#: Sources up to which the plan is broadcast to the documents; beyond that they are joined by source.
BROADCAST_SOURCES = 200_000
#: Most copies of a document that a mix may hold.
MOST_COPIES = 3
SEED = 20240304
#: Share of a source's missing words that may be left to the last document, and most cuts to get there.
GAP, MOST_CUTS = 0.002, 6


def _sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), batch.column("source").cast(pa.string()),
             pa.array(word_counts(batch.column("text")))], ["doc_id", "source", "size"])


def _with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("words", pa.array(word_counts(batch.column("doc").field("text"))))


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) with the number of words of each whole text; 0 for null."""
    return docs.select("doc_id", "source", "text").mapInArrow(_sized, "doc_id long, source string, size long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, n_docs, target) from ``sizes(source, size)``.

    Sources in code point order, null last, take the weights in turn.  They
    share all words by weight; a target stops at ``MOST_COPIES`` times its
    source's size, and what it leaves is shared again among the others.  That
    ends at one level: each target is the lesser of its limit and level times
    weight.  Sorted by limit per weight, the level is the highest that any
    source sees when those before it are at their limits.

    Works on one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(MOST_COPIES)
    sources = sources.withColumn("weight", turn)
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    shared = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return sources.withColumn("seen", F.try_divide(left, shared)).withColumn("level", F.max("seen").over(everything)).select(
        "source", "source_size", "n_docs", F.least(limit, F.col("level") * F.col("weight")).alias("target"))


def _draw(doc_id: Column, seed: int) -> Column:
    """A uniform number in (0, 1) that depends on the document id and the seed only."""
    return (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)


def _chance(size: Column, per_word: Column) -> Column:
    """Probability of including a document; one without words counts as one word."""
    return F.least(F.greatest(size, F.lit(1)) * per_word, F.lit(1.0))


def _rank(draw: Column, chance: Column) -> Column:
    """Pareto rank: random odds over inclusion odds; the smallest are taken first."""
    return F.try_divide(draw * (1 - chance), (1 - draw) * chance)


def inclusion_rates(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """(source, per_word): the chance per word that is expected to give each source its missing words.

    ``wanted`` has source as ``s``, and missing.  Documents above some size are
    certain.  From the largest size down, the first at which the rate leaves no
    smaller document above certainty is that size.  Works on one row per source
    and distinct size.
    """
    counts = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    counts = counts.join(wanted, counts["source"].eqNullSafe(wanted["s"])).select("s", "size", "n", "missing")
    down = Window.partitionBy("s").orderBy(F.desc("size"))
    larger = F.coalesce(F.sum(F.col("size") * F.col("n")).over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    squares = F.sum(F.col("size").cast("double") * F.col("size") * F.col("n")).over(
        down.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rates = counts.withColumn("per_word", F.try_divide(F.col("missing") - larger, squares))
    fits = F.col("per_word") * F.col("size") <= 1 + 1e-9
    return rates.where(fits & (F.col("per_word") >= 0)).groupBy("s").agg(F.max_by("per_word", "size").alias("per_word")).select(
        F.col("s").alias("r"), "per_word")


def _cut(drawn: DataFrame) -> DataFrame:
    """Per source (as ``c``), how far its missing words reach in rank order: last_rank, most, gap.

    Documents with more words than are missing (``most``) are left out.  ``gap`` counts the
    words that stay missing.  The cut is found in two steps, so no task gets more
    than about the square root of a source's documents: word totals of equal
    intervals of the rank locate the interval in which the missing words run out,
    and only that interval is sorted.
    """
    drawn = drawn.where("size <= missing")
    parts = drawn.groupBy("source", "part", "missing").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
    cut = parts.withColumn("before", upto - F.col("words")).where("before <= missing").groupBy("source").agg(
        F.max_by(F.struct("part", "before"), "part").alias("cut"))
    cut = cut.select(F.col("source").alias("c"), F.col("cut.part").alias("edge"), "cut.before")
    edge = drawn.join(cut, drawn["source"].eqNullSafe(cut["c"]) & (F.col("part") == F.col("edge")))
    within = Window.partitionBy("source").orderBy("rank", "size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    filled = edge.withColumn("filled", F.col("before") + F.sum("size").over(within))
    fits = F.col("filled") <= F.col("missing")
    return filled.groupBy(F.col("source").alias("c")).agg(
        # Without a document that fits, everything ranked before this interval is taken.
        F.coalesce(F.max(F.when(fits, F.col("rank"))), F.min("rank") * (1 - 1e-15)).alias("last_rank"),
        F.first("missing").alias("most"),
        (F.first("missing") - F.coalesce(F.max(F.when(fits, F.col("filled"))), F.first("before"))).alias("gap"))


def _taken(rank: Column, size: Column) -> Column:
    return F.exists("cuts", lambda cut: (rank <= cut["last_rank"]) & (size <= cut["most"]))


def source_plan(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = SEED) -> DataFrame:
    """How many copies a document gets, as one row per source.

    Returns source, source_size, target, copies (whole copies of every
    document), per_word (chance of one more, for each word), cuts (a document with at most
    ``most`` words and a Pareto rank up to ``last_rank`` gets one more) and filler_id (the
    one further document whose size comes nearest to the words then missing; null
    when none helps).

    Usually one cut fills a source.  Where a long document didn't fit and left a
    gap, documents that fit into the gap fill it in the same order.
    """
    targets = source_targets(sizes, weights)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # Rounding errors of the level must not turn a full copy into a near-certain draw.
    copies = F.floor(rate + 1e-9)
    targets = stored(targets.withColumn("copies", copies).withColumn(
        "missing", F.when(rate - copies > 1e-9, F.col("target") - copies * F.col("source_size"))), "source-targets")
    wanted = targets.where("missing > 0").select(F.col("source").alias("s"), "n_docs", "missing")
    rates = stored(inclusion_rates(sizes, wanted), "inclusion-rates")
    wanted = wanted.join(rates, wanted["s"].eqNullSafe(rates["r"])).drop("r")
    chance = _chance(F.col("size"), F.col("per_word"))
    ranked = sizes.join(wanted, sizes["source"].eqNullSafe(wanted["s"])).withColumn("rank", _rank(_draw(F.col("doc_id"), seed), chance))
    place = F.floor(F.col("rank") / (1 + F.col("rank")) * F.ceil(F.sqrt("n_docs")))
    drawn = ranked.select("doc_id", "source", "size", "missing", "rank", F.when(chance < 1, place).otherwise(-1).alias("part"))

    steps = [stored(_cut(drawn), "mix-cuts")]
    while len(steps) < MOST_CUTS and not (wide := steps[-1].where(F.col("gap") > GAP * F.col("most"))).isEmpty():
        again = drawn.drop("missing").join(wide, drawn["source"].eqNullSafe(wide["c"])).where(F.col("rank") > F.col("last_rank"))
        steps.append(stored(_cut(again.withColumn("missing", F.col("gap")).drop("c", "last_rank", "most", "gap")), "mix-cuts"))
    cuts = reduce(DataFrame.union, steps).groupBy("c").agg(
        F.collect_list(F.struct("last_rank", "most")).alias("cuts"), F.min("gap").alias("gap"))
    cuts = stored(cuts, "mix-cuts")

    error = F.abs(F.col("size") - F.col("gap"))
    rest = drawn.join(cuts, drawn["source"].eqNullSafe(cuts["c"])).where(~_taken(F.col("rank"), F.col("size")) & (error < F.col("gap")))
    fillers = rest.groupBy("source").agg(F.min(F.struct(error, "rank", "doc_id")).alias("best")).select(
        F.col("source").alias("f"), F.col("best.doc_id").alias("filler_id"))
    for found, key in ((cuts, "c"), (fillers, "f"), (rates, "r")):
        targets = targets.join(found, targets["source"].eqNullSafe(found[key]), "left")
    return targets.select("source", "source_size", "target", "copies", "per_word", "cuts", "filler_id")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """How often the mix takes each row of ``docs``: doc, source_size, target, copies.

    ``doc`` holds the row with all its columns.  Needed are doc_id, source and either
    text or, as in ``document_sizes``, size.
    Rows that are taken no time stay, with 0 copies.  Rows with equal ids share
    a draw.
    """
    few = plan.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    if "text" in docs.columns:
        kind = rows.schema["doc"].dataType.simpleString()
        rows = rows.mapInArrow(_with_words, f"doc {kind}, words long")
    else:
        rows = rows.withColumn("words", F.col("doc.size"))
    joined = rows.join(F.broadcast(plan) if few else plan, F.col("doc.source").eqNullSafe(plan["source"]), "left")
    more = _taken(_rank(_draw(F.col("doc.doc_id"), seed), _chance(F.col("words"), F.col("per_word"))), F.col("words")) | (
        F.col("doc.doc_id") == F.col("filler_id"))
    return joined.select("doc", "source_size", "target",
                         (F.col("copies") + F.coalesce(more, F.lit(False)).cast("int")).cast("int").alias("copies"))
