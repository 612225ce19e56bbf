"""Near-duplicate documents by b-bit MinHash.

Each document becomes the set of its distinct word n-grams.  Of every MinHash
only the low bits are kept, packed into a short signature.  Documents that
agree on all minima of a band are candidates.  Counting equal signature
entries, corrected for chance agreement, estimates their similarity, and pairs
that may reach the threshold are confirmed on their full sets.

Documents with equal sets are treated as one.  In each band bucket, every
document is first compared with the bucket's smallest id; that joins nearly all
large groups with work linear in their size.  Only buckets that still hold
several components are then compared in full, in blocks of bounded size that
leave out pairs already in one component, so no link is lost.

A pair at exactly the threshold shares no band with a probability of about
1e-7 at the default settings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import connected_components
from logtide.llm.store import stored
from logtide.llm.words import mix, rows_of, span_hashes, text_slices, word_spans

BANDS, ROWS, BITS = 40, 5, 4
BLOCK = 256
#: Standard errors by which an estimate may miss the threshold and still be checked.
MARGIN = 5.0

_rng = np.random.Generator(np.random.PCG64(7))
_SCALE = _rng.integers(1, 1 << 62, size=(BANDS * ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _rng.integers(0, 1 << 63, size=(BANDS * ROWS, 1), dtype=np.uint64)
_PLACE = _rng.integers(1, 1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"


def shingle_sets(column: pa.Array, size: int = 2) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams, A-Z read as a-z.

    A text with fewer words than ``size`` has its whole word sequence as its
    only shingle; one without words has none.
    """
    for lo, hi, data, offsets in text_slices(column):
        starts, ends = word_spans(data, offsets)
        words, rows = span_hashes(data, starts, ends, lower=True), rows_of(starts, offsets)
        grams = words * _PLACE[0]
        for k in range(1, size):
            grams[:-k] += words[k:] * _PLACE[k]
        grams = mix(grams)
        for first, last in zip(rows[:-1], rows[1:]):
            if last - first >= size:
                yield np.unique(grams[first:last - size + 1])
            elif last > first:
                yield mix((words[first:last] * _PLACE[1:1 + last - first]).sum(keepdims=True, dtype=np.uint64))
            else:
                yield grams[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of one non-empty set."""
    low = None
    for at in range(0, len(shingles), 2048):
        part = (shingles[None, at:at + 2048] * _SCALE + _SHIFT).min(axis=1)
        low = part if low is None else np.minimum(low, part)
    return mix(low)


def pack(low: np.ndarray) -> bytes:
    """Keep the low bits of each value, two values to a byte."""
    kept = (low & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return (kept[0::2] | kept[1::2] << BITS).tobytes()


def unpack(signatures: list[bytes]) -> np.ndarray:
    packed = np.frombuffer(b"".join(signatures), dtype=np.uint8).reshape(len(signatures), -1)
    return np.concatenate([packed & 15, packed >> BITS], axis=1)


def estimated(equal_share: np.ndarray) -> np.ndarray:
    """Similarity estimated from the share of equal entries, without chance agreement."""
    chance = 1 / (1 << BITS)
    return (equal_share - chance) / (1 - chance)


def least_estimate(threshold: float) -> float:
    """The lowest estimate that a pair at the threshold can be expected to show."""
    chance = 1 / (1 << BITS)
    share = threshold + (1 - threshold) * chance
    return threshold - MARGIN * (share * (1 - share) / (BANDS * ROWS)) ** 0.5 / (1 - chance)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signatures, bands = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                if not len(shingles):
                    digests.append(None), signatures.append(None), bands.append(None)
                    continue
                low = minima(shingles)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(pack(low))
                keys = np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    keys = mix(keys * _PLACE[0] + low[k::ROWS])
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "signature", "bands"])
    return run


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Number of common values of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def _confirm_pairs(size: int, percent: int):
    """Keep the pairs whose estimate, then whose full sets reach the threshold."""
    least = least_estimate(percent / 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (unpack(batch.column(c).to_pylist()) for c in ("signature_a", "signature_b"))
            batch = batch.filter(pa.array(estimated((a == b).mean(axis=1)) >= least))
            keep = []
            for x, y in zip(shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size)):
                both = _shared(x, y)
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _confirm_block(size: int, percent: int):
    """Links between members of different components within one block pair of a bucket.

    A pair that shares several bands is looked at in the first of them only.
    """
    least = least_estimate(percent / 100)

    def run(block: pa.Table) -> pa.Table:
        ids, component, side = (block.column(c).to_numpy() for c in ("id", "component", "side"))
        bands = np.array(block.column("bands").to_pylist(), dtype=np.int64)
        key = block.column("key")[0].as_py()
        place = int(np.flatnonzero(bands[0] == key)[0])
        signatures = unpack(block.column("signature").to_pylist())
        two_sided = side.min() != side.max()
        pairs = []
        for i in range(len(ids)):
            others = np.arange(i + 1, len(ids))
            fit = component[others] != component[i]
            if two_sided:
                fit &= side[others] != side[i]
            others = others[fit]
            others = others[estimated((signatures[others] == signatures[i]).mean(axis=1)) >= least]
            others = others[~(bands[others, :place] == bands[i, :place]).any(axis=1)]
            pairs.append(others)
        wanted = np.unique(np.concatenate([np.flatnonzero([len(p) for p in pairs]), *pairs]).astype(np.int64))
        a, b = [], []
        if len(wanted):
            texts = block.column("text").combine_chunks().take(pa.array(wanted))
            sets = dict(zip(wanted.tolist(), shingle_sets(texts, size)))
            for i, others in enumerate(pairs):
                for j in others.tolist():
                    both = _shared(sets[i], sets[j])
                    if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                        a.append(ids[i]), b.append(ids[j])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _unresolved(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, dealt to pairs of blocks.

    Members in the component of the bucket's smallest id form the inner blocks,
    all others the outer blocks.  Inner blocks are paired with outer blocks only.
    """
    placed = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    first = components.select(F.col("id").alias("center"), F.col("component").alias("first"))
    placed = placed.join(first, "center", "left").withColumn("first", F.coalesce("first", "center"))
    inner = F.col("component") == F.col("first")
    mixed = placed.groupBy("key").agg(
        F.count_if(inner).alias("n_in"), F.count_if(~inner).alias("n_out")).where("n_out > 0")
    n_in, n_out = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("n_in", "n_out"))
    spread = F.xxhash64("id")
    block = F.when(inner, F.pmod(spread, n_in)).otherwise(n_in + F.pmod(spread, n_out)).cast("int")
    dealt = placed.join(mixed, "key").select(
        "key", "id", "component", block.alias("block"), inner.alias("inner"), n_in.alias("p"), n_out.alias("q"),
        (F.col("n_in") + F.col("n_out") <= BLOCK).alias("whole"))
    partner = F.when(F.col("whole"), F.array(F.lit(0))).when(
        F.col("inner"), F.expr("sequence(p, p + q - 1)")).otherwise(F.expr("sequence(0, p + q - 1)"))
    return dealt.withColumn("partner", F.explode(partner)).select(
        "key", "id", "component",
        F.when(F.col("whole"), 0).otherwise(F.least("block", "partner")).alias("low"),
        F.when(F.col("whole"), 0).otherwise(F.greatest("block", "partner")).alias("high"),
        F.when(F.col("whole"), 0).otherwise(F.col("block")).alias("side"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs(doc_id, text)`` whose shingle sets overlap enough.

    Two documents are linked when their common shingles are at least
    ``percent`` in a hundred of all their shingles.  Returns one row per input
    row: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, itself included) and kept (doc_id = component_id).

    A document without text or words has no shingle, is linked with nothing and
    keeps its own id.  One without a doc_id takes part in no group and has a
    null component.  Ids are expected to be unique; repeated rows give repeated
    results.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketch(shingle_words), SKETCH), "sketches")
    usable = sketches.where("doc_id is not null and digest is not null")
    least = stored(usable.groupBy("digest").agg(F.min("doc_id").alias("id")), "distinct-sets")
    distinct = usable.select("digest", F.col("doc_id").alias("id"), "signature", "bands").join(
        least, ["digest", "id"]).dropDuplicates(["id"])

    keys = distinct.select("id", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("id").alias("center"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(keys.join(buckets, "key"), "band-members")
    candidates = members.select("id").distinct()
    sketched = distinct.select("id", "signature", "bands").join(candidates, "id")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(candidates, "id", "left_semi").dropDuplicates(["id"])
    full = stored(sketched.join(texts, "id"), "candidates")

    side = lambda x: full.select(
        F.col("id").alias(x), F.col("signature").alias(f"signature_{x}"), F.col("text").alias(f"text_{x}"))
    pairs = members.where("id != center").select(F.col("id").alias("a"), F.col("center").alias("b")).distinct()
    links = stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(
        _confirm_pairs(shingle_words, percent), "a long, b long"), "star-links")
    found = stored(connected_components(links), "star-components")

    blocks = _unresolved(members, found).join(full, "id")
    more = blocks.groupBy("key", "low", "high").applyInArrow(_confirm_block(shingle_words, percent), "a long, b long")
    joined = connected_components(
        more.union(found.select(F.col("id").alias("a"), F.col("component").alias("b"))))

    groups = least.join(joined, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
