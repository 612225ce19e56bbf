"""Sampled SentencePiece segmentations, and their lossless decoding.

A text can be cut into vocabulary pieces in many ways.  Forward filtering sums
the probability of all ways to reach each character; backward sampling then
walks from the end to the start and draws each piece by its share.  That gives
a segmentation with exactly its probability under the model, so training on
several of them makes a language model robust to how words are split.

Random numbers come from the row's key and the place in the text only: the same
row gives the same segmentation on any cluster.  Characters that the vocabulary
lacks become byte pieces, so decoding always restores the text.

No piece goes on over a space that follows another character, so the lattice
falls apart there.  Each distinct stretch is filtered once, and all its
occurrences in a slice of texts are sampled together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.words import SLICE_BYTES, distinct_spans, mix, text_slices

SPACE = "▁"
#: Log probability of a byte of a character that the vocabulary lacks.
BYTE_SCORE = -10.0
_BASE = np.uint64(0xD6E8FEB86659FD93)
_STEP, _PLACE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_VALUES = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, size=256, dtype=np.uint64)
_WORKER: dict = {}


class PieceModel:
    """Vocabulary of a SentencePiece model file, with a probability for each piece.

    BPE models score a piece by its place in the merge order.  Piece frequencies
    fall off about inversely with that place, which gives the log probability.
    ``sharpness`` raises probabilities to a power: higher values keep closer to
    the most likely segmentation.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.raw: list[bytes] = []
        self.bytes = np.zeros(256, dtype=np.int32)
        scores, known = np.zeros(size), []
        unigram = min((model.get_score(i) for i in range(size)), default=0) > -100
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.raw.append(b"")
            else:
                self.raw.append(piece.replace(SPACE, " ").encode())
                scores[i] = model.get_score(i)
                known.append(i)
        self.scores = sharpness * (scores if unigram else -np.log(2 - scores))
        self.widths = np.array([len(x) for x in self.raw], dtype=np.int64)
        self.starts = np.cumsum(self.widths) - self.widths
        self.pool = np.frombuffer(b"".join(self.raw), dtype=np.uint8)
        self._index(np.array(known))

    def _index(self, known: np.ndarray) -> None:
        """Sorted hashes of the pieces of each byte length, and a bitmap that rules out most others."""
        hashes = np.zeros(len(known), dtype=np.uint64)
        for k in range(int(self.widths[known].max(initial=0))):
            longer = self.widths[known] > k
            hashes[longer] = hashes[longer] * _BASE + _VALUES[self.pool[self.starts[known[longer]] + k]]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[hashes >> np.uint64(44)] = True
        self.by_width = {}
        for width in np.unique(self.widths[known]).tolist():
            here = np.flatnonzero(self.widths[known] == width)
            here = here[np.argsort(hashes[here])]
            self.by_width[width] = hashes[here], known[here]

    def _matches(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first byte, piece) of every place where a piece fits; ``left``: bytes to the stretch's end."""
        at, hashes = np.arange(len(data)), np.zeros(len(data), dtype=np.uint64)
        starts, pieces = [], []
        for width in range(1, max(self.by_width, default=0) + 1):
            inside = left[at] >= width
            at = at[inside]
            hashes = hashes[inside] * _BASE + _VALUES[data[at + (width - 1)]]
            if width in self.by_width:
                there, ids = self.by_width[width]
                hit = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
                place = np.searchsorted(there, hashes[hit])
                place[place == len(there)] = 0
                hit, place = (x[there[place] == hashes[hit]] for x in (hit, place))
                starts.append(at[hit]), pieces.append(ids[place])
        starts, pieces = np.concatenate(starts), np.concatenate(pieces)
        # Characters without a piece of their own are spelled in bytes.
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        sizes = np.diff(np.append(heads, len(data)))
        size_at = np.zeros(len(data), dtype=np.int64)
        size_at[heads] = sizes
        spelled = np.ones(len(data), dtype=bool)
        spelled[starts[self.widths[pieces] == size_at[starts]]] = False
        odd = np.flatnonzero(np.repeat(spelled[heads], sizes))
        return np.append(starts, odd), np.append(pieces, self.bytes[data[odd]])

    def lattice(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
        """Forward filtering over many stretches of text at once.

        Stretch k covers the bytes from begins[k] to begins[k + 1] and has a node
        before each byte and at its end.  Returns, for the arcs grouped by the
        node they end at: cumulative share within the node, node they start from
        and piece; then each node's first arc.
        """
        sizes = np.diff(begins)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        starts, pieces = self._matches(data, begins[owner + 1] - np.arange(len(data)))
        spelled = self.bytes[data[starts]] == pieces
        owners = owner[starts]
        sources = starts + owners
        ends = sources + self.widths[pieces]
        depth = ends - owners - begins[owners]
        nodes = len(data) + len(sizes)
        order = np.argsort(depth * nodes + ends, kind="stable")
        sources, ends, pieces, depth = sources[order], ends[order], pieces[order], depth[order]
        scores = np.where(spelled[order], BYTE_SCORE, self.scores[pieces])
        heads = np.flatnonzero(np.append(True, ends[1:] != ends[:-1])[:len(ends)])
        members = np.diff(np.append(heads, len(ends)))
        total, shares = np.zeros(nodes), np.empty(len(ends))
        steps = np.searchsorted(depth[heads], np.arange(1, int(depth[-1]) + 2))
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
            if a == b:
                continue
            first, last = heads[a], heads[b - 1] + members[b - 1]
            groups, each = heads[a:b] - first, members[a:b]
            ways = total[sources[first:last]] + scores[first:last]
            top = np.maximum.reduceat(ways, groups)
            weights = np.exp(ways - np.repeat(top, each))
            whole = np.add.reduceat(weights, groups)
            total[ends[heads[a:b]]] = top + np.log(whole)
            shares[first:last] = weights / np.repeat(whole, each)
        shares = np.cumsum(shares)
        shares -= np.repeat(np.append(0, shares[heads[1:] - 1]), members)
        shares[heads + members - 1] = 2.0
        first_arc = np.zeros(nodes, dtype=np.int64)
        first_arc[ends[heads]] = heads
        return shares, sources, pieces, first_arc

    def sample(self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled piece ids of all texts of a slice, and the number of ids of each text."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        cut = data == 32
        cut[1:] &= data[:-1] != 32
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        distinct, begins, which = distinct_spans(data, starts, np.append(starts[1:], len(data)))
        sizes = np.diff(begins)
        shares, sources, pieces, first_arc = self.lattice(distinct, begins)

        text = np.searchsorted(offsets, starts, side="right") - 1
        seeds = mix(keys[text] + (starts - offsets[text]).astype(np.uint64) * _PLACE)
        roots = begins[:-1] + np.arange(len(sizes))
        active, root = np.arange(len(starts)), roots[which]
        at, steps, counts = root + sizes[which], [], np.zeros(len(starts), dtype=np.int64)
        while len(active):
            seeds = seeds + _STEP
            draw = (mix(seeds) >> np.uint64(11)).astype(np.float64) / (1 << 53)
            arc = first_arc[at]
            more = np.flatnonzero(draw >= shares[arc])
            while len(more):
                arc[more] += 1
                more = more[draw[more] >= shares[arc[more]]]
            steps.append((active, pieces[arc]))
            counts[active] += 1
            at = sources[arc]
            on = at > root
            active, at, root, seeds = active[on], at[on], root[on], seeds[on]
        last = np.cumsum(counts)
        out = np.empty(last[-1], dtype=np.int32)
        for step, (who, piece) in enumerate(steps):
            out[last[who] - 1 - step] = piece
        return out, np.diff(np.append(0, last)[np.searchsorted(starts, offsets)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a run of piece ids stands for, the leading space included."""
        widths = self.widths[ids]
        ends = np.cumsum(widths)
        return self.pool[np.repeat(self.starts[ids] - (ends - widths), widths) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


def _model(path: str, sharpness: float) -> PieceModel:
    if (path, sharpness) not in _WORKER:
        _WORKER[path, sharpness] = PieceModel(path, sharpness)
    return _WORKER[path, sharpness]


def _spaced(column: pa.Array) -> pa.Array:
    """Put a space before every non-empty text, as the models expect of a first word."""
    column = pc.fill_null(column, "")
    return pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, ""))


def _encoded(path: str, sharpness: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(path, sharpness)
        for batch in batches:
            keys = mix(batch.column("key").to_numpy().view(np.uint64) + np.uint64(seed))
            for lo, hi, data, offsets in text_slices(_spaced(batch.column("text")), SLICE_BYTES // 2):
                ids, counts = model.sample(data, offsets, keys[lo:hi])
                ends = np.append(0, np.cumsum(counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], ["doc_id", "ids"])
    return run


def sample_pieces(docs: DataFrame, model_path: str, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """A sampled segmentation of every whole text of ``docs(doc_id, text)``: doc_id, ids.

    A null or empty text has no ids.  Rows with equal ids and texts are segmented
    alike; another ``seed`` gives other segmentations.  Other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    return keyed.mapInArrow(_encoded(model_path, sharpness, seed), "doc_id long, ids array<int>")


def _decoded(path: str, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(path, 1.0)
        for batch in batches:
            lists = batch.column(column)
            texts = [None if not x.is_valid else model.decode(x.values.to_numpy())[1:].decode("utf-8") for x in lists]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"])
    return run


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts of ``encoded(doc_id, ids)``: doc_id, text.  Null ids give a null text."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoded(model_path, "ids"), "doc_id long, text string")


def _checked(path: str, sharpness: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(path, sharpness)
        for batch in batches:
            keys = mix(batch.column("key").to_numpy().view(np.uint64) + np.uint64(seed))
            for lo, hi, data, offsets in text_slices(_spaced(batch.column("text")), SLICE_BYTES // 2):
                ids, counts = model.sample(data, offsets, keys[lo:hi])
                ends = np.append(0, np.cumsum(counts))
                back, sizes = np.frombuffer(model.decode(ids), np.uint8), np.append(0, np.cumsum(model.widths[ids]))[ends]
                same = np.array_equal(sizes, offsets) and np.array_equal(back, data)
                restored = [same or back[a:b].tobytes() == data[c:d].tobytes()
                            for a, b, c, d in zip(sizes[:-1], sizes[1:], offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo).cast(pa.int64()), pa.array(counts),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(restored)],
                    ["doc_id", "n_pieces", "ids", "restored"])
    return run


def sample_and_restore(docs: DataFrame, model_path: str, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """``sample_pieces`` with n_pieces and ``restored``: whether decoding gave back the text."""
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    return keyed.mapInArrow(_checked(model_path, sharpness, seed),
                            "doc_id long, n_pieces long, ids array<int>, restored boolean")
