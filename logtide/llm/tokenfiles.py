"""Token ids of a corpus in binary files with access to any token.

Documents are put in ascending order of doc_id and tokenised.  Each document
ends with an end id.  Every file holds a run of consecutive documents: their ids
and lengths, and all their token ids as directly addressable codes
(``logtide.llm.codes``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm import codes
from logtide.llm.files import make_folder, write_file
from logtide.llm.words import IS_SPACE, SLICE_BYTES, distinct_spans, joined_spans, text_slices

FILE_TOKENS = 4_000_000
END_ID = 0
#: Bytes of distinct pieces that are handed to the tokenizer as one string.
STRING_BYTES = 1 << 14
#: Strings tokenised at a time.
STRINGS = 32
#: Pieces, and token ids of pieces, that a worker remembers from one slice to the next.
KNOWN_PIECES, KNOWN_IDS = 1 << 19, 1 << 22

_WORKER: dict = {}


def _closed(data: np.ndarray) -> np.ndarray:
    """True for bytes after which white space starts a new token for certain.

    That leaves out white space, the ASCII control characters that some patterns
    count as white space, and bytes that may end a non-ASCII white-space character.
    """
    closed = ~IS_SPACE[data] & ~((data >= 0x1C) & (data < 0x20))
    closed[1:] &= data[:-1] != 0xC2
    closed[2:] &= ~np.isin(data[:-2], (0xE1, 0xE2, 0xE3))
    return closed


def piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into white space followed by other characters.

    Byte-level tokenizers split a text wherever white space follows another
    character, so these pieces can be tokenised apart.
    """
    cut = IS_SPACE[data]
    cut[1:] &= _closed(data)[:-1]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data))


class PieceEncoder:
    """Token ids of whole texts; each distinct piece is tokenised once and then remembered.

    The new pieces of a slice are joined into longer strings.  They are told apart
    again by the number of bytes that each token stands for.  What is remembered
    has a fixed bound; beyond it, the worker starts afresh with the next slice.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.widths = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.widths[i] = len(token)  # byte-level vocabularies write each byte as one character
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.widths[i] = len(token.content.encode("utf-8"))
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.pool, self.first = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _learn(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The place of each of the consecutive, distinct pieces; new ones are tokenised."""
        if len(self.places) > KNOWN_PIECES or len(self.pool) > KNOWN_IDS:
            self._forget()
        raw, at, known = data.tobytes(), begins.tolist(), len(self.places)
        places = np.array([self.places.setdefault(raw[a:b], len(self.places)) for a, b in zip(at[:-1], at[1:])])
        new = places >= known
        if new.any():
            ids, ends = self._tokenize(*joined_spans(data, begins[:-1][new], begins[1:][new]))
            self.first = np.append(self.first, ends[1:] + len(self.pool))
            self.pool = np.append(self.pool, ids)
        return places

    def _tokenize(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of consecutive pieces, and where each piece's ids begin and end."""
        # Elsewhere the tokenizer might merge the end of a piece with the next one.
        apart = IS_SPACE[data[begins[1:-1]]] & _closed(data)[begins[1:-1] - 1]
        alone = np.flatnonzero(~apart) + 1
        full = np.searchsorted(begins, np.arange(0, begins[-1], STRING_BYTES))
        cuts = np.unique(np.concatenate([[0, len(begins) - 1], alone, full]))
        raw, at = data.tobytes(), begins[cuts].tolist()
        strings = [raw[a:b].decode("utf-8") for a, b in zip(at[:-1], at[1:])]
        ids = np.concatenate([
            np.array(x.ids, dtype=np.uint32) for i in range(0, len(strings), STRINGS)
            for x in self.tokenizer.encode_batch_fast(strings[i:i + STRINGS], add_special_tokens=False)])
        reached = np.append(0, np.cumsum(self.widths[ids]))
        if reached[-1] != len(data):
            raise ValueError("the tokenizer does not keep every byte of a text")
        return ids, np.searchsorted(reached, begins)

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For slices of the column: all token ids, and the number of ids of each text."""
        for _, _, data, offsets in text_slices(column, 4 * SLICE_BYTES):
            if not len(data):
                yield np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
                continue
            starts, ends = piece_spans(data, offsets)
            distinct, begins, which = distinct_spans(data, starts, ends)
            places = self._learn(distinct, begins)[which]
            first, lengths = self.first[places], self.first[places + 1] - self.first[places]
            total = np.append(0, np.cumsum(lengths))
            ids = self.pool[np.repeat(first - total[:-1], lengths) + np.arange(total[-1])]
            yield ids, np.diff(total[np.searchsorted(starts, offsets)])


def _encoder(path: str) -> PieceEncoder:
    if path not in _WORKER:
        _WORKER[path] = PieceEncoder(path)
    return _WORKER[path]


def pack_file(doc_ids: np.ndarray, known: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: number of documents, their ids, whether each id is known, lengths, codes."""
    return b"".join([np.uint64(len(doc_ids)).tobytes(), doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes(),
                     known.astype(np.uint8).tobytes(), codes.encode(ids)])


def open_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, codes.Codes]:
    """(doc_ids, known, lengths, codes) of one file."""
    n = int(np.frombuffer(content, "<u8", 1)[0])
    doc_ids, lengths = np.frombuffer(content, "<i8", n, 8), np.frombuffer(content, "<i8", n, 8 + 8 * n)
    known = np.frombuffer(content, np.uint8, n, 8 + 16 * n).astype(bool)
    return doc_ids, known, lengths, codes.Codes(memoryview(content)[8 + 17 * n:])


def _write(folder: str, tokenizer_path: str, end_id: int, file_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        part, number = TaskContext.get().partitionId(), 0
        waiting: list[tuple] = []

        def flush() -> pa.RecordBatch:
            doc_ids, known, lengths, ids = (np.concatenate(x) for x in zip(*waiting))
            name = f"tokens-{part:06d}-{number:06d}.dac"
            write_file(folder, name, pack_file(doc_ids, known, lengths, ids))
            waiting.clear()
            return pa.RecordBatch.from_pydict({"file": [name], "n_docs": [len(doc_ids)], "n_tokens": [len(ids)]})

        for batch in batches:
            column = batch.column("doc_id").cast(pa.int64())
            known, doc_ids = np.asarray(column.is_valid()), column.fill_null(0).to_numpy()
            row = 0
            for ids, lengths in encoder.encode(batch.column("text")):
                here = slice(row, row + len(lengths))
                row += len(lengths)
                waiting.append((doc_ids[here], known[here], lengths + 1, np.insert(ids, np.cumsum(lengths), end_id)))
                if sum(len(x[3]) for x in waiting) >= file_tokens:
                    yield flush()
                    number += 1
        if waiting:
            yield flush()
    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID,
                 file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` into files below ``folder``, in doc_id order.

    Returns the plan of one row per file (file, n_docs, n_tokens); the files are
    written when it runs.  A null text counts as empty and gives only the end
    id.  Documents without a doc_id come first.  Without documents there are no
    files.  Other columns are ignored.
    """
    make_folder(folder)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(_write(folder, tokenizer_path, end_id, file_tokens),
                              "file string, n_docs long, n_tokens long")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            doc_ids, known, lengths, tokens = open_file(content.as_py())
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(tokens.slice(end - n, end).astype("<u4").tobytes())
                    for end, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path.as_py().rsplit("/", 1)[-1]] * len(ends)), pa.array(doc_ids, mask=~known),
                 pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                ["file", "doc_id", "offset", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, over all files.
    ``ids_crc32`` is the unsigned CRC-32 of the document's ids as little-endian
    unsigned 32-bit numbers.  ``files`` is the stored result of ``write_tokens``.
    """
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    found = spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(
        _read, "file string, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(bases), "file").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
