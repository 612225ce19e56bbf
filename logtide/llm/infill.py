"""Fill-in-the-middle examples, made and undone by rotating blocks in place.

A text is cut into a prefix, a middle and a suffix at line ends.  Markers are
put before the parts, and the parts change places within the same buffer: two
neighbouring blocks swap when each is reversed and then both together.  The same
rotations the other way round, without the markers, restore the text exactly.

Forms, with the markers ``<P>``, ``<S>`` and ``<M>``:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PREFIX, SUFFIX, MIDDLE = MARKERS = b"<P>", b"<S>", b"<M>"


class Example(NamedTuple):
    """One rearranged text; the sizes count characters and are None for plain texts."""
    n_lines: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


def reverse(buffer: bytearray, lo: int, hi: int) -> None:
    """Reverse the bytes lo to hi - 1 where they are."""
    view, half = np.frombuffer(buffer, dtype=np.uint8), (hi - lo) // 2
    first = view[lo:lo + half].copy()
    view[lo:lo + half] = view[hi - half:hi][::-1]
    view[hi - half:hi] = first[::-1]


def swap_blocks(buffer: bytearray, lo: int, middle: int, hi: int) -> None:
    """Exchange the neighbouring blocks lo to middle - 1 and middle to hi - 1."""
    reverse(buffer, lo, middle)
    reverse(buffer, middle, hi)
    reverse(buffer, lo, hi)


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def rearrange(text: bytes, key: str, rate: int = 100, suffix_first: int = 50) -> Example:
    """Rearrange one text in UTF-8; ``key`` alone decides on the cuts and the form.

    Of 100 texts, about ``rate`` are rearranged, and ``suffix_first`` of 100 such
    texts put the suffix first.  A text that is empty or holds a marker stays plain.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    ends = np.flatnonzero(data == 10) + 1
    ends = np.concatenate([[0], ends, [len(text)] if len(text) and data[-1] != 10 else []]).astype(np.int64)
    n = len(ends) - 1
    draws = np.frombuffer(hashlib.sha256(key.encode()).digest(), dtype=">u4", count=4).tolist()
    if not text or any(marker in text for marker in MARKERS) or draws[2] % 100 >= rate:
        return Example(n, "plain", None, None, text)
    a, b = (int(ends[x]) for x in sorted(draw % (n + 1) for draw in draws[:2]))
    buffer = bytearray(text)
    buffer[b:b], buffer[a:a] = SUFFIX, MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = a + 3, b + 6
    swap_blocks(buffer, middle, suffix, len(buffer))
    form = "psm"
    if draws[3] % 100 < suffix_first:
        form = "spm"
        swap_blocks(buffer, 0, middle, middle + len(buffer) - suffix)
    return Example(n, form, _characters(data[:a]), _characters(data[a:b]), bytes(buffer))


def restore(output: bytes, form: str) -> bytes:
    """The text that was rearranged to ``output``."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "spm":
        swap_blocks(buffer, 0, buffer.index(PREFIX), buffer.index(MIDDLE))
    swap_blocks(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    for marker in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(marker)
        del buffer[at:at + len(marker)]
    return bytes(buffer)


def _rearranged(seed: int, rate: int, suffix_first: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rearrange((text.as_py() or "").encode(), f"{seed}:{doc_id}", rate, suffix_first)
                     for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))]
            n, form, prefix, middle, output = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                 pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])
    return run


def infill_examples(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """A fill-in-the-middle example of every whole text of ``docs(doc_id, text)``.

    Returns doc_id, n_lines, form, prefix_chars, middle_chars and output.  The cuts
    depend on doc_id and seed only, so repeated rows give repeated examples.  A
    null text counts as empty and stays plain.  Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _rearranged(seed, rate, suffix_first),
        "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, output string")


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [restore(output.as_py().encode(), form)
                 for output, form in zip(batch.column("output"), batch.column("form").to_pylist())]
        yield batch.append_column("text", pa.array(texts, pa.binary()).cast(pa.string()))


def restore_texts(examples: DataFrame) -> DataFrame:
    """``examples`` with ``text``, rebuilt from their columns ``output`` and ``form`` alone."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in examples.schema.fields)
    return examples.mapInArrow(_restored, f"{columns}, text string")
