"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A word is a longest run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
All functions work on whole texts.  They go through an Arrow column in slices
of a few megabytes, so memory is bounded by the slice or by the longest single
text, whichever is larger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Odd factors of the two lanes of a span's hash, and masks that keep the first 0 to 8 bytes of a number.
_LANES = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
#: Longer spans are hashed one by one.
LONG = 512


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, last row + 1, bytes, row offsets).

    The bytes are those of all texts of the slice, one after the other; a null
    counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, side="right")) - 1)
        hi = min(hi, n)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte start and end of every word; a word never spans two texts."""
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    inside = ~IS_SPACE[data]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[firsts] = inside[firsts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = firsts[firsts > 0] - 1
    closes[lasts] = inside[lasts]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def _eights(data: np.ndarray) -> np.ndarray:
    """At each place of ``data``, the eight bytes from there on as one number."""
    padded = np.append(data, np.zeros(8, dtype=np.uint8))
    return np.ndarray(len(data), dtype="<u8", buffer=padded.data, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes; ``lower`` treats A-Z as a-z.

    Eight bytes at a time are scrambled into two lanes.  A polynomial would be as
    fast, but texts with equal polynomials are easy to write.
    """
    data = _LOWER[data] if lower else data
    widths, eights = ends - starts, _eights(data)
    a, b = mix(widths.astype(np.uint64) + _LANES[0]), mix(widths.astype(np.uint64) + _LANES[1])
    at = np.flatnonzero((widths > 0) & (widths <= LONG))
    for k in range(0, LONG, 8):
        if k:
            at = at[widths[at] > k]
        if not len(at):
            break
        part = eights[starts[at] + k] & _FIRST[np.minimum(widths[at] - k, 8)]
        a[at], b[at] = mix(a[at] * _LANES[0] ^ part), mix(b[at] * _LANES[1] + part)
    out = mix(a + mix(b))
    for i in np.flatnonzero(widths > LONG).tolist():
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return out


def same_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, others: np.ndarray) -> bool:
    """Whether each span has the same bytes as that of equal width at ``others``."""
    widths, eights = ends - starts, _eights(data)
    at = np.flatnonzero((starts != others) & (widths <= LONG))
    for k in range(0, LONG, 8):
        at = at[widths[at] > k]
        if not len(at):
            break
        if ((eights[starts[at] + k] ^ eights[others[at] + k]) & _FIRST[np.minimum(widths[at] - k, 8)]).any():
            return False
    return all(np.array_equal(data[starts[i]:ends[i]], data[others[i]:others[i] + widths[i]])
               for i in np.flatnonzero((starts != others) & (widths > LONG)).tolist())


def joined_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans, one after the other: (bytes, where each begins and the end)."""
    sizes = ends - starts
    begins = np.append(0, np.cumsum(sizes))
    return data[np.repeat(starts - begins[:-1], sizes) + np.arange(begins[-1])], begins


def distinct_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct spans, one after the other: (bytes, where each begins and the end, each span's place)."""
    _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    example = first[which]
    same = np.array_equal((ends - starts)[example], ends - starts) and same_spans(data, starts, ends, starts[example])
    if not same:  # unlike spans with equal hashes
        places: dict[bytes, int] = {}
        which = np.array([places.setdefault(data[a:b].tobytes(), len(places)) for a, b in zip(starts, ends)])
        first = np.unique(which, return_index=True)[1]
    return *joined_spans(data, starts[first], ends[first]), which


def rows_of(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the first span of each text, and after the last: len(offsets) values."""
    return np.searchsorted(starts, offsets, side="left")


def word_counts(column: pa.Array) -> np.ndarray:
    """Number of words of each text of a column (0 for null)."""
    out = np.zeros(len(column), dtype=np.int64)
    for lo, hi, data, offsets in text_slices(column):
        starts, _ = word_spans(data, offsets)
        out[lo:hi] = np.diff(rows_of(starts, offsets))
    return out
