"""Directly addressable codes: a compact number sequence with access to any entry.

Each number is cut into chunks of eight bits, lowest first.  Level k holds the
k-th chunk of every number that has one, and a bitmap that tells which of them
go on to level k + 1.  The place of a number's next chunk is the count of set
bits before it.  A directory of counts, one per 512 bits, gives that with a look
at one short stretch of the bitmap, so no block has to be decoded to reach a
number.

Layout, little-endian: ``DAC1``, the number of levels (uint32), then per level
its length (uint64), the directory (uint64 each), the bitmap and the chunks.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"DAC1"
STRETCH = 512


def encode(numbers: np.ndarray) -> bytes:
    """Encode unsigned numbers below 2^64."""
    rest = np.asarray(numbers, dtype=np.uint64 if len(numbers) and int(numbers.max()) >> 32 else np.uint32)
    levels = []
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), STRETCH), dtype=np.uint64) if len(more) else np.zeros(0, np.uint64)
        before = np.cumsum(counts, dtype=np.uint64) - counts
        levels.append(b"".join([np.uint64(len(rest)).tobytes(), before.tobytes(), bits.tobytes(),
                                (rest & 255).astype(np.uint8).tobytes()]))
        rest = rest[more] >> 8
    return MAGIC + np.uint32(len(levels)).tobytes() + b"".join(levels)


class Codes:
    """Read-only view of an encoded sequence; numbers are decoded on access."""

    def __init__(self, content: bytes | memoryview):
        if bytes(content[:4]) != MAGIC:
            raise ValueError("not a sequence of directly addressable codes")
        self.levels = []
        at = 8
        for _ in range(int(np.frombuffer(content, np.uint32, 1, 4)[0])):
            n = int(np.frombuffer(content, np.uint64, 1, at)[0])
            stretches, width = -(-n // STRETCH), -(-n // 8)
            before = np.frombuffer(content, np.uint64, stretches, at + 8)
            at += 8 + 8 * stretches
            bits = np.frombuffer(content, np.uint8, width, at)
            chunks = np.frombuffer(content, np.uint8, n, at + width)
            at += width + n
            self.levels.append((before, bits, chunks))

    def __len__(self) -> int:
        return len(self.levels[0][2])

    def __getitem__(self, i: int) -> int:
        """The i-th number, from one chunk per level."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (before, bits, chunks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            first = i // STRETCH * STRETCH
            i = int(before[i // STRETCH]) + int(
                np.unpackbits(bits[first >> 3:(i >> 3) + 1], bitorder="little")[:i - first].sum())
        return value

    def slice(self, lo: int, hi: int) -> np.ndarray:
        """The numbers lo to hi - 1: one contiguous run of each level."""
        out = np.zeros(max(hi - lo, 0), dtype=np.uint64)
        at = np.arange(len(out))
        for level, (before, bits, chunks) in enumerate(self.levels):
            if lo >= hi:
                break
            out[at] |= chunks[lo:hi].astype(np.uint64) << np.uint64(8 * level)
            first = lo // STRETCH * STRETCH
            flags = np.unpackbits(bits[first >> 3:(hi + 7) >> 3], bitorder="little")
            start = int(before[lo // STRETCH]) + int(flags[:lo - first].sum())
            at = at[flags[lo - first:hi - first].astype(bool)]
            lo, hi = start, start + len(at)
        return out
