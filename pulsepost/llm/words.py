"""Split whole Arrow columns of text into words and hash them with numpy.

Words are runs of bytes other than the six ASCII white-space characters. A
word's code is 64 bits wide and depends on its bytes alone, so codes agree
between tasks, executors and runs. Nulls count as empty texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of text hashed at a time, and the most text in one block of rows.
SEGMENT, BLOCK = 1 << 16, 4 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)

_SPACE = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE, np.uint8))


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole result."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (int(salt) + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(256, dtype=np.uint64), 7)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]


def _powers(base: int) -> np.ndarray:
    out = np.full(SEGMENT + 1, base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


# The base is 3 modulo 8, so words that differ in letter order differ in nearly all bits.
_BASE = 0x5851F42D4C957F2B
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with at most ``most`` bytes of text, or a single row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


class Words:
    """The words of a block of texts.

    ``begin`` and ``end`` are byte positions in ``data``; the words of text i
    are those numbered ``bounds[i]`` to ``bounds[i + 1]``, whose bytes lie
    between ``texts[i]`` and ``texts[i + 1]``.
    """

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        texts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        raw = column.buffers()[2] if len(column) else None
        self.data = np.frombuffer(raw, np.uint8)[texts[0] : texts[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
        self.texts = texts - texts[0]
        inside = ~_SPACE[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.texts] = True
        self.begin = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
        self.end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        self.bounds = np.searchsorted(self.begin, self.texts)

    def __len__(self) -> int:
        return len(self.begin)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def codes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit code for each word; ``lower`` ignores the case of A to Z."""
        values, out, at = _LOWER if lower else _BYTE, np.empty(len(self), np.uint64), 0
        while at < len(out):
            first = self.begin[at]
            stop = int(np.searchsorted(self.end, first + SEGMENT, side="right"))
            if stop <= at:  # a single word longer than a segment
                word = self.data[first : self.end[at]].tobytes()
                out[at] = int.from_bytes(hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest(), "little")
                at += 1
                continue
            part = values[self.data[first : self.end[stop - 1]]]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * _UP[: len(part)], out=total[1:])
            begin, end = self.begin[at:stop] - first, self.end[at:stop] - first
            out[at:stop] = (total[end] - total[begin]) * _DOWN[begin]
            at = stop
        return mix(out)


def runs(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for each run of ``length`` consecutive codes, by its first position."""
    n = max(0, len(codes) - length + 1)
    out = codes[:n].copy()
    for k in range(1, length):
        out *= ODD
        out += codes[k : k + n]
    return mix(out, length)
