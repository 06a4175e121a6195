"""Words of UTF-8 text as numpy arrays: where they lie and what they hash to.

Tasks that compare word sequences work on 64-bit word hashes instead of
strings.  A word's hash is a polynomial over its bytes modulo 2**64 at a
random point, so one running sum over a block of text gives the hashes of
all its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 15
"""Bytes hashed at once; the running sums then stay in the processor's cache."""

SLICE = 1 << 19
"""Bytes of text per slice that the operators take from an Arrow batch."""

_U = np.uint64
_rng = np.random.default_rng(20)
_BASE = int(_rng.integers(1 << 62)) * 4 + 5


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base % (1 << 64), np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, BLOCK + 1), _powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)

SPACED = np.ones(256, bool)
"""Bytes of words that are parted by a space or by one of the characters 9 to 13."""
SPACED[[32, *range(9, 14)]] = False

ALPHANUMERIC = np.zeros(256, bool)
"""Bytes of words made of ASCII letters, digits and all characters beyond ASCII."""
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


class Words:
    """The words of consecutive texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are their byte positions in ``data``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED):
        self.data = data
        inside = np.zeros(len(data) + 2, bool)
        np.take(kind, data, out=inside[1:-1], mode="clip")
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
        data = self.data
        if lower:
            data = data + (((data >= 65) & (data <= 90)).view(np.uint8) << 5)
        out, i = np.empty(len(self), np.uint64), 0
        values, sums = np.empty(BLOCK, np.uint64), np.zeros(BLOCK + 1, np.uint64)
        while i < len(out):
            lo = self.starts[i]
            j = int(np.searchsorted(self.ends, lo + BLOCK, "right"))
            if j <= i:
                out[i] = self._long(data, lo, self.ends[i])
                i += 1
                continue
            hi = self.ends[j - 1]
            part = values[: hi - lo]
            np.add(data[lo:hi], _U(1), out=part)
            part *= _UP[: hi - lo]
            np.cumsum(part, out=sums[1 : hi - lo + 1])
            out[i:j] = (sums[self.ends[i:j] - lo] - sums[self.starts[i:j] - lo]) * _DOWN[self.starts[i:j] - lo]
            i = j
        return mix(out)

    @staticmethod
    def _long(data: np.ndarray, lo: int, hi: int) -> np.uint64:
        total = 0
        for at in range(lo, hi, BLOCK):
            part = data[at : min(at + BLOCK, hi)] + _U(1)
            total += int(np.sum(part * _UP[: len(part)], dtype=np.uint64)) * pow(_BASE, int(at - lo), 1 << 64)
        return _U(total % (1 << 64))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp hashes of every ``n`` consecutive words, in order of their first word."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    out, done, part, size, factor = None, 0, hashes, 1, 0x9E3779B97F4A7C15
    while True:  # part: hashes of runs of 1, 2, 4, ... words; those in the binary form of n are joined
        if n & size:
            out = part if out is None else out[: len(out) - size] * _U(factor) + part[done : done + len(out) - size]
            done += size
        if done == n:
            return mix(out)
        part = part[:-size] * _U(factor) + part[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow string array; nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = buffers(batch.column(column))
        i, n = 0, batch.num_rows
        while i < n:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
