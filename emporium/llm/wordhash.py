"""64-bit hashes of words and word shingles, computed for a whole Arrow batch at once.

Words are runs of bytes outside a set of separator bytes. Separators are ASCII, so a
UTF-8 character is never cut. A-Z count as a-z. Each word hashes as a polynomial over
its bytes; running sums over the text give every word's value without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: white space, and everything in ASCII but letters and digits.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)
NOT_ALPHANUMERIC[:128] = [not chr(b).isalnum() for b in range(128)]

#: Text is hashed in pieces of about so many bytes, cut between words.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of each value over all its bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


class WordHasher:
    """Hashes the words of Arrow string arrays."""

    def __init__(self, separators: np.ndarray = SPACES) -> None:
        self.separators = separators
        self._grow(PIECE_BYTES + 1)

    def _grow(self, n: int) -> None:
        self.up = _powers(_BASE, n)
        self.down = _powers(pow(_BASE, -1, 2**64), n)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word in order, and bounds: text i has words bounds[i]:bounds[i + 1]."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        if data is None or not len(texts):
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        hashes, starts = [], []
        for first, last in self._pieces(raw):
            edges = offsets[np.searchsorted(offsets, first) : np.searchsorted(offsets, last)] - first
            found, at = self._piece(raw[first:last], edges)
            hashes.append(found)
            starts.append(at + first)
        if not hashes:
            return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)

    def _pieces(self, raw: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of about PIECE_BYTES that end after a separator, or at the end."""
        first = 0
        while first < len(raw):
            last = min(first + PIECE_BYTES, len(raw))
            while last < len(raw):
                gaps = np.flatnonzero(self.separators[raw[last : last + 4096]])
                if len(gaps):
                    last += int(gaps[0]) + 1
                    break
                last = min(last + 4096, len(raw))
            yield first, last
            first = last

    def _piece(self, raw: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and start positions of the words; edges are positions where a text begins."""
        if len(raw) >= len(self.up):
            self._grow(len(raw) + 1)
        inside = ~self.separators[raw]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = edges[edges < len(raw)]
        begins[edges] = inside[edges]
        ends = np.empty(len(raw), dtype=bool)
        ends[:-1] = inside[:-1] & (~inside[1:] | begins[1:])
        ends[-1:] = inside[-1:]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * self.up[: len(raw)], out=sums[1:])
        return mix((sums[end] - sums[start]) * self.down[start]), start


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of `width` words inside a text, in order, and the texts' bounds.

    A text of fewer words, but not none, has its whole word sequence as its one shingle.
    """
    counts = np.diff(bounds)
    size = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(size)])
    factors = _powers(_SHINGLE_BASE, width + 1)[1:]
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], size)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    length = np.repeat(np.minimum(counts, width), size)
    for k, factor in enumerate(factors):
        total += np.where(length > k, padded[at + k] + np.uint64(1), np.uint64(0)) * factor
    return mix(total), out_bounds
