"""Words of whole texts as numpy arrays, for operators that hash millions of them.

A word is a run of bytes other than the six ASCII white-space characters.  All
words of a batch are found and hashed together by array operations, so no
Python code runs per word.  Hashes are 64 bits wide and depend only on a
word's bytes, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Most text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

SPACES = b"\x20\t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base, kept for the next batch unless a very long text needed them."""
    known = _known_powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[:1] = 1
        known = np.multiply.accumulate(known)
        if n <= 4 * SLICE_BYTES:
            _known_powers[base] = known
    return known[:n]


class Spans:
    """Hashes of any spans of one sequence, from sums over its prefixes."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, n), out=self._sums[1:])
        self._undo = _powers(_INVERSE, n + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for equal spans wherever they stand; the length counts too."""
        h = (self._sums[ends] - self._sums[starts]) * self._undo[starts]
        return mixed(h + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Words:
    """Words of several texts: hash and byte range each, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i]:bounds[i + 1]
    data: np.ndarray
    offsets: np.ndarray  # text i has the bytes offsets[i]:offsets[i + 1] of data

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start (a word number) and hash of each run of n words that lies within one text."""
        last = np.repeat(self.bounds[1:], self.counts())
        starts = np.flatnonzero(np.arange(len(last)) + n <= last)
        return starts, Spans(self.hashes).hashes(starts, starts + n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together and each text's offset; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, lower: bool = False, symbols: bool = False) -> Words:
    """All words of the texts.

    lower: A-Z count as a-z.  symbols: a run of ASCII punctuation is a word of
    its own, also where it touches letters.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    kind = np.where(_IS_SPACE, 0, 1).astype(np.uint8)
    if symbols:
        punctuation = [c for c in range(33, 127) if not chr(c).isalnum()]
        kind[punctuation] = 2
    kind = kind[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    cuts = np.flatnonzero(change)
    real = kind[cuts[:-1]] > 0 if len(data) else np.zeros(0, bool)
    starts, ends = cuts[:-1][real], cuts[1:][real]
    hashes = Spans(_BYTE_VALUES[data]).hashes(starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about `size` bytes of text, which bounds a task's memory."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.asarray(pa.compute.binary_length(column).fill_null(0), np.int64)
        piece = np.cumsum(sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()  # workers live on after a task
