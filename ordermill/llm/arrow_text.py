"""Text columns as NumPy arrays, for tasks that hash or count whole batches at once.

A batch of texts is one UTF-8 buffer with offsets.  Words, their 64-bit hashes
and the hashes of word shingles come from a few array passes over that buffer,
without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once.  Temporary arrays take about forty times as much memory.
PIECE_BYTES = 2 << 20

#: Byte classes: 0 white space, 1 letters and all non-ASCII bytes, 2 digits, 3 symbols.
CLASSES = np.full(256, 3, np.uint8)
CLASSES[[*range(9, 14), 32]] = 0
CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
CLASSES[48:58] = 2
#: The same with everything but letters and digits as a gap between words.
WORD_CLASSES = np.where(CLASSES == 3, 0, np.minimum(CLASSES, 1)).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        size, found = max(n, PIECE_BYTES + 1), []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            found.append(np.cumprod(factors))
        _powers[:] = found
    return _powers[0], _powers[1]


def pieces(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text, or one row if it is longer."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        lo = 0
        while lo < len(sizes):
            hi = max(lo + 1, int(np.searchsorted(sizes, (sizes[lo - 1] if lo else 0) + max_bytes, side="right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; a null counts as empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and len(data) else np.zeros(0, np.uint8)
    return held, offsets - offsets[0]


class Words:
    """Runs of bytes of one class: ``start`` and ``end`` in the buffer, ``hash``, and ``first``, the first word of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORD_CLASSES):
        n = len(data)
        kind = classes[data]
        change = np.ones(n + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=change[1:n])
        change[offsets] = True
        held = kind != 0
        self._hash(data, np.flatnonzero(change[:n] & held), np.flatnonzero(change[1:] & held) + 1, offsets)

    def _hash(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, offsets: np.ndarray) -> None:
        n = len(data)
        up, down = powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
        self.data, self.start, self.end = data, start, end
        self.hash = mix((sums[end] - sums[start]) * down[start])
        self.first = np.searchsorted(start, offsets)

    @classmethod
    def at(cls, data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray) -> "Words":
        """Words with bounds that the caller has worked out."""
        self = cls.__new__(cls)
        self._hash(data, start, end, offsets)
        return self

    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``k`` words in a row, and where those of each text begin.

        A text with fewer words has one shingle of them all; one without words has none.
        """
        factors = mix(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)
        total, counts = len(self.hash), np.diff(self.first)
        sums = np.zeros(total, np.uint64)
        for j in range(k):
            sums[:total - j] += self.hash[j:] * factors[j]
        short = np.flatnonzero((counts > 0) & (counts < k))
        for d in short:  # their sums ran into the next text
            sums[self.first[d]] = (self.hash[self.first[d]:self.first[d + 1]] * factors[:counts[d]]).sum(dtype=np.uint64)
        held = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
        begins = np.concatenate([[0], np.cumsum(held)])
        at = np.arange(begins[-1]) + np.repeat(self.first[:-1] - begins[:-1], held)
        return mix(sums[at]), begins


def per_text(ufunc: np.ufunc, values: np.ndarray, begins: np.ndarray, empty) -> np.ndarray:
    """``ufunc`` over the values of each text; ``empty`` where a text has none."""
    counts = np.diff(begins)
    out = np.full(len(counts), empty, dtype=values.dtype)
    if len(values):
        out[counts > 0] = ufunc.reduceat(values, begins[:-1][counts > 0])
    return out
