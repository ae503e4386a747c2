"""Vectorised 64-bit hashes of byte ranges, words and word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# One random 64-bit value per byte value; fixed by the seed, so equal in every process.
_VALUES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept and grown per process."""
    if len(_powers[0]) < length:
        size = 1 << max(16, int(length - 1).bit_length())
        for at, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[at] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class RangeHasher:
    """Hashes of any byte ranges of one buffer, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * powers[: len(data)], out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per range; equal ranges of bytes have equal hashes in every buffer."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def rolling(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes, by start."""
        count = len(self._sums) - width
        if count <= 0:
            return np.empty(0, dtype=np.uint64)
        return mix((self._sums[width:] - self._sums[:count]) * self._inverse[:count])


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary or string array without copying, and each value's bounds."""
    kind = np.int64 if pa.types.is_large_binary(texts.type) or pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or len(texts) == 0:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of every text, and the bounds of each text's part.

    Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer than
    ``width`` words, but not none, has its whole word sequence as its only shingle.
    """
    data, bounds = buffer_of(texts)
    word = ~_SPACE[data]
    # A text's end ends its last word.
    before = np.concatenate(([False], word[:-1])) if len(word) else word
    before[bounds[:-1][bounds[:-1] < len(word)]] = False
    starts = np.flatnonzero(word & ~before)
    after = np.concatenate((word[1:], [False])) if len(word) else word
    inner = bounds[1:]
    after[inner[inner > 0] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    words = RangeHasher(_LOWER[data]).hash(starts, ends)
    firsts = np.searchsorted(starts, bounds)
    counts = np.diff(firsts)
    per_text = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    limits = np.concatenate(([0], np.cumsum(per_text)))
    # The first word of every shingle, and how many words it has.
    text_of = np.repeat(np.arange(len(counts)), per_text)
    first = firsts[text_of] + np.arange(limits[-1]) - limits[text_of]
    length = np.minimum(counts[text_of], width)
    total = length.astype(np.uint64)
    padded = np.concatenate((words, np.zeros(width, dtype=np.uint64)))
    for at in range(width):
        part = np.where(at < length, padded[first + at], np.uint64(0))
        total = total * _BASE + part
    return mix(total), limits
