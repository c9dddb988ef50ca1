"""Whole batches of texts as flat byte arrays, for vectorised tokenising.

Tasks that look at every word or byte of a corpus work on the UTF-8 bytes of
an Arrow string array directly. Every separator used here is ASCII, so byte
positions and character positions give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are processed in pieces of about this many bytes, so that the work
# arrays (8 bytes a position) stay small beside the Arrow batch itself.
CHUNK_BYTES = 1 << 21
CHUNK_TEXTS = 1 << 12

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words between white space: everything but space, tab, line feed, vertical
# tab, form feed and carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Letters and digits: ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n + (n >> 2), 1 << 19)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


@dataclass
class Texts:
    """Some consecutive texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, is_word: np.ndarray) -> Words:
        """Maximal runs of the bytes marked in ``is_word``, per text."""
        inside = is_word[self.data]
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        after = np.empty_like(inside)
        after[:-1] = inside[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        before[self.offsets[:-1][filled]] = False
        after[self.offsets[1:][filled] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of ``data[start:end]`` for each pair, from one prefix sum."""
        power, inverse = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[self.data] * power[:len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """The words of some texts; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.texts)), self.counts())

    def hashes(self) -> np.ndarray:
        return self.texts.range_hashes(self.starts, self.ends)


def flat(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string array; nulls are empty texts."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if array.null_count:
        array = array.fill_null("")
    kind = np.int64 if pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type) else np.int32
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, kind)[array.offset:array.offset + len(array) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(array: pa.Array, lower: bool = True, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a string array in order, in pieces of about ``size`` bytes.

    A text is never divided, so a longer one is a piece of its own. A piece has
    ``CHUNK_TEXTS`` texts at most. ``lower`` turns A-Z into a-z.
    """
    data, offsets = flat(array)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, first + CHUNK_TEXTS)
        part = data[offsets[first]:offsets[last]]
        yield Texts(first, LOWER[part] if lower else part, offsets[first:last + 1] - offsets[first])
        first = last
