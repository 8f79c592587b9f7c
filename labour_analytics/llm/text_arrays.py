"""Words, lines and word runs of whole texts as flat numpy arrays.

Spark hands tasks their rows as Arrow batches.  The helpers here work on the
UTF-8 bytes of many texts at once and keep no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in pieces of about this many bytes; one longer text is a piece of its own.
PIECE_BYTES = 1 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: ASCII digits and letters, and every byte of a character beyond ASCII.
LETTERS = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Everything but a space, tab, line feed, vertical tab, form feed or carriage return.
INK = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values, scattered so that every bit depends on all of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_STEP)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(_BASE)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    return _powers(max(PIECE_BYTES * 2, 1 << max(1, size - 1).bit_length()))


@dataclass(frozen=True)
class Texts:
    """The bytes of some texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @cached_property
    def sums(self) -> np.ndarray:
        """Running sums that give the hash of any stretch of bytes."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(len(self.data))[0][: len(self.data)], out=out[1:])
        return out

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of bytes; the same wherever it stands."""
        return mixed((self.sums[end] - self.sums[start]) * powers(len(self.data) + 1)[1][start])

    def runs(self, inside: np.ndarray) -> "Runs":
        """Longest runs of bytes for which ``inside`` holds, none across two texts."""
        size, first, last = len(self.data), self.offsets[:-1], self.offsets[1:]
        full = last > first
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[: max(0, size - 1)] &= ~inside[1:]
        opens[first[full]] = inside[first[full]]
        closes[last[full] - 1] = inside[last[full] - 1]
        start = np.flatnonzero(opens)
        return Runs(self, start, np.flatnonzero(closes) + 1, np.searchsorted(start, self.offsets))


@dataclass(frozen=True)
class Runs:
    """Words or lines: run ``j`` is ``start[j]:end[j]``; text ``i`` has runs ``first[i]:first[i + 1]``."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def row(self) -> np.ndarray:
        """The text that each run belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.start, self.end)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where ``length`` consecutive words of one text start, and a hash of each such window."""
        size = len(self.start) - length + 1
        if size <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(size, np.uint64)
        for i in range(length):
            total = total * np.uint64(_BASE) + self.hashes[i : i + size]
        at = np.flatnonzero(self.row[:size] == self.row[length - 1 :])
        return at, mixed(total[at])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """The sum of ``flags``, one for each run, over each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.first[1:]] - total[self.first[:-1]]

    def word(self, j: int) -> str:
        return self.texts.data[self.start[j] : self.end[j]].tobytes().decode("utf-8", "replace")


def as_texts(column: pa.Array, lower: bool) -> Texts:
    """``column`` as bytes, null as an empty text; ``lower`` turns A-Z into a-z."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Texts(LOWER[data] if lower else data, offsets - offsets[0])


def words_of(column: pa.Array) -> Runs:
    """Lower-cased words: longest runs of ASCII digits, letters and characters beyond ASCII."""
    texts = as_texts(column, lower=True)
    return texts.runs(LETTERS[texts.data])


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` column holds about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        group = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
