"""Words, lines and their hashes for whole Arrow batches of texts.

Python loops over words are the slow part of text statistics. These helpers
work on the UTF-8 bytes of many texts at once: a word is found from byte
classes, and its 64-bit hash comes from one running polynomial sum, so a text
costs a few numpy passes whatever its words are. Separators are ASCII, so byte
classes split UTF-8 text exactly as patterns over code points do.

NULL texts count as empty. A batch is cut into slices of about ``max_bytes``;
one longer text is a slice of its own, never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for the bytes of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


BLANK = byte_class((0x09, 0x0D), (0x20, 0x20))
WORD = ~BLANK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Texts:
    """Bytes of consecutive texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte value in every text."""
        return run_sums(flags, self.offsets)


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Consecutive slices of a string column that together hold every row once."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets; empty runs give 0."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def spans(texts: Texts, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes with ``member`` set, never across two texts.

    Returns starts, ends and, per text, the index of its first run (n + 1 values).
    """
    n = len(texts.data)
    edges = texts.offsets[texts.offsets < n]
    before = np.zeros(n, bool)
    before[1:] = member[:-1]
    before[edges] = False
    starts = np.flatnonzero(member & ~before)
    after = np.zeros(n, bool)
    after[:-1] = member[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(member & ~after) + 1
    return starts, ends, np.searchsorted(starts, texts.offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of every span; equal spans hash alike in every process."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=total[1:])
    raw = (total[ends] - total[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


def owners(first: np.ndarray) -> np.ndarray:
    """The text index of every span, from the first-span index of each text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def scoped(h: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal values of the same text."""
    return mix(h ^ mix(owner.astype(np.uint64) + np.uint64(1)))
