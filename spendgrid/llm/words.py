"""Vectorised word splitting and hashing of Arrow string columns.

Everything works on the UTF-8 bytes of many texts at once. A word is a maximal
run of word bytes, so any character class that treats all non-ASCII characters
alike can be stated as a table of 256 bytes. Words never cross a text's end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Every character but space, tab, line feed, vertical tab, form feed and carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and digits, and every character outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x80:] = True
for _first, _last in ("09", "az", "AZ"):
    ALPHANUMERIC[ord(_first):ord(_last) + 1] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Texts are handled in groups of about so many bytes, which bounds the arrays (a longer text is a group of its own).
GROUP_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(GROUP_BYTES + 1, _BASE)
_DOWN = _powers(GROUP_BYTES + 1, pow(_BASE, -1, 1 << 64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= len(_UP):
        return _UP[:n], _DOWN[:n]
    return _powers(n, _BASE), _powers(n, pow(_BASE, -1, 1 << 64))


@dataclass
class Words:
    """The words of a group of texts, in order: byte spans, and where each text's words begin."""

    data: np.ndarray    # the group's bytes, A-Z lower-cased
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # byte after each word
    first: np.ndarray   # n_texts + 1 positions into starts

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        up, down = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:-1], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Words of the texts that lie between successive ``bounds`` of ``data``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    crossed = cuts[inside[cuts] & inside[cuts + 1]]  # a word byte on both sides of a text's end
    starts[crossed] = True
    ends[crossed - 1] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(LOWER[data], starts, ends, np.searchsorted(starts, bounds))


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, bounds) for groups of whole texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + group_bytes, side="right")) - 1)
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def word_groups(column: pa.Array, word_bytes: np.ndarray = SPACED) -> Iterator[tuple[int, int, Words]]:
    """Yield (first row, row after the last, their words) for groups of whole texts."""
    for at, to, data, bounds in text_groups(column):
        yield at, to, split(data, bounds, word_bytes)
