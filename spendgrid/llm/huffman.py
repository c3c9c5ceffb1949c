"""Canonical length-limited Huffman codes of integer symbols, encoded and decoded with numpy."""

from __future__ import annotations

import numpy as np

#: Symbols between two stored bit offsets; each such run decodes on its own.
RUN = 128
MAX_LENGTH = 20


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits (package-merge); 0 for symbols that don't occur."""
    counts = np.asarray(counts, dtype=np.int64)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols don't fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order]
    levels, items = [], leaves
    is_leaf = np.ones(len(leaves), dtype=bool)
    for _ in range(limit):
        levels.append(is_leaf)
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        by_weight = np.argsort(merged, kind="stable")
        items, is_leaf = merged[by_weight], by_weight < len(leaves)
    take, depth = 2 * len(leaves) - 2, np.zeros(len(leaves), dtype=np.int64)
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        depth[:chosen] += 1
        take = 2 * (take - chosen)
    lengths[order] = depth
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, symbol), so that lengths alone describe the code."""
    codes = np.zeros(len(lengths), dtype=np.uint64)
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    if len(order):
        longest = int(lengths[order].max())
        spans = np.uint64(1) << (longest - lengths[order].astype(np.uint64))
        first = np.concatenate([[0], np.cumsum(spans)[:-1]]).astype(np.uint64)
        codes[order] = first >> (longest - lengths[order].astype(np.uint64))
    return codes


class Codebook:
    """Code tables of one set of lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, dtype=np.int64)
        self.codes = canonical_codes(lengths)
        self.width = int(self.lengths.max()) if len(self.lengths) else 0
        self._table: np.ndarray | None = None

    @property
    def table(self) -> np.ndarray:
        """For every ``width`` next bits, the symbol * 32 + its code's length."""
        if self._table is None:
            used = np.flatnonzero(self.lengths)
            order = used[np.lexsort((used, self.lengths[used]))]
            spans = 1 << (self.width - self.lengths[order])
            table = np.zeros(1 << self.width, dtype=np.int64)
            table[: int(spans.sum())] = np.repeat(order * 32 + self.lengths[order], spans)
            self._table = table
        return self._table

    def encode(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Code the sequences between ``bounds``, each from a whole byte on.

        Returns the bytes, the first byte of each sequence (and the end), and the
        bit offset of every ``RUN``-th symbol of each sequence.
        """
        size = self.lengths[symbols]
        before = np.concatenate([[0], np.cumsum(size)])
        n_bytes = (np.diff(before[bounds]) + 7) // 8
        first_byte = np.concatenate([[0], np.cumsum(n_bytes)])
        n = np.diff(bounds)
        at = before[:-1] + np.repeat(first_byte[:-1] * 8 - before[bounds[:-1]], n)
        window = self.codes[symbols] << (64 - (at & 31) - size).astype(np.uint64)
        word, n_words = at >> 5, int(first_byte[-1] // 4 + 2)
        # Codes never share a bit, so these sums only put bits together; a double holds 32 of them exactly.
        words = np.bincount(word, (window >> np.uint64(32)).astype(np.float64), n_words)
        words += np.bincount(word + 1, (window & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words)[:n_words]
        payload = words.astype(">u4").tobytes()[: int(first_byte[-1])]
        in_sequence = np.arange(len(symbols)) - np.repeat(bounds[:-1], n)
        return payload, first_byte, at[in_sequence % RUN == 0]

    def decode(self, payload: bytes, marks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Symbols of all sequences; ``sizes`` holds their lengths, ``marks`` the bit offset of each run."""
        total = int(sizes.sum())
        if not total:
            return np.zeros(0, dtype=np.int64)
        runs = -(-sizes // RUN)
        run_size = np.full(int(runs.sum()), RUN, dtype=np.int64)
        last = np.cumsum(runs)[runs > 0] - 1
        run_size[last] = sizes[runs > 0] - (runs[runs > 0] - 1) * RUN
        data = np.frombuffer(payload + b"\0" * 8, dtype=np.uint8).astype(np.int64)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        order = np.argsort(-run_size, kind="stable")
        at, left = marks[order].astype(np.int64), run_size[order]
        active = np.searchsorted(-left, -np.arange(RUN), side="left")  # runs longer than k symbols
        out = np.zeros((RUN, len(run_size)), dtype=np.int64)
        table, drop, mask = self.table, 32 - self.width, (1 << 32) - 1
        for k in range(int(left[0])):
            now = at[: active[k]]
            found = table[((window[now >> 3] << (now & 7)) & mask) >> drop]
            out[k, : active[k]] = found >> 5
            now += found & 31
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        keep = np.arange(RUN)[None, :] < run_size[:, None]
        return out.T[back][keep]
