"""Benchmark passages in a corpus, found by one Aho-Corasick automaton.

Test items are cut into windows of consecutive words. The automaton holds all
windows, so one scan of a text finds every occurrence of any of them, and word
positions lead back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.llm.words import ALPHANUMERIC, LOWER

WINDOW = 10
#: Characters of test items in one automaton; a larger benchmark makes more automata, which scan a text in turn.
AUTOMATON_CHARS = 1_000_000
TEXTS_AT_ONCE = 256

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(int(LOWER[b]) if ALPHANUMERIC[b] else 0x20 for b in range(256))

_FOUND = ("doc_id bigint, n_words bigint, n_hit bigint, items array<bigint>, "
          "spans array<struct<start:int,end:int>>")
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and non-ASCII characters."""
    return (text or "").encode().translate(_NORMAL).split()


def item_windows(items: list[tuple[int | None, str | None]], width: int = WINDOW) -> list[tuple[str, int, tuple[int, ...]]]:
    """Each window's text, its number of words and the ids of the items that hold it."""
    found: dict[bytes, tuple[int, set[int]]] = {}
    for item_id, text in items:
        words = normal_words(text)
        for k in range(max(1, len(words) - width + 1) if words else 0):
            window = words[k:k + width]
            held = found.setdefault(b" ".join(window), (len(window), set()))[1]
            if item_id is not None:
                held.add(item_id)
    return [(f" {text.decode()} ", n, tuple(sorted(ids))) for text, (n, ids) in sorted(found.items())]


@lru_cache(maxsize=16)
def _automaton(windows: tuple[tuple[str, int, tuple[int, ...]], ...]) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for text, n, ids in windows:
        out.add_word(text, (n, ids))
    out.make_automaton()
    return out


def _scan(text: str | None, automata: list[ahocorasick.Automaton]) -> tuple[int, list[int], list[int]]:
    """Number of words, positions of the words inside occurrences, ids of the items found."""
    words = normal_words(text)
    normal = f" {b' '.join(words).decode()} "
    found = [x for a in automata for x in a.iter(normal)] if words else []
    if not found:
        return len(words), [], []
    after = np.cumsum([len(w.decode()) + 1 for w in words])  # the space after each word
    beyond = np.searchsorted(after, [end for end, _ in found]) + 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, beyond - [n for _, (n, _) in found], 1)
    np.add.at(edges, beyond, -1)
    return len(words), np.flatnonzero(np.cumsum(edges)).tolist(), sorted({i for _, (_, ids) in found for i in ids})


def passages(text: str, hit: list[int]) -> Iterator[dict[str, int]]:
    """Character offsets in the original text of each run of neighbouring hit words."""
    if not hit:
        return
    places = [m.span() for m in _WORD.finditer(text)]
    first = hit[0]
    for word, after in zip(hit, [*hit[1:], -1]):
        if after != word + 1:
            yield {"start": places[first][0], "end": places[word][1]}
            first = after


def find_passages(docs: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Occurrences of test items' windows in whole texts, one row per row of ``docs``.

    An item of fewer than ``width`` words, but not none, is one window. Columns:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (ids with
    an occurring window, ascending; an item without an id marks words only) and
    ``spans`` (start and end characters of the passages in the original text). Null
    and empty texts have no words; without items nothing is hit.

    The windows are sent to every task, as a benchmark is a small, curated table;
    automata of bounded size keep a large one from filling a task's memory.
    """
    rows = [(r[0], r[1]) for r in items.select(F.col("item_id").cast("bigint"), "text").toLocalIterator()]
    groups, size = [[]], 0
    for row in rows:
        if size > AUTOMATON_CHARS:
            groups, size = [*groups, []], 0
        groups[-1].append(row)
        size += len(row[1] or "")
    shared = docs.sparkSession.sparkContext.broadcast([tuple(item_windows(g, width)) for g in groups])

    def scan(batches):
        automata = [_automaton(w) for w in shared.value if w]
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                texts = rows.column(1).to_pylist()
                found = [_scan(t, automata) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).cast(pa.int64()), pa.array([n for n, _, _ in found], pa.int64()),
                     pa.array([len(hit) for _, hit, _ in found], pa.int64()),
                     pa.array([ids for _, _, ids in found], pa.list_(pa.int64())),
                     pa.array([list(passages(t or "", hit)) for t, (_, hit, _) in zip(texts, found)], _SPAN_TYPE)],
                    ["doc_id", "n_words", "n_hit", "items", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, _FOUND)
