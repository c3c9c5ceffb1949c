"""Counting terms inside a task: Arrow tables that are summed by key as they come."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from spendgrid.llm.words import Words

#: A task gives out its sums when they exceed so many rows, and starts afresh.
HELD_ROWS = 1 << 20


def word_strings(words: Words, word_bytes: np.ndarray) -> pa.StringArray:
    """The words themselves, A-Z lower-cased; ``word_bytes`` is the table they were split by."""
    offsets = np.zeros(len(words.starts) + 1, dtype=np.int32)
    np.cumsum(words.ends - words.starts, out=offsets[1:])
    letters = words.data[word_bytes[words.data]]
    return pa.StringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), pa.py_buffer(letters))


def _sum(tables: Sequence[pa.Table], keys: Sequence[str]) -> pa.Table:
    table = pa.concat_tables(tables)
    values = [c for c in table.column_names if c not in keys]
    summed = table.group_by(list(keys), use_threads=False).aggregate([(c, "sum") for c in values])
    return summed.rename_columns([c.removesuffix("_sum") if c not in keys else c for c in summed.column_names]).select(table.column_names)


def folded(tables: Iterable[pa.Table], keys: Sequence[str], held_rows: int = HELD_ROWS) -> Iterator[pa.Table]:
    """Sum the other columns of all ``tables`` by ``keys``.

    At most about twice ``held_rows`` rows and one more table are held: what exceeds that is
    given out early, so a key can come again in a later table.
    """
    held, rows = [], 0
    for table in tables:
        held.append(table)
        rows += table.num_rows
        if rows >= 2 * held_rows:
            held = [_sum(held, keys)]
            rows = held[0].num_rows
            if rows >= held_rows:
                yield held.pop()
                rows = 0
    if rows:
        yield _sum(held, keys)
