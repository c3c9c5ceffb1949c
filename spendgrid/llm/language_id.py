"""Language of texts by cross-parsing: how few phrases of a language's sample spell a text.

A text is parsed greedily into phrases, each the longest that occurs somewhere in the
sample of a language, found by the sample's suffix automaton. In a language like the
sample's the phrases are long, so few are needed. A phrase costs as many bits as it takes
to name a place in the sample, which makes samples of unequal length comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.llm.words import text_groups

#: The sample of a language: one passage of each of so many texts, of at most so many characters.
PASSAGES, PASSAGE_CHARS = 640, 80
#: Texts are parsed in pieces of so many bytes, where phrases end too.
PIECE_BYTES = 512
#: Bytes of text parsed at once.
PARSED_BYTES = 1 << 22
#: Languages whose transition tables (some MB each) a worker keeps.
KEPT_TABLES = 16

SPACE, PAD = 0x20, 0x00

#: Letters stay, as all bytes outside ASCII do; everything else separates words.
_LETTER = np.full(256, SPACE, dtype=np.uint8)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)

_AUTOMATON = "lang string, length bigint, used binary, moves binary"


def _spelled(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case texts as letters with single spaces between words, and their new bounds."""
    letters = _LETTER[data]
    space = letters == SPACE
    again = np.zeros(len(data), dtype=bool)
    again[1:] = space[1:] & space[:-1]
    kept = np.concatenate([[0], np.cumsum(~again)])
    return letters[~again], kept[bounds]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The moves of each state by byte; state 0 is the start, and a path spells each substring of ``text``."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    return moves


def _automaton(table: pa.Table) -> pa.Table:
    """The automaton of one language's passages: its distinct bytes, and (state, byte, next state) for each move."""
    passages = pa.concat_arrays(table.sort_by("passage").column("passage").chunks)
    sample = b" ".join(_spelled(data, bounds)[0].tobytes() for _, _, data, bounds in text_groups(passages))
    moves = suffix_automaton(sample)
    rows = np.array([(s, c, t) for s, m in enumerate(moves) for c, t in m.items()], dtype="<i4").reshape(-1, 3)
    return pa.table({"lang": table.column("lang")[:1], "length": pa.array([len(sample)]),
                     "used": pa.array([bytes(sorted(set(sample)))], pa.binary()), "moves": pa.array([rows.tobytes()], pa.binary())})


def learn_languages(docs: DataFrame, train: Column) -> list:
    """One row a language, ``lang``, ``length``, ``used`` and ``moves``, from the rows where ``train`` is true.

    Texts are dealt into PASSAGES slots by their hash, and each slot gives a passage of one of
    them, so a text counts once however many copies it has. What reaches the driver is
    bounded by that sample. Rows without a language or a letter teach nothing.
    """
    text = F.lower("text")
    number = F.xxhash64("text")
    start = F.pmod(number, F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1).cast("int") + 1
    rows = docs.where(F.coalesce(train, F.lit(False)) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        F.col("lang").cast("string").alias("lang"), F.pmod(number, F.lit(PASSAGES)).alias("slot"),
        F.struct(F.xxhash64("text", F.lit(1)).alias("at"), F.substring(text, start, F.lit(PASSAGE_CHARS)).alias("passage")).alias("p"))
    sample = rows.groupBy("lang", "slot").agg(F.min("p").alias("p")).select("lang", "p.passage")
    return sorted(sample.groupBy("lang").applyInArrow(_automaton, _AUTOMATON).collect(), key=lambda r: r["lang"])


class _Languages:
    """The automata as tables: where a byte leads from each state, and whether a new phrase begins with it."""

    def __init__(self, rows: list):
        self.names = [r["lang"] for r in rows]
        self.bits = np.array([np.log2(max(r["length"], 2)) for r in rows])
        self.rows = [(r["used"], r["moves"]) for r in rows]
        self.table = lru_cache(KEPT_TABLES)(self._table)

    def _table(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Each byte's column, and for (state, column) twice the next state's first cell, plus 1 if a phrase begins."""
        used, moves = self.rows[k]
        state, byte, to = np.frombuffer(moves, dtype="<i4").reshape(-1, 3).T
        column = np.ones(256, dtype=np.int32)  # bytes that the language lacks are phrases of their own
        column[PAD] = 0
        column[list(used)] = np.arange(len(used)) + 2
        width = len(used) + 2
        first = np.ones(width, dtype=np.int32)
        first[PAD] = 0
        at_start = state == 0
        first[column[byte[at_start]]] = 2 * width * to[at_start] + 1
        cells = np.tile(first, int(to.max(initial=0)) + 1)
        later = ~at_start
        cells[state[later] * width + column[byte[later]]] = 2 * width * to[later]
        return column, cells

    def phrases(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How many phrases of each language spell each text; rows are languages."""
        sizes = np.diff(bounds)
        pieces = -(-sizes // PIECE_BYTES)
        first = np.cumsum(pieces) - pieces
        padded = np.full(int(pieces.sum()) * PIECE_BYTES, PAD, dtype=np.uint8)
        padded[np.arange(len(data)) + np.repeat(first * PIECE_BYTES - bounds[:-1], sizes)] = data
        steps = np.ascontiguousarray(padded.reshape(-1, PIECE_BYTES).T)
        text = np.repeat(np.arange(len(sizes)), pieces)
        out = np.zeros((len(self.names), len(sizes)))
        for k in range(len(self.names)):
            column, cells = self.table(k)
            at, begun = np.zeros(steps.shape[1], dtype=np.int32), np.zeros(steps.shape[1], dtype=np.int32)
            for step in steps:  # all pieces move on by one byte
                found = cells.take((at >> 1) + column.take(step))
                begun += found & 1
                at = found
            out[k] = np.bincount(text, begun, len(sizes))
        return out


def identify(docs: DataFrame, languages: list) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every text, by what ``learn_languages`` gave.

    The language that spells the text in the fewest bits wins, the first by name on a tie;
    ``score`` is its probability if a bit less makes a language twice as likely. A text that is
    null or has no letter is ``und`` with a score of 0, and so is every text if nothing was learnt.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Languages(languages)
        for batch in batches:
            for at, to, data, bounds in text_groups(batch.column("text"), PARSED_BYTES):
                lettered = batch.column("lettered")[at:to].to_numpy(zero_copy_only=False)
                best, score = np.full(to - at, "und", dtype=object), np.zeros(to - at)
                if known.names and lettered.any():
                    bits = known.phrases(*_spelled(data, bounds)) * known.bits[:, None]
                    least = bits.min(axis=0)
                    chance = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=0)
                    best[lettered] = np.array(known.names, dtype=object)[bits.argmin(axis=0)][lettered]
                    score[lettered] = chance[lettered]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[at:to].cast(pa.int64()), pa.array(best, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", F.lower("text").alias("text"), lettered.alias("lettered")).mapInArrow(
        name, "doc_id bigint, lang_pred string, score double")
