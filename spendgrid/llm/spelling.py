"""Groups of words that are spellings of one another.

Two words are near if one letter inserted, deleted or replaced makes one of the other. Such
words have almost the same letters: as binary vectors ("has an e", "has a second e", ...) their
letters differ in at most two places. The places are dealt into four parts, so two parts at
least are equal, and every pair of parts makes a signature. Near words share a signature for
certain; words that share one are compared letter by letter. One edit also leaves a half of
the word as it is, which each signature includes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.llm.folding import folded, word_strings
from spendgrid.llm.storage import stored
from spendgrid.llm.words import mix, split, text_groups

#: Words have so many letters, and occur so often, at least.
MIN_LETTERS, MIN_COUNT = 5, 3
#: A word is a variant of a near one that is so many times as frequent.
FACTOR = 2
#: Parts of the places where letters can differ, and how many of them one edit can change.
PARTS, CHANGED = 4, 2

#: ASCII letters, and the two bytes of a letter from U+00C0 to U+00FF (the first is always C3).
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[0x80:] = True
for _first, _last in ("az", "AZ"):
    _LETTERS[ord(_first):ord(_last) + 1] = True
_LEAD = 0xC3


def latin_words(data: np.ndarray, bounds: np.ndarray):
    """Runs of A-Z, a-z and U+00C0 to U+00FF in texts that lie between ``bounds`` of ``data``."""
    pair = data == _LEAD
    pair[1:] |= pair[:-1]
    return split(np.where((data < 0x80) | pair, data, np.uint8(0x20)), bounds, _LETTERS)


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all whole texts, A-Z lower-cased."""

    def tables(batches):
        for batch in batches:
            for _, _, data, bounds in text_groups(batch.column(0)):
                counts = word_strings(latin_words(data, bounds), _LETTERS).value_counts()
                words, n = counts.field(0), counts.field(1)
                long = pc.greater_equal(pc.utf8_length(words), min_letters)
                yield pa.table({"word": words.filter(long), "n": n.filter(long)})

    def count(batches):
        for table in folded(tables(batches), ["word"]):
            yield from table.to_batches()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the letters from ``starts`` to ``ends``, in order."""
    out = np.zeros(len(starts), dtype=np.uint64)
    for k in range(int((ends - starts).max(initial=0))):
        more = starts + k < ends
        out[more] = mix(out[more] + letters[starts[more] + k].astype(np.uint64) + np.uint64(1))
    return out


def signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``words`` and the signatures of the words there; near words have one in common."""
    size = np.array([len(w) for w in words], dtype=np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    ends = np.cumsum(size)
    starts, word = ends - size, np.repeat(np.arange(len(words)), size)
    order = np.lexsort((letters, word))
    again = np.arange(len(order))  # a letter's number among equal ones of its word
    new = np.ones(len(order), dtype=bool)
    new[1:] = (word[order][1:] != word[order][:-1]) | (letters[order][1:] != letters[order][:-1])
    again -= np.maximum.accumulate(np.where(new, again, 0))
    place = mix((letters[order] + (again << 32)).astype(np.uint64) + np.uint64(1))
    parts = np.zeros((PARTS, len(words)), dtype=np.uint64)
    np.add.at(parts, ((place >> np.uint64(60)).astype(np.int64) % PARTS, word[order]), place)
    found, keys = [], []
    # A word and a near one are halved alike if the longer of them, or each of two equally long ones, counts as the shorter.
    for longer in (0, 1):
        at = np.flatnonzero(size % 2 == 0) if longer else np.arange(len(words))
        half = (size[at] - longer) // 2
        for side, (a, b) in enumerate([(starts[at], starts[at] + half), (ends[at] - half, ends[at])]):
            kept = _hashes(letters, a, b)
            for number, same in enumerate(combinations(range(PARTS), PARTS - CHANGED)):
                found.append(at)
                keys.append(mix(mix(kept + np.uint64(2 * number + side)) + parts[list(same)][:, at].sum(axis=0, dtype=np.uint64)))
    return np.concatenate(found), np.concatenate(keys).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different near words, once: ``a``, ``a_n``, ``b`` and ``b_n``, with ``a`` before ``b``."""

    def sign(batches):
        for batch in batches:
            if batch.num_rows:
                at, keys = signatures(batch.column("word").to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("word").take(pa.array(at)), batch.column("n").take(pa.array(at))],
                                                 ["signature", "word", "n"])

    signed = words.select("word", "n").mapInArrow(sign, "signature bigint, word string, n bigint")
    a, b = (signed.select("signature", F.col("word").alias(x), F.col("n").alias(f"{x}_n")) for x in "ab")
    near = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    # Words have many signatures each, so a small table of words is no sign of a side that can be broadcast.
    return a.join(b.hint("merge"), "signature").where(near).drop("signature").distinct()


def group_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, factor: int = FACTOR) -> DataFrame:
    """Each frequent word of all texts with the more frequent spelling it is a variant of.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased. Columns:

    - ``word``, ``n``: the word and its occurrences; ``n_near``: how many near words it has (0 if none).
    - ``form``, ``form_n``: its most frequent near word, the first in code-point order on a tie, if that is
      at least ``factor`` times as frequent; else null.
    - ``root``: where the forms lead from word to word; the word itself if it has no form.

    Null and empty texts have no words; repeated rows count as often as they occur.
    ``min_letters`` is at least 4 and ``factor`` at least 2, which bounds how far a root can be.
    """
    words = stored(word_counts(docs, min_letters, min_count), "words")
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    near = near_words(words).select(both.alias("p")).groupBy("p.word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("p.near_n")).alias("order"), F.col("p.near").alias("form"))).alias("best"))
    variant = -F.col("best.order") >= factor * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", F.when(variant, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(variant, -F.col("best.order")).alias("form_n")), "forms")
    roots, moved = forms.where("form is not null").select("word", F.col("form").alias("root")), True
    while moved:  # each round doubles how far the roots are; counts at least double from form to form, so six rounds do
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots, moved = step.select("word", "root"), not step.where("moved").isEmpty()
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
