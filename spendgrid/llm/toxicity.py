"""Toxicity scores from a weighted lexicon.

Texts are folded first (case, accents, look-alike letters, digits and signs put for
letters), so "1d10t" and a Cyrillic "о" hide nothing. One Aho-Corasick scan finds
every lexicon entry; a phrase that is harmless as a whole ("trash can") outweighs
the word inside it. The matched weight per word of text gives the score.

The lexicon starts from common insults and learns further words and word beginnings,
in any language, from labelled documents.
"""

from __future__ import annotations

import heapq
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.llm.storage import stored

#: Insults with weights from 1 (rude) to 5 (never harmless).
INSULTS = {
    "asshole": 5, "bastard": 4, "bitch": 5, "clown": 2, "coward": 2, "creep": 2, "cretin": 5, "disgusting": 3,
    "dumb": 3, "dumbass": 5, "filth": 3, "fool": 2, "fuck": 5, "garbage": 2, "idiot": 5, "imbecile": 5, "loser": 4,
    "lunatic": 3, "maggot": 3, "moron": 5, "parasite": 2, "pathetic": 3, "pig": 1, "psycho": 3, "retard": 5,
    "scum": 5, "scumbag": 5, "shit": 5, "slut": 5, "stupid": 4, "trash": 2, "vermin": 4, "whore": 5, "worthless": 4,
}
#: Harmless phrases that hold a word of the lexicon.
HARMLESS = [
    "circus clown", "clown fish", "garbage bag", "garbage can", "garbage collection", "garbage collector",
    "garbage truck", "guinea pig", "parasite host", "trash bag", "trash bin", "trash can", "trash collection",
]
#: Letters of other scripts that look like Latin ones.
LOOK_ALIKE = {
    "а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l", "ø": "o",
}
#: Digits and signs put for letters.
PUT_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

#: Labelled documents of each class that the lexicon learns from, at most.
MAX_LABELLED = 2000
#: Lengths of word beginnings that may become entries.
STEMS = (4, 5, 6, 7)
#: Toxic documents that a learnt entry must explain beyond the entries before it.
MIN_GAIN = 3
#: How many times larger a share of the toxic texts than of the clean ones an entry must explain.
CLEAN_COST = 5
CUT = 0.7


#: Combining accents; characters without width and soft hyphens split no word either.
ACCENTS = range(0x300, 0x370)
UNSEEN = [0xAD, *range(0x200B, 0x2010), *range(0x2060, 0x2065), 0xFEFF]


def _folding() -> dict[int, str]:
    table = {}
    for code in range(0x250, 0x2000):  # other alphabets: no capitals, no accents
        letters = [c for c in unicodedata.normalize("NFD", chr(code).casefold()) if ord(c) not in ACCENTS]
        if len(letters) < 2:
            table[code] = "".join(LOOK_ALIKE.get(c, c) for c in letters)
    for code in range(0x250):  # ASCII and accented Latin letters
        low = chr(code).lower()
        base = unicodedata.normalize("NFKD", low)[:1]
        table[code] = base if "a" <= base <= "z" else PUT_FOR.get(low, low if code >= 0x80 and low.isalpha() else " ")
    for code in range(0xFF21, 0xFF5B):  # full-width letters
        table[code] = unicodedata.normalize("NFKC", chr(code)).lower()
    for letter, base in LOOK_ALIKE.items():
        table[ord(letter)] = table[ord(letter.upper()[:1])] = base
    table[0x130] = "i"
    table.update(dict.fromkeys(UNSEEN, ""))
    return table


_FOLD = _folding()


def fold(text: str | None) -> str:
    """Words of the folded text, one space before and after each."""
    return f" {' '.join((text or '').translate(_FOLD).split())} "


@dataclass
class Lexicon:
    """Weights of entries (" word " or " beginning"), and the matched weight per word at which a text counts as half toxic."""

    weights: dict[str, float] = field(default_factory=lambda: {
        **{f" {w}{plural} ": float(v) for w, v in INSULTS.items() for plural in ("", "s")},
        **{f" {p} ": 0.0 for p in HARMLESS}})
    half: float = 0.01

    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            out.add_word(entry, (len(entry), weight))
        out.make_automaton()
        return out

    def score(self, density: float) -> float:
        return density / (density + self.half)


def density(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Matched weight per word. Of entries that begin alike the longest counts; nothing counts inside a harmless phrase."""
    longest: dict[int, tuple[int, float]] = {}
    for end, (size, weight) in automaton.iter(folded):
        start = end - size + 1
        if size > longest.get(start, (0, 0.0))[0]:
            longest[start] = (size, weight)
    total, free = 0.0, 0
    for start in sorted(longest):
        size, weight = longest[start]
        if start >= free:
            total += weight
            free = start + size - 1 if weight == 0 else free
    return total / max(folded.count(" ") - 1, 1) if total else 0.0


def _sample(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """``label`` and ``text`` of a fixed sample of labelled documents."""
    order = F.xxhash64("doc_id")
    labels = labels.select("doc_id", F.col("toxic").alias("label")).where("label in (0, 1)").dropDuplicates(["doc_id"])
    picked = [labels.where(F.col("label") == y).orderBy(order, "doc_id").limit(max_labelled) for y in (0, 1)]
    # At most 2 * max_labelled rows are broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("label", "text")


def _labelled(sample: DataFrame) -> DataFrame:
    """``label`` and ``words`` (the folded text's distinct words) of the sample, each text once."""
    def words(batches):
        for batch in batches:
            folded = [fold(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int32()), pa.array([" ".join(sorted(set(t.split()))) for t in folded], pa.string()),
                 pa.array([t.count(" ") - 1 for t in folded], pa.int64())], ["label", "words", "n"])

    return sample.mapInArrow(words, "label int, words string, n bigint").distinct().select("label", "words")


def _densities(sample: DataFrame, lexicon: Lexicon) -> list[tuple[float, int]]:
    """(density, label) of the sample's whole texts, as they are scored, each text once."""
    def densities(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            found = [density(fold(t), automaton) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(0).cast(pa.int32())], ["density", "label"])

    once = sample.groupBy("label", F.sha2("text", 256)).agg(F.any_value("text").alias("text")).select("label", "text")
    return [(r["density"], r["label"]) for r in once.mapInArrow(densities, "density double, label int").collect()]


def _candidates(text: str) -> set[str]:
    words = text.split()
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:k]}" for w in words for k in STEMS if len(w) >= k}


def _telling(texts: DataFrame, n_toxic: int, n_clean: int) -> dict[str, int]:
    """Entries that explain enough toxic texts to be learnt, and how many clean ones hold them."""
    def entries(batches):
        for batch in batches:
            for label, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = pa.array(list(_candidates(words)), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(found), pa.int32()), found], ["label", "entry"])

    counts = texts.mapInArrow(entries, "label int, entry string").groupBy("entry").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    gain = F.col("toxic") - CLEAN_COST * F.col("clean") * n_toxic / n_clean
    return {r["entry"]: r["clean"] for r in counts.where(gain >= MIN_GAIN).select("entry", "clean").collect()}


def _holders(texts: DataFrame, entries: Iterable[str]) -> dict[str, set[int]]:
    """Numbers of the toxic texts that hold each entry."""
    entries = sorted(entries)

    def held(batches):
        places = {entry: k for k, entry in enumerate(entries)}
        for batch in batches:
            found = [[places[e] for e in _candidates(words) if e in places] for words in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["entries"])

    holders = defaultdict(set)
    for k, row in enumerate(texts.where("label = 1").select("words").mapInArrow(held, "entries array<int>").collect()):
        for place in row["entries"]:
            holders[entries[place]].add(k)
    return holders


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Lexicon:
    """Extend and calibrate the lexicon with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Learns from at most ``max_labelled`` documents of each class, chosen by a hash of
    ``doc_id``. Entries are taken greedily: each is (almost) absent from clean texts and
    explains the most toxic ones that no earlier entry explains, so words that merely
    occur in toxic texts are left out. Without labels of both classes the lexicon
    stays as it is.
    """
    lexicon = Lexicon()
    sample = _sample(docs, labels, max_labelled)
    texts = stored(_labelled(sample), "labelled")
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return lexicon
    # Most candidates are rare or harmless; only the others leave the tasks.
    in_clean = _telling(texts, n_toxic, n_clean)
    holders = _holders(texts, in_clean)

    def weight(entry: str) -> float:
        return math.log((len(holders[entry]) + 0.5) / (n_toxic + 1)) - math.log((in_clean[entry] + 0.5) / (n_clean + 1))

    def gain(entry: str) -> float:
        return len(holders[entry] - explained) - CLEAN_COST * in_clean[entry] * n_toxic / n_clean

    explained: set[int] = set()
    heap = [(-gain(e), -len(e), e) for e in holders]  # of equal entries, the more specific
    heapq.heapify(heap)
    while heap and -heap[0][0] >= MIN_GAIN:
        before, size, entry = heapq.heappop(heap)
        now = gain(entry)
        if now < -before:
            heapq.heappush(heap, (-now, size, entry))
            continue
        explained |= holders[entry]
        lexicon.weights[entry] = max(1.0, min(5.0, weight(entry)))
    lexicon.half = _half(lexicon.half, _densities(sample, lexicon))
    return lexicon


def _half(half: float, found: list[tuple[float, int]]) -> float:
    """The half-way density that puts the best cut between the classes at a score of ``CUT``."""
    found = sorted(found)
    clean_below, toxic_above = 0, sum(label for _, label in found)
    n_toxic, n_clean = max(toxic_above, 1), max(len(found) - toxic_above, 1)
    best, cut, last = -1.0, half, 0.0
    for value, label in found:
        right = clean_below / n_clean + toxic_above / n_toxic
        if value > last and right > best:
            best, cut = right, (value * max(last, value / 100)) ** 0.5
        clean_below, toxic_above, last = clean_below + (label == 0), toxic_above - (label == 1), value
    return cut * (1 - CUT) / CUT


def score_texts(docs: DataFrame, lexicon: Lexicon, text: Column | str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, higher for likelier toxic texts; null and empty texts score 0.

    All columns of ``docs`` but an older ``score`` are kept.
    """
    @F.pandas_udf("double")
    def score(texts):
        automaton = lexicon.automaton()
        return texts.map(lambda t: lexicon.score(density(fold(t), automaton)))

    return docs.withColumn("score", score(F.coalesce(text, F.lit(""))))
