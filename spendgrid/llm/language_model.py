"""Katz backoff language model over words, counted and applied in partitioned tables.

A word's probability follows from the two tokens before it; if the three were never
seen together, from the one before it, and then from the word alone. A text's first
word has only the end of another text before it.

The corpus is cut into blocks: the block's distinct words and, for each token, its
place among them. Counts are never sent to every task. Each block asks for the
totals of its own distinct words, pairs and triples, a bucket of the keys at a time,
and gets them back in its own order, so only distinct keys are shuffled, whatever the
number of tokens or the frequency of a word. A run of words of which a part occurs in
no other block can't occur there either, so its own count is the total and isn't sent.

Counts up to five are discounted by Good-Turing. What the known successors of a word
or pair lose goes to the other words in proportion to their probability after one
token less, so the probabilities after every word and pair sum to 1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.llm.storage import stored_alone
from spendgrid.llm.words import mix, word_groups

#: Tokens of the longest runs that are counted.
ORDER = 3
#: Counts above this are taken as they are.
RELIABLE = 5
#: Tokens of one block, and keys of one bucket, about.
BLOCK_TOKENS, BUCKET_KEYS = 1 << 20, 1 << 19
#: The key of a pair or triple has so many bits more than the number of tokens: one in 2 ** 20 meets another.
SPARE_BITS = 20
#: Probabilities that blocks add up are rounded to this part of 1.
COVERED_STEPS = 2.0 ** 34
END = np.uint64(0xE5D0F7E871)

_BLOCK = "block bigint, doc_ids array<bigint>, sizes array<bigint>, train binary, words binary, uses binary, places binary"
_ASKED = {"bucket": pa.int32(), "block": pa.int64(), "keys": pa.binary(), "own": pa.binary(), "facts": pa.binary()}


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers; bytes of equal weight lie side by side, so small numbers take little room."""
    rows = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    planes = np.empty(rows.shape[::-1], dtype=np.uint8)
    for k in range(len(planes)):  # much faster than copying the transposed array at once
        planes[k] = rows[:, k]
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    rows = np.empty(planes.shape[::-1], dtype=np.uint8)
    for k in range(len(planes)):
        rows[:, k] = planes[k]
    return rows.view(kind).ravel()


def _brief(values: np.ndarray) -> np.ndarray:
    """Floating-point numbers to nearly ten digits, whose last bytes are 0 and take no room when packed."""
    return ((values.astype("<f8").view(np.uint64) + np.uint64(1 << 19)) >> np.uint64(20) << np.uint64(20)).view("<f8")


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, each as its distance from the one before."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, "<u8"), dtype=np.uint64)


def _most_used(uses: np.ndarray) -> np.ndarray:
    """Positions of the greatest numbers first; equal ones stay in order."""
    return np.argsort(-uses.astype(np.int64), kind="stable").astype(np.uint32)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the first position of each, and every key's place among them, as ``np.unique`` finds them.

    Plain numbers are sorted many times faster than positions by key, so each key's position
    stands in its last bits. Keys that differ only in the bits lost to it are rare.
    """
    if not len(keys):
        return keys, np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint32)
    least, room = keys.min(), len(keys).bit_length()
    lost = max(int(keys.max() - least).bit_length() + room - 64, 0)
    packed = (keys - least) >> np.uint64(lost) << np.uint64(room) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & np.uint64((1 << room) - 1)).astype(np.int64)
    ordered = keys[order]
    if lost and (ordered[1:] < ordered[:-1]).any():
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    place = np.empty(len(keys), dtype=np.uint32)
    place[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    return ordered[new], order[new], place


def _blocks(docs: DataFrame, train: Column) -> DataFrame:
    """Texts as places among their block's distinct words, most used first; an end follows each text.

    The words' hashes are sorted; with how often each is used they tell the order of the places.
    """

    def cut(batches):
        number, part = 0, TaskContext.get().partitionId()

        def block(held):
            tokens, ids, sizes, train = (np.concatenate(x) for x in zip(*held))
            words, _, found = _distinct(tokens)
            uses = np.bincount(found)
            places = np.empty(len(words), dtype="<u4")
            places[_most_used(uses)] = np.arange(len(words))
            row = [[(part << 32) + number], [ids], [sizes], [_packed(train.astype(np.uint8))], [_packed_keys(words)],
                   [_packed(uses.astype("<u4"))], [_packed(places[found])]]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)],
                                              ["block", "doc_ids", "sizes", "train", "words", "uses", "places"])

        held, size = [], 0
        for batch in batches:
            ids, own = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2).to_numpy(zero_copy_only=False)
            for at, to, words in word_groups(batch.column(1)):
                n = words.counts()
                tokens = np.full(len(words.starts) + len(n), END, dtype=np.uint64)
                tokens[np.arange(len(words.starts)) + np.repeat(np.arange(len(n)), n)] = words.hashes()
                held.append((tokens, ids[at:to], n + 1, own[at:to]))
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield block(held)
                    held, size, number = [], 0, number + 1
        if held:
            yield block(held)

    return docs.select("doc_id", "text", train.alias("train")).mapInArrow(cut, _BLOCK)


class _Runs(NamedTuple):
    """A block's distinct runs of some number of tokens, sorted by key."""

    keys: np.ndarray
    before: np.ndarray | None  # place of the run without its last token among the shorter runs
    after: np.ndarray | None   # the same without its first token
    at: np.ndarray             # tokens that end a run
    place: np.ndarray          # for every token, the run that it ends


class _Totals(NamedTuple):
    """What is known of each run in all blocks."""

    count: np.ndarray   # in training texts
    tested: np.ndarray  # whether it is in other texts
    shared: np.ndarray  # whether more than one block has it
    stands: np.ndarray  # true in just one of these blocks


def _once(method):
    """Keep a block's result for each order as long as the block."""
    @wraps(method)
    def held(self, order: int):
        key = method.__name__, order
        if key not in self.held:
            self.held[key] = method(self, order)
        return self.held[key]

    return held


class _Block:
    """One block's tokens, and what the buckets answered about its runs of tokens."""

    def __init__(self, row: dict, bits: int = 64, facts: Sequence[np.ndarray] = ()):
        self.row, self.bits, self.facts = row, bits, facts
        self.words = _unpacked_keys(row["words"])
        self.sizes = np.array(row["sizes"], dtype=np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.token = _most_used(_unpacked(row["uses"], "<u4"))[_unpacked(row["places"], "<u4")]
        self.held: dict[tuple[str, int], object] = {}

    @_once
    def runs(self, order: int) -> _Runs:
        if order == 1:
            return _Runs(self.words, None, None, np.arange(len(self.token), dtype=np.int32), self.token)
        shorter = self.runs(order - 1)
        ends = np.ones(len(self.token), dtype=bool)
        for k in range(order - 2):
            ends[self.first[self.first + k < len(ends)] + k] = False
        at = np.flatnonzero(ends).astype(np.int32)
        before = shorter.place[at - 1]  # a text follows an end, as the block's last token is
        keys = mix(mix(shorter.keys)[before] + self.words[self.token[at]]) >> np.uint64(64 - self.bits)
        keys, first, found = _distinct(keys)
        place = np.zeros(len(self.token), dtype=np.uint32)
        place[at] = found
        return _Runs(keys, before[first], shorter.place[at[first]], at, place)

    def own(self, order: int) -> np.ndarray:
        """How often each run ends in this block's training texts, and in its other texts."""
        runs, other = self.runs(order), np.repeat(_unpacked(self.row["train"], "u1") == 0, self.sizes)
        uses = np.bincount(runs.place[runs.at].astype(np.int64) << 1 | other[runs.at], minlength=2 * len(runs.keys))
        return np.ascontiguousarray(uses.reshape(-1, 2).T)

    def asks(self, order: int) -> np.ndarray:
        """Which runs other blocks may have as well."""
        runs = self.runs(order)
        if order == 1:
            return np.ones(len(runs.keys), dtype=bool)
        shared = self.totals(order - 1).shared
        return shared[runs.before] & shared[runs.after]

    @_once
    def totals(self, order: int) -> _Totals:
        asked, answer = self.asks(order), self.answer(f"counts{order}", "<i8")
        if asked.all():
            told = answer
        else:
            count, tested = self.own(order)
            told = count << 3 | (tested > 0) << 2 | 1
            told[asked] = answer
        return _Totals(told >> 3, told & 4 > 0, told & 2 > 0, told & 1 > 0)

    def successors(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the discounts take off each run's successors, and their probabilities after one token less.

        Each longer run is taken in one block only. Also tells for which runs the sums over all blocks are needed here.
        """
        runs, longer, size = self.runs(order + 1), self.totals(order + 1), len(self.runs(order).keys)
        used = longer.stands & (longer.count > 0)
        before, n = runs.before[used], longer.count[used]
        lost = n - _discounted(n, discounts(self.facts[order]))
        sums = np.stack([np.bincount(before, x, size) for x in (lost, self.chances(order)[runs.after[used]])])
        needed = self.totals(order).count > RELIABLE
        needed[runs.before[longer.count == 0]] = True
        return sums, needed, self.spreads(order) & (needed | (sums[1] > 0))

    def spreads(self, order: int) -> np.ndarray:
        """Runs whose successors lie in several blocks and matter: some may be unseen, or none discounted."""
        known = self.totals(order)
        return known.shared & (known.count > 0) & (known.tested | (known.count > RELIABLE))

    @_once
    def chances(self, order: int) -> np.ndarray:
        """Probability of each run's last token after the others."""
        n = self.totals(order).count
        if order == 1:
            return _alone(n, self.facts[0])
        runs, whole = self.runs(order), self.totals(order - 1).count
        sums, _, asked = self.successors(order - 1)
        left = _left_over(sums)
        left[self.totals(order - 1).shared] = 0  # not needed unless asked for
        left[asked] = self.answer(f"spread{order - 1}", "<f8")
        back = np.where(whole > 0, np.abs(left) / np.maximum(whole + (left < 0), 1), 1.0)
        whole = np.maximum(whole + (left < 0), 1)
        return np.where(n > 0, _discounted(n, discounts(self.facts[order - 1])) / whole[runs.before],
                        back[runs.before] * self.chances(order - 1)[runs.after])

    def answer(self, name: str, kind: str) -> np.ndarray:
        return np.concatenate([_unpacked(part, kind) for part in self.row[name]])


def _over_blocks(df: DataFrame, work, types: dict[str, pa.DataType], schema: str, bits: int, facts: Sequence[np.ndarray]) -> DataFrame:
    facts = tuple(facts)

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                columns = work(_Block(batch.slice(k, 1).to_pylist()[0], bits, facts))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    return df.mapInArrow(run, schema)


def _facts(counts: np.ndarray) -> np.ndarray:
    """How many of the counts are 1, 2, ... RELIABLE + 1, how many are not 0, and their sum."""
    seen = np.bincount(np.minimum(counts, RELIABLE + 2), minlength=RELIABLE + 3)
    return np.concatenate([seen[1:RELIABLE + 2], [seen[1:].sum(), counts.sum()]]).astype("<f8")


def _exchanged(blocks: DataFrame, ask, add, name: str, buckets: int, key_bits: int, bits: int, facts: Sequence[np.ndarray]) -> DataFrame:
    """Rows of ``block``, ``bucket`` and ``part``: what all blocks say about a bucket of keys, given back in each block's order.

    ``ask`` gives a block's sorted distinct keys below ``2 ** key_bits``, rows of numbers, one a key,
    and facts about what it doesn't ask for. ``add`` makes one answer a key from all keys' places
    among the distinct ones and the numbers. The facts of a bucket have no block.
    """
    starts = np.array([(k << key_bits) // buckets for k in range(1, buckets)], dtype=np.uint64)

    def deal(b):
        keys, own, known = ask(b)
        edges = np.concatenate([[0], np.searchsorted(keys, starts), [len(keys)]]).astype(np.int64)
        used = np.flatnonzero(np.diff(edges)) if len(keys) else np.array([b.row["block"] % buckets])  # every block gets an answer
        spans = [slice(edges[k], edges[k + 1]) for k in used]
        return (used, [b.row["block"]] * len(used), [_packed_keys(keys[s]) for s in spans],
                [_packed(own[:, s].ravel()) for s in spans], [_packed(known)] + [None] * (len(used) - 1))

    def total(table: pa.Table) -> pa.Table:
        keys = [_unpacked_keys(k) for k in table.column("keys").to_pylist()]
        own = [_unpacked(x, own_kind) for x in table.column("own").to_pylist()]
        own = np.concatenate([x.reshape(-1, len(k)) if len(k) else x.reshape(rows, 0) for x, k in zip(own, keys)], axis=1)
        _, first, place = _distinct(np.concatenate(keys))
        told, facts = add(first, place, own)
        facts = sum((_unpacked(x, "<f8") for x in table.column("facts").to_pylist() if x), facts)
        parts = [_packed(x) for x in np.split(told, np.cumsum([len(k) for k in keys])[:-1])]
        return pa.table({"block": pa.array([*table.column("block").to_pylist(), None], pa.int64()),
                         "bucket": pa.array([table.column("bucket")[0].as_py()] * (len(parts) + 1), pa.int32()),
                         "part": pa.array([*parts, _packed(facts)], pa.binary())})

    own_kind, rows = ("<i8", 2) if add is _add_counts else ("<f8", 3)
    asked = _over_blocks(blocks, deal, _ASKED, "bucket int, block bigint, keys binary, own binary, facts binary", bits, facts)
    return stored_alone(asked.groupBy("bucket").applyInArrow(total, "block bigint, bucket int, part binary"), name)


def _add_counts(first: np.ndarray, place: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count, tested = (np.bincount(place, x, len(first)).astype(np.int64) for x in own)
    told = (count << 3 | (tested > 0) << 2 | (np.bincount(place, minlength=len(first)) > 1) << 1)[place]
    told[first] |= 1
    return told, _facts(count)


def _add_successors(first: np.ndarray, place: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    left = _left_over(np.stack([np.bincount(place, x, len(first)) for x in own[:2]]))
    return _brief(np.where(own[2] > 0, left[place], 0.0)), np.zeros(RELIABLE + 3)


def _answers(added: DataFrame, name: str) -> DataFrame:
    return added.where("block is not null").groupBy("block").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("bucket", "part"))), lambda x: x["part"]).alias(name))


def _all_facts(added: DataFrame) -> np.ndarray:
    def gather(batches):
        total = np.zeros(RELIABLE + 3)
        for batch in batches:
            for x in batch.column(0).to_pylist():
                total += _unpacked(x, "<f8")
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    return sum((np.frombuffer(r[0]) for r in added.where("block is null").select("part").mapInArrow(gather, "part binary").collect()),
               np.zeros(RELIABLE + 3))


def discounts(facts: np.ndarray) -> np.ndarray:
    """The share of each count 0 to RELIABLE that Good-Turing keeps; from how many keys have counts 1, 2, ..."""
    n = np.concatenate([[0], facts[:RELIABLE + 1]])
    keep = np.ones(RELIABLE + 2)
    last = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    for c in range(1, RELIABLE + 1):
        share = ((c + 1) * n[c + 1] / (c * n[c]) - last) / (1 - last) if n[c] and last < 1 else 0.0
        keep[c] = share if 0 < share < 1 else (c - 0.5) / c  # too few counts for an estimate
    return keep


def _discounted(counts: np.ndarray, keep: np.ndarray) -> np.ndarray:
    return counts * keep[np.minimum(counts, RELIABLE + 1).astype(np.int64)]


def _alone(counts: np.ndarray, unigrams: np.ndarray) -> np.ndarray:
    """Probability of each word by itself; those without a count share what the discounts leave."""
    keep, n = discounts(unigrams), unigrams[-1]
    seen = n - sum(c * unigrams[c - 1] * (1 - keep[c]) for c in range(1, RELIABLE + 1))
    unseen = max(n - seen, 0.5)  # any unknown word counts as one more word
    return np.where(counts > 0, _discounted(counts, keep), unseen) / (seen + unseen)


def _left_over(sums: np.ndarray) -> np.ndarray:
    """What a word's known successors leave, over the share of other words by themselves; negative where no discount left anything.

    There one more count is left, so that other words are never impossible.
    """
    lost, covered = sums
    return np.where(lost > 0, lost, -1.0) / np.maximum(1 - covered, 1e-12)


_SCORES = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(),
           "base_score": pa.float64(), "score": pa.float64()}


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of every text under the model of the rows where ``train`` is true.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased;
    an end follows each text, so a null or empty text is one token. Columns: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (words
    alone, one added to each count) and ``score`` (the backoff model). Repeated rows count
    and are scored as often as they occur. Without training rows every word is unknown.
    """
    blocks = stored_alone(_blocks(docs, F.coalesce(train, F.lit(False))), "blocks")
    n_blocks, tokens = blocks.select(F.count(F.lit(1)), F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x)), F.lit(0))).first()
    blocks = blocks.repartition(max(n_blocks, 1), "block")  # tasks hold few blocks and their answers at once, whatever the table's size
    buckets, bits = 1 + tokens // BUCKET_KEYS, min(64, SPARE_BITS + math.ceil(math.log2(tokens + 1)))
    facts: list[np.ndarray] = []

    def counts(order):
        def ask(b):
            asked, own = b.asks(order), b.own(order)
            return b.runs(order).keys[asked], own[:, asked], _facts(own[0, ~asked])

        return ask

    def successors(order):
        def ask(b):
            sums, needed, asked = b.successors(order)
            lost, covered = sums[:, asked]
            covered = np.rint(covered * COVERED_STEPS) / COVERED_STEPS  # only its distance from 1 matters
            return b.runs(order).keys[asked], np.stack([_brief(lost), covered, needed[asked]]), np.zeros(RELIABLE + 3)

        return ask

    for order in range(1, ORDER + 1):
        key_bits = 64 if order == 1 else bits
        added = _exchanged(blocks, counts(order), _add_counts, f"counts{order}", buckets, key_bits, bits, facts)
        facts.append(_all_facts(added))
        blocks = blocks.join(_answers(added, f"counts{order}"), "block")
        if order > 1:
            added = _exchanged(blocks, successors(order - 1), _add_successors, f"spread{order - 1}", buckets, 64 if order == 2 else bits, bits, facts)
            blocks = blocks.join(_answers(added, f"spread{order - 1}"), "block")
    n_train, n_words = float(facts[0][-1]), float(facts[0][-2])

    def score(b):
        counts = b.totals(1).count
        base = np.log10((counts + 1) / (n_train + n_words + 1))
        whole = np.zeros(len(b.token))
        for order in range(2, ORDER + 1):  # the longest run that a token ends replaces the shorter ones
            runs = b.runs(order)
            whole[runs.at] = np.log10(b.chances(order))[runs.place[runs.at]]
        known, base, whole = (np.add.reduceat(x, b.first) for x in ((counts > 0).astype(np.int64)[b.token], base[b.token], whole))
        return b.row["doc_ids"], b.sizes, known, np.full(len(b.sizes), int(n_train)), base, whole

    return _over_blocks(blocks, score, _SCORES, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
                        bits, facts)
