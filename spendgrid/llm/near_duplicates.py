"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

A document is the set of its word shingles. One permutation of 32-bit numbers
places the shingles, a second one, shifted circularly by a step per coordinate,
gives every coordinate of the signature: two permutations instead of hundreds.
Coordinates are grouped in bands; documents that agree in a band, directly or
through others, form a family. Families are small, so every pair inside one can be
compared on the full sets, in tiles of bounded size, and only a tree of the
confirmed links leaves a tile.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.llm.components import components
from spendgrid.llm.storage import stored
from spendgrid.llm.words import mix, word_groups
from spendgrid.operators.joins import small_side

SHINGLE = 5
ROWS = 6
#: The chance that no band shows a pair of exactly the wanted similarity.
MISS = 1e-5
#: Documents and words on one side of a tile, about.
TILE_DOCS, TILE_WORDS = 512, 1_000_000
#: Shingles (matrix columns) compared at once.
COLUMNS = 4096
#: Family members are sent to the text scan up to this number; more are joined with a shuffle.
BROADCAST_MEMBERS = 1_000_000

_STEP = np.uint32(0x9E3779B1)


def shingle_sets(column: pa.Array, width: int = SHINGLE) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Fewer than ``width`` words make one shingle; a null text or one without words has none.
    """
    out = []
    for _, _, words in word_groups(column):
        h = words.hashes()
        joined = np.zeros(max(len(h) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            joined = mix(joined + np.uint64(k + 1)) + h[k:k + len(joined)] if len(joined) else joined
        joined = mix(joined)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= width:
                out.append(np.unique(joined[a:b - width + 1]))
            elif b > a:
                short = np.array([b - a], dtype=np.uint64)
                for word in h[a:b]:
                    short = mix(short) + word
                out.append(mix(short))
            else:
                out.append(np.zeros(0, dtype=np.uint64))
    return out


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """``size`` coordinates for each non-empty set: the least shifted and permuted place of its shingles."""
    places = _permute((np.concatenate(sets) >> np.uint64(32)).astype(np.uint32))
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), size), dtype=np.uint32)
    for k in range(size):
        shift = np.uint32((k * int(_STEP)) & 0xFFFFFFFF)
        out[:, k] = np.minimum.reduceat(_permute(places + shift), first)
    return out


def band_count(percent: int, rows: int = ROWS, miss: float = MISS) -> int:
    """Bands needed for a pair at the threshold to agree in one, but for a chance of ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** rows))


def _features(docs: DataFrame, bands: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, a hash of the whole set and one of each band."""

    def features(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = shingle_sets(part.column(1))
                whole = [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                full = [s for s in sets if len(s)]
                hashes = iter(())
                if full:
                    rows = signatures(full, bands * ROWS).reshape(len(full), bands, ROWS).astype(np.uint64)
                    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), rows.shape[:2])
                    for k in range(ROWS):
                        key = mix(key + rows[:, :, k])
                    hashes = iter(key.view(np.int64).tolist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), part.column(2), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.int64()),
                     pa.array([next(hashes) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "text_hash", "n_shingles", "whole", "bands"])

    return docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(
        features, "doc_id bigint, text_hash bigint, n_shingles bigint, whole bigint, bands array<bigint>")


def _overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shingles that each set of ``left`` shares with each of ``right``, as products of 0/1 matrices."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times[column] > 1
    place = np.cumsum(times > 1) - 1
    row, column = row[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        block[row[a:b], column[a:b] - start] = 1
        out += block[left] @ block[right].T
    return out


def _tree(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For ``n`` rows linked by ``a``-``b``, the first row of each one's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _confirmed(percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("doc_id").to_numpy(), kind="stable")
        table = table.take(pa.array(order))
        ids, block = table.column("doc_id").to_numpy(), table.column("block").to_numpy()
        sets = shingle_sets(table.column("text"))
        sizes = np.array([len(s) for s in sets])
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        both = _overlaps(sets, left, right).astype(np.int64)
        union = sizes[left][:, None] + sizes[right][None, :] - both
        x, y = np.nonzero(100 * both >= percent * union)
        root = _tree(left[x], right[y], len(ids))
        linked = root != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return confirm


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar texts.

    Two documents are linked if they share at least ``percent`` % of their shingles'
    union. Columns: ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group) and ``kept`` (whether it is this
    one). A text without words, or null, is alone. Repeated rows of a document fare
    alike; different texts under one id are all compared, and what is like any of them
    joins the id's group. Rows without an id never stand for others.
    """
    features = stored(_features(docs, band_count(percent)), "shingles")
    # Equal sets are one class from here on, whatever the number of copies.
    classes = features.where("n_shingles > 0").groupBy("whole", "n_shingles").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))).alias("first"), F.any_value("bands").alias("bands"))
    classes = classes.where("first is not null").select("whole", "n_shingles", F.col("first.doc_id").alias("id"), "first.text_hash", "bands")
    classes = stored(classes, "classes")
    agreed = classes.select("id", F.explode("bands").alias("band"))
    hubs = agreed.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last")
    families = components(agreed.join(hubs.select("band", "hub"), "band").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    links = components(_links(docs, classes, families, percent))
    groups = classes.join(links, "id", "left").select("whole", "n_shingles", F.coalesce("root", "id").alias("group"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("group", "doc_id")).otherwise(F.col("doc_id"))
    found = features.select("doc_id", "text_hash", "n_shingles", "whole").join(groups, ["whole", "n_shingles"], "left")
    return found.select("doc_id", "text_hash", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def _links(docs: DataFrame, classes: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (``a``, ``b``) inside families; a large family is compared tile by tile."""
    members = families.select("id", F.col("root").alias("family")).union(families.select("root", "root").distinct())
    sized = classes.select("id", "text_hash", "n_shingles").join(members, "id")
    blocks = sized.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / TILE_DOCS), F.ceil(F.sum("n_shingles") / TILE_WORDS)).cast("int").alias("blocks"))
    members = stored(sized.drop("n_shingles").join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), "families")
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), "doc_id", "text").join(
        small_side(members, BROADCAST_MEMBERS), ["id", "text_hash"]).dropDuplicates(["id", "text_hash"])
    tiles = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "text")
    return tiles.groupBy("family", "low", "high").applyInArrow(_confirmed(percent), "a bigint, b bigint")
