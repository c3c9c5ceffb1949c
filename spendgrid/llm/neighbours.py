"""Nearest neighbours by cosine with a block matrix join.

Queries and candidates are cut into blocks, and each pair of blocks is one tile. A
tile multiplies 8-bit codes of the vectors; what the rounding can have changed is
bounded by the length of the remainders, so only pairs that may still be among the
nearest are computed again from the original vectors. Each tile keeps its best
few per query, and these are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192
#: Pairs computed again at once.
PAIRS = 1 << 15
#: Above rounding errors of the products themselves.
SLACK = 1e-5


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, empty or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, dims)


def _coded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of vectors of length 1, the length of a code step, and of the remainder."""
    step = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / step[:, None]).astype(np.int8)
    return codes, step, np.sqrt(((x - codes * step[:, None]) ** 2).sum(axis=1))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of codes: a float holds whole numbers up to 2**24."""
    kind = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    return a.astype(kind) @ b.astype(kind).T


def _best(k: int):
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return empty
        dims = queries.column("dims")[0].as_py()
        q_id, c_id = queries.column("id").to_numpy(), candidates.column("id").to_numpy()
        q, c = _matrix(queries.column("vector"), dims), _matrix(candidates.column("vector"), dims)
        q_size, c_size = np.sqrt((q * q).sum(axis=1)), np.sqrt((c * c).sum(axis=1))
        q_code, q_step, q_left = _coded(q / q_size[:, None])
        c_code, c_step, c_left = _coded(c / c_size[:, None])
        near = _product(q_code, c_code) * q_step[:, None] * c_step[None, :]
        off = q_left[:, None] + (1 + q_left[:, None]) * c_left[None, :] + SLACK
        near[q_id[:, None] == c_id[None, :]] = -np.inf
        least = near - off
        if len(c_id) > k:
            least = np.partition(least, -k, axis=1)[:, -k:]
        rows, cols = np.nonzero((near + off >= least.min(axis=1, keepdims=True)) & np.isfinite(near))
        heaps: dict[int, list[tuple[float, int]]] = {}
        for at in range(0, len(rows), PAIRS):
            a, b = rows[at:at + PAIRS], cols[at:at + PAIRS]
            scores = (q[a] * c[b]).sum(axis=1) / (q_size[a] * c_size[b])
            for row, entry in zip(a.tolist(), zip(scores.tolist(), (-c_id[b]).tolist())):
                heap = heaps.setdefault(row, [])
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
        found = [(int(q_id[row]), -minus_id, score) for row, heap in heaps.items() for score, minus_id in heap]
        if not found:
            return empty
        ids, vecs, scores = zip(*found)
        return pa.table({"query_id": pa.array(ids, pa.int64()), "vec_id": pa.array(vecs, pa.int64()), "score": pa.array(scores, pa.float64())})

    return best


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, the query's own id left out.

    Both tables have ``vec_id`` and ``embedding``. Columns: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. The result is exact. Vectors
    that are null, empty, zero or hold null or non-finite components take no part,
    and vectors of different lengths are never compared.
    """
    def ready(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
            F.col("vec_id").cast("bigint").alias("id"), F.size("embedding").alias("dims"), vector.alias("vector"))

    queries, vectors = ready(queries), ready(vectors)
    high = -(-max(queries.count(), 1) // QUERY_BLOCK)
    wide = -(-max(vectors.count(), 1) // CANDIDATE_BLOCK)

    def tiles(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        placed = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    # Every candidate meets every query once, in tiles of bounded size.
    found = (tiles(queries, "q", high, "c", wide).groupBy("dims", "q", "c")
             .cogroup(tiles(vectors, "c", wide, "q", high).groupBy("dims", "q", "c"))
             .applyInArrow(_best(k), "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
