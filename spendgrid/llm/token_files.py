"""Compressed token files: ids under one Huffman code built from the whole corpus.

Layout of a token folder (all Parquet, so any store Spark writes to will do):

- ``codebook``: ``id``, ``length``; the canonical code follows from the lengths.
- ``blocks``: rows of consecutive documents in ascending ``doc_id`` order:
  ``part``, ``block`` (their order), ``tokens``, the lists ``doc_ids`` and ``sizes``,
  ``payload`` (each document from a whole byte on) and ``marks`` (64-bit
  little-endian bit offsets of every 128th token of each document). A block decodes
  without any other, and each run of 128 tokens without the rest of its block.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendgrid.llm.encode import encoder, tokenizer_file
from spendgrid.llm.huffman import RUN, Codebook, code_lengths
from spendgrid.llm.storage import stored

END_ID = 0
TEXTS_AT_ONCE = 256
BLOCK_BYTES = 1 << 18
FILE_TOKENS = 1 << 28

_CODED = "doc_id bigint, size bigint, payload binary, marks binary"
_BLOCKS = ("part int, block int, tokens bigint, doc_ids array<bigint>, sizes array<bigint>, "
           "payload binary, marks binary")


def token_ids(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``size`` and ``ids`` of every text with ``end_id`` after it.

    ``ids`` holds the low bytes of all ids, then the next bytes, and so on, which compresses better than whole ids.
    """

    def encode(batches):
        code = encoder(tokenizer)
        end = np.array([end_id], dtype=code.dtype)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                ids = [np.concatenate([x, end]) for x in code.encode(rows.column(1).to_pylist())]
                planes = [x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).cast(pa.int64()), pa.array([len(x) for x in ids], pa.int64()), pa.array(planes, pa.binary())],
                    ["doc_id", "size", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, size bigint, ids binary")


def _ids(planes: bytes, size: int) -> np.ndarray:
    """The ids that ``token_ids`` took apart."""
    apart = np.frombuffer(planes, dtype=np.uint8).reshape(-1, size)
    return np.ascontiguousarray(apart.T).view(np.dtype(f"<u{len(apart)}")).ravel()


def token_counts(ids: DataFrame) -> DataFrame:
    """How often each id (``id``, ``n``) occurs in the rows of ``token_ids``."""

    def count(batches):
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                ids = [_ids(planes, size) for planes, size in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist())]
                found = np.bincount(np.concatenate(ids), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return ids.select("ids", "size").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def _codebook(rows: list) -> Codebook:
    lengths = np.zeros(max((r["id"] for r in rows), default=0) + 1, dtype=np.uint8)
    for r in rows:
        lengths[r["id"]] = r["length"]
    return Codebook(lengths)


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text (null: empty), append ``end_id`` and write the token folder ``path``.

    The texts are encoded once; the ids wait on shared storage while they are counted
    for the code. Only compressed ids are shuffled, into ascending ``doc_id`` order
    (null first; equal ids keep all their rows). The counts that reach the driver are at most one per
    vocabulary entry. An empty table gives an empty folder that reads back as no rows.
    """
    spark, tokenizer = docs.sparkSession, tokenizer_file(tokenizer)
    found = stored(token_ids(docs, tokenizer, end_id), "ids", compression="zstd")
    counted = sorted((r["id"], r["n"]) for r in token_counts(found).collect())
    counts = np.zeros(max((i for i, _ in counted), default=0) + 1, dtype=np.int64)
    for i, n in counted:
        counts[i] = n
    lengths = code_lengths(counts)
    spark.createDataFrame([(i, int(lengths[i])) for i, _ in counted], "id int, length int").coalesce(1).write.parquet(
        f"{path}/codebook")

    def coded(batches):
        encoder.cache_clear()  # all texts are encoded by now, and Python workers outlive their tasks
        book = Codebook(lengths)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                sizes = rows.column(1).to_numpy()
                ids = [_ids(x, n) for x, n in zip(rows.column(2).to_pylist(), sizes.tolist())]
                payload, first, marks = book.encode(np.concatenate(ids), np.concatenate([[0], np.cumsum(sizes)]))
                run = np.concatenate([[0], np.cumsum(-(-sizes // RUN))])
                own = [(marks[run[k]:run[k + 1]] - first[k] * 8).astype("<u8").tobytes() for k in range(len(ids))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array([payload[first[k]:first[k + 1]] for k in range(len(ids))], pa.binary()),
                     pa.array(own, pa.binary())], ["doc_id", "size", "payload", "marks"])

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(counts.sum()) // FILE_TOKENS))
    cuts = found.select(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    cuts = sorted(set(cuts or []))
    part = F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    ordered = (
        found.mapInArrow(coded, _CODED)
        .withColumn("part", F.greatest(part, F.lit(0)))
        .repartitionById(len(cuts) + 1, F.col("part").cast("int"))
        .sortWithinPartitions("doc_id")
    )
    ordered.select("part", "doc_id", "size", "payload", "marks").mapInArrow(_blocks, _BLOCKS).write.parquet(f"{path}/blocks")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the coded documents of one partition together in blocks."""
    number = itertools.count()

    def block(rows: list[tuple]) -> pa.RecordBatch:
        marks, base = [], 0
        for _, _, _, payload, own in rows:
            marks.append((np.frombuffer(own, dtype="<u8") + np.uint64(base * 8)).astype("<u8").tobytes())
            base += len(payload)
        part, doc_ids, sizes, payloads, _ = zip(*rows)
        values = [[part[0]], [next(number)], [sum(sizes)], [doc_ids], [sizes], [b"".join(payloads)], [b"".join(marks)]]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)],
                                          ["part", "block", "tokens", "doc_ids", "sizes", "payload", "marks"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            held.append(row)
            size += len(row[3])
            if size >= BLOCK_BYTES:
                yield block(held)
                held, size = [], 0
    if held:
        yield block(held)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start``, ``size`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers, the end id included.
    """
    lengths = _codebook(spark.read.parquet(f"{path}/codebook").collect()).lengths  # at most one row per vocabulary entry
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    heads = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Offsets need only the small columns: one row per block, then one per part.
    starts = (
        blocks.select("part", "block", "tokens")
        .withColumn("inside", F.coalesce(F.sum("tokens").over(in_part), F.lit(0)))
        .join(heads.select("part", before.alias("before")), "part")
        .select("part", "block", (F.col("before") + F.col("inside")).alias("start"))
    )

    def decoded(batches):
        book = Codebook(lengths)
        for batch in batches:
            for start, doc_ids, sizes, payload, marks in zip(*(c.to_pylist() for c in batch.columns)):
                sizes = np.array(sizes, dtype=np.int64)
                ids = book.decode(payload, np.frombuffer(marks, dtype="<u8"), sizes).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                own = [ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes), pa.array(own, pa.binary())],
                    ["doc_id", "start", "size", "ids"])

    return (blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "sizes", "payload", "marks")
            .mapInArrow(decoded, "doc_id bigint, start bigint, size bigint, ids binary"))
