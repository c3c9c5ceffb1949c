"""Token totals kept current from batches of changes.

A batch holds signed changes: a new document adds one document and its tokens, a
deleted one takes them away, a recount adds the difference. Only their sums by
source, language and tokenizer version are stored, so totals never need the
documents again. A batch that is sent twice, or was half written when its job was
lost, counts once.
"""

from __future__ import annotations

import time
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.llm.encode import encoder, tokenizer_file

BY = ["source", "lang", "tokenizer"]
_DELTAS = ("batch string, attempt string, parts bigint, source string, lang string, tokenizer string, "
           "documents bigint, tokens bigint")


def token_numbers(docs: DataFrame, version: str, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (the ``version`` given) and ``tokens`` of each whole text (null: 0)."""
    path = tokenizer_file(tokenizer)

    def count(batches):
        code = encoder(path)
        for batch in batches:
            tokens = []
            for at in range(0, batch.num_rows, 256):
                tokens += [len(x) for x in code.encode(batch.column(3).slice(at, 256).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    counted = docs.select(F.col("doc_id").cast("bigint"), "source", "lang", "text").mapInArrow(
        count, "doc_id bigint, source string, lang string, tokens bigint")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def added(counts: DataFrame) -> DataFrame:
    """Changes that new documents make."""
    return counts.select(*BY, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that removed documents make."""
    return counts.select(*BY, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes from one count of some documents to another; source, language and version may differ as well."""
    return deleted(before).union(added(after))


def _whole(deltas: DataFrame) -> DataFrame:
    """The attempts of which every row is there."""
    return deltas.groupBy("batch", "attempt").agg(F.count(F.lit(1)).alias("found"), F.max("parts").alias("parts")).where("found = parts")


def _committed(spark: SparkSession, path: str, batch: str) -> bool:
    try:
        deltas = spark.read.schema(_DELTAS).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False  # the first batch makes the folder
    return not _whole(deltas.where(F.col("batch") == batch)).isEmpty()


def commit(changes: DataFrame, path: str, batch: str) -> None:
    """Add a batch of changes to the rollup at ``path``; a batch id that is there already changes nothing.

    Every attempt writes files of its own and states how many rows belong to it, so
    readers can tell whole attempts from broken ones without any lock. Of attempts that
    ran at the same time, the one that began to write first counts.
    """
    if _committed(changes.sparkSession, path, batch):
        return
    sums = changes.groupBy(*BY).agg(F.sum("documents").cast("bigint").alias("documents"), F.sum("tokens").cast("bigint").alias("tokens"))
    # A row without numbers marks the batch as done even if nothing changed.
    done = changes.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(c) for c in BY],
                                                *[F.lit(0).cast("bigint").alias(c) for c in ("documents", "tokens")])
    sums = sums.unionByName(done).persist()
    try:
        parts = sums.count()
        sums.select(F.lit(batch).alias("batch"), F.lit(f"{time.time_ns():020d}-{uuid.uuid4().hex}").alias("attempt"), F.lit(parts).cast("bigint").alias("parts"),
                    *BY, "documents", "tokens").write.mode("append").parquet(path)
    finally:
        sums.unpersist()


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, over all committed batches.

    Null is a source or language of its own. Groups whose documents are all gone are left out.
    """
    deltas = spark.read.schema(_DELTAS).parquet(path)
    chosen = _whole(deltas).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    sums = deltas.join(chosen, ["batch", "attempt"]).groupBy(*BY).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")
