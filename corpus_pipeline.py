"""From raw documents to token files: the stages of a training corpus.

Each stage takes (spark, docs, folder) and gives the documents that go on, with the
same columns; the last gives the encoded documents. ``folder`` holds the tables
``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.llm import contamination, mixing, near_duplicates, token_files, toxicity
from spendgrid.llm.storage import ship_package, stored
from spendgrid.session import work_dir


def whole() -> Column:
    """A document's own columns, apart from what a stage works out about it."""
    return F.struct("*").alias("document")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity lexicon, extended from the labels, doesn't reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_texts(docs.select("text", whole()), toxicity.learn_lexicon(docs, labels))
    return scored.where(F.col("score") < toxicity.CUT).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of rows with the same id and text one stays, also if the id is null. Different texts
    under one id are linked by it: one can go because another is like an earlier document.
    """
    groups = near_duplicates.near_duplicates(docs)
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).distinct()
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), whole())
    same = (F.col("text_hash") == F.col("dropped_hash")) & F.col("doc_id").eqNullSafe(F.col("dropped_id"))
    return hashed.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "text_hash"]).select("document.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item.

    Each text is judged by itself, whatever its document's id; the hashes of those that
    go are stored first, so that the texts needn't be shuffled if they are few.
    """
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = contamination.find_passages(docs.select(F.xxhash64("text").alias("doc_id"), "text"), items)
    dropped = stored(found.where("n_hit > 0").select(F.col("doc_id").alias("dropped_hash")).distinct(), "passages")
    hashed = docs.select(F.xxhash64("text").alias("text_hash"), whole())
    return hashed.join(dropped, F.col("text_hash") == F.col("dropped_hash"), "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the compressed token files and list what they hold: document, place, size and checksum of its ids."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(docs, path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "size", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next begins."""
    ship_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
