"""Jobs ``(spark, data_dir) -> DataFrame`` that apply the operators to whole tables.

``data_dir`` holds ``documents``, ``labels``, ``pages``, ``embeddings`` and
``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.llm import (contamination, divergence, language_id, language_model, mixing, near_duplicates, neighbours, pseudonyms, rollups,
                           token_files, toxicity, urls)
from spendgrid.llm.storage import ship_package, stored
from spendgrid.session import work_dir

#: (host, path, verdict) of the sites known to be wanted or not.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compressed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a compressed token file and list what it holds, read back."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, data_dir, "documents"), path)
    found = token_files.read_tokens(spark, path)
    return found.select("doc_id", "start", F.col("size").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that a mix of all sources at weights 1, 2, 3 takes, and its source's target."""
    mix = mixing.mixture(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a lexicon learnt from two thirds of the labels; the rest are held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    lexicon = toxicity.learn_lexicon(docs, labels.where(~held_out))
    scored = toxicity.score_texts(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item, and how many items they come from."""
    found = contamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every vector whose id is divisible by 50."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 50 = 0"), vectors)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of at least 85 % common five-word shingles, and the one kept of each group."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), 85).drop("text_hash")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each web page by its URL: by the longest rule that fits, else by the character models."""
    return urls.judge(_table(spark, data_dir, "pages"), URL_RULES)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a backoff model of six sevenths of them; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by keyed pseudonyms of the same format.

    Without a key in ``spendgrid.pseudonym.key`` one is drawn and forgotten: nobody can undo the
    pseudonyms then, and those of another run don't match them.
    """
    key = spark.conf.get("spendgrid.pseudonym.key", None) or secrets.token_hex(16)
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a rollup kept by batches of changes.

    Half of the documents come first and half later, these without their language, which a
    revision adds. Some are withdrawn and restored, and the first batch is sent twice.
    """
    path = work_dir(spark, "rollup")
    counts = stored(rollups.token_numbers(_table(spark, data_dir, "documents"), "byte_bpe_50k"), "counts")
    early = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    first, later = counts.where(early), counts.where(~early)
    unread, withdrawn = later.withColumn("lang", F.lit(None).cast("string")), first.where("doc_id % 10 = 0")
    for batch, changes in [("first", rollups.added(first)), ("later", rollups.added(unread)), ("languages", rollups.revised(unread, later)),
                           ("withdrawn", rollups.deleted(withdrawn)), ("first", rollups.added(first)), ("restored", rollups.added(withdrawn))]:
        rollups.commit(changes, path, batch)
    return rollups.totals(spark, path)


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source are from those of the other sources of its language, and its telling terms."""
    return divergence.source_divergences(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; the rest are held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    named = language_id.identify(docs, language_id.learn_languages(docs, ~held_out))
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
