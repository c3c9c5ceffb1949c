"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` of every id in ``links`` (``a``, ``b``) but the roots themselves.

    ``root`` is the smallest id that can be reached. Alternates two steps: every id
    hands its larger neighbours to the smallest one it knows, then its smaller ones.
    Each step is a join and an aggregation; the number of rounds grows with the
    logarithm of the longest path. Links of an id to itself and null ids are ignored.
    """
    down = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        down = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .where("a != b").distinct())
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        joined = down.join(least, "a")
        down = stored(joined.select("a", F.col("least").alias("b"))
                      .union(joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct(), "links")
        now = tuple(down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return down.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now
