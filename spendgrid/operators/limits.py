"""Ordering operators: fair round-robin caps, global positions and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.schema import RESULT_LIMIT
from spendgrid.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position within its partition in the low 33 bits


def fair_limit(df: DataFrame, group: str, order: Sequence[str], limit: int = RESULT_LIMIT) -> DataFrame:
    """Take one row of each group in turn until ``limit`` rows are taken.

    Within a group rows go by ``order``; groups go by their first row in that
    order. Adds ``rn`` (position within the group) and ``out_order``.
    ``row_number() <= limit`` lets Spark cut every group to ``limit`` rows on
    the map side, so a huge group never reaches one task whole.
    """
    in_group = Window.partitionBy(group).orderBy(*order)
    head = df.withColumn("rn", F.row_number().over(in_group)).where(F.col("rn") <= limit)
    firsts = head.where(F.col("rn") == 1).select(group, *[F.col(c).alias(f"_first_{c}") for c in order])
    group_rank = Window.orderBy(*[f"_first_{c}" for c in order])
    ranked_groups = firsts.select(group, F.row_number().over(group_rank).alias("_grp"))
    # `head` holds at most `limit` rows per group, so the final ordering runs over a small set.
    picked = head.join(ranked_groups, group).select(*df.columns, "rn", "_grp")
    take = Window.orderBy("rn", "_grp")
    return (
        picked.withColumn("out_order", F.row_number().over(take))
        .where(F.col("out_order") <= limit)
        .drop("_grp")
        .withColumn("rn", F.col("rn").cast("int"))
        .withColumn("out_order", F.col("out_order").cast("int"))
    )


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  total_name: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in a total order, computed in parallel.

    Rows are range-partitioned and sorted, each row's place inside its
    partition is read from ``monotonically_increasing_id`` and the partition
    offsets come from the per-partition counts (one row per partition). The
    sorted rows are checkpointed first so both uses see the same partitions.
    ``total_name`` also adds the total row count.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    by_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(by_part), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    # One row per partition: a bounded broadcast.
    out = ordered.withColumn("_part", part).withColumn("_local", local).join(F.broadcast(offsets), "_part")
    out = out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
    if total_name:
        out = out.withColumn(total_name, F.col("_total").cast("bigint"))
    return out.drop("_mid", "_part", "_local", "_offset", "_total")


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of a total order with their 1-based rank (a map-side top-k)."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
