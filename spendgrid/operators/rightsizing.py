"""Cheaper instance types for underused machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.operators.joins import small_side

#: An underused machine needs so much of its processors and memory, at least.
NEEDED_SHARE = 0.5
TYPE_KEY = ["provider", "service", "instance_type"]


def cheaper_types(catalog: DataFrame, rates: DataFrame, needed: float = NEEDED_SHARE) -> DataFrame:
    """For each priced type, the cheapest type of the same cloud and service that is large enough.

    Columns: ``provider``, ``service``, ``instance_type``, ``target_type`` and ``saved_share`` of the price. A type is
    large enough with at least ``needed`` of the processors and of the memory, and worth a move if its
    hourly price is lower; of equally cheap ones the first name is taken. Types without any such target are left out.
    """
    prices = rates.where("unit = 'hour' and instance_type is not null").groupBy(*TYPE_KEY).agg(F.min("price_usd").alias("price"))
    sizes = catalog.select("provider", F.col("type_name").alias("instance_type"), "vcpus", "memory_gib")
    types = prices.join(sizes, ["provider", "instance_type"])
    targets = types.select("provider", "service", *[F.col(c).alias(f"t_{c}") for c in ("instance_type", "vcpus", "memory_gib", "price")])
    fits = ((F.col("t_vcpus") >= F.col("vcpus") * needed) & (F.col("t_memory_gib") >= F.col("memory_gib") * needed)
            & (F.col("t_price") < F.col("price")))
    best = types.join(targets, ["provider", "service"]).where(fits).groupBy(*TYPE_KEY, "price").agg(
        F.min(F.struct("t_price", "t_instance_type")).alias("t"))
    return best.select(*TYPE_KEY, F.col("t.t_instance_type").alias("target_type"), (1 - F.col("t.t_price") / F.col("price")).alias("saved_share"))


def rightsizing_plan(machines: DataFrame, catalog: DataFrame, rates: DataFrame) -> DataFrame:
    """The type that each underused machine should move to, and what that saves a month.

    ``machines`` has a type and a monthly cost for each resource to downsize. All stay: the target and saving are
    null if the type is unknown, unpriced or has no cheaper type that is large enough.
    """
    joined = machines.join(small_side(cheaper_types(catalog, rates)), TYPE_KEY, "left")
    saving = F.col("monthly_cost_usd").cast("double") * F.col("saved_share")
    return joined.select("provider", "resource_id", "service", "instance_type", "avg_cpu", "monthly_cost_usd", "target_type",
                         saving.alias("monthly_saving_usd"))
