"""List-price valuation of billed usage from a rate card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.functions.dates import month_start
from spendgrid.functions.money import percent, total
from spendgrid.operators.joins import small_side
from spendgrid.schema import DAYS_PER_MONTH

PRICE = "decimal(18,10)"  # keeps every product within 38 digits, so no silent scale loss


def list_cost():
    """Daily list cost by the rate's unit, half up to 4 places; null when unpriced.

    hour: price x 24, 0 when stopped; gb_month: GB x price / 30 (null without
    a size); invocation: invocations x price, null invocations as 0.
    """
    price = F.col("price_usd").cast(PRICE)
    unit = F.col("unit")
    value = (
        F.when(unit == "hour", F.when(F.col("status") == "stopped", F.lit(0).cast(PRICE)).otherwise(price * F.lit(24)))
        .when(unit == "gb_month", F.col("storage_gb").cast("decimal(18,4)") * price / F.lit(DAYS_PER_MONTH))
        .when(unit == "invocation", F.coalesce(F.col("invocations"), F.lit(0)).cast("decimal(18,0)") * price)
    )
    return F.round(value, 4).cast("decimal(28,4)")


def price_usage(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """Every curated row with its matching rate's unit and its list cost.

    A rate matches on exact provider and service, and on instance type when
    the rate names one. The rate card is broadcast after a size check, so
    the billing rows are never shuffled for this join.
    """
    r = rates.select(
        F.col("provider").alias("r_provider"), F.col("service").alias("r_service"),
        F.col("instance_type").alias("r_type"), "unit", "price_usd")
    cond = (
        (F.col("provider") == F.col("r_provider")) & (F.col("service") == F.col("r_service"))
        & (F.col("r_type").isNull() | (F.col("r_type") == F.col("instance_type")))
    )
    joined = clean.join(small_side(r), cond, "left")
    return joined.select(
        "provider", "resource_id", "date", "service", "instance_type", "unit",
        list_cost().alias("list_cost_usd"), "cost_usd")


def billed_vs_list_cost(priced: DataFrame) -> DataFrame:
    """Per resource and month: billed cost, list cost, unpriced days and the variance in percent."""
    per = priced.groupBy("provider", "resource_id", month_start(F.col("date")).alias("month")).agg(
        total(F.col("cost_usd")).alias("billed_usd"),
        F.sum("list_cost_usd").cast("decimal(28,4)").alias("list_usd"),
        F.count_if(F.col("list_cost_usd").isNull()).alias("unpriced_days"),
    )
    return per.withColumn("variance_pct", percent(F.col("billed_usd") - F.col("list_usd"), F.col("list_usd")))
