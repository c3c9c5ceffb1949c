"""How many machines to pay for in advance, at a discount, whether they run or not."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.operators.joins import small_side
from spendgrid.schema import COMPUTE_SERVICES, DAYS_PER_MONTH

FLEET = ["provider", "service", "region", "instance_type"]


def commitment_plan(clean: DataFrame, rates: DataFrame, start: dt.date, end: dt.date, discount: float = 0.3) -> DataFrame:
    """The cheapest number of machines to commit to, per cloud, service, region and type, and its monthly saving.

    A committed machine costs 1 - ``discount`` of the hourly price on every date from ``start`` to ``end``, a running machine beyond
    them the whole price. Of equally cheap numbers the smallest is taken. Machines without a type are left out, a null
    region is a region of its own, and the saving is null for a type without an hourly price.

    One more machine pays off while it would run on more than 1 - ``discount`` of the dates. So the best number is an order
    statistic of the daily counts, and no other numbers have to be tried.
    """
    if not 0 <= discount <= 1:
        raise ValueError("discount must be between 0 and 1")
    dates, price_share = (end - start).days + 1, 1 - Decimal(str(discount))
    machines = clean.where(F.col("date").between(F.lit(start), F.lit(end)) & (F.col("status") == "running")
                           & F.col("service").isin(*COMPUTE_SERVICES) & F.col("instance_type").isNotNull())
    daily = machines.groupBy(*FLEET, "date").agg(F.count(F.lit(1)).alias("running"))
    fleets = daily.groupBy(*FLEET).agg(F.sum("running").alias("machine_days"), F.sort_array(F.collect_list("running"), asc=False).alias("counts"))
    fleets = fleets.withColumn("commit_machines", F.coalesce(F.get("counts", F.lit(int(dates * price_share))), F.lit(0)).cast("bigint"))
    used = F.aggregate("counts", F.lit(0).cast("bigint"), lambda days, running: days + F.least(running, F.col("commit_machines")))
    saved_days = used - F.col("commit_machines") * F.lit(float(dates * price_share))
    prices = rates.where("unit = 'hour'").groupBy("provider", "service", "instance_type").agg(F.min("price_usd").alias("price"))
    return fleets.join(small_side(prices), ["provider", "service", "instance_type"], "left").select(
        *FLEET, (F.col("machine_days") / F.lit(dates)).alias("avg_running"), "commit_machines",
        (saved_days * 24 * F.col("price").cast("double") * DAYS_PER_MONTH / dates).alias("monthly_saving_usd"))
