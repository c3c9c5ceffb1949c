"""The dated versions of every resource: what changed on it, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions.money import total
from spendgrid.schema import KEY

#: A new version starts when one of these changes.
TRACKED = ["account_id", "region", "instance_type", "environment", "business_unit", "application", "owner", "status", "attached_to"]


def resource_history(clean: DataFrame) -> DataFrame:
    """One row per version of a resource: the longest run of its rows, by date, with equal tracked values.

    Null equals null, but not an empty string. Dates without rows end no version, and values that return start a new one.
    ``valid_to`` is the day before the next version, null for the last; ``changed`` names the columns that
    differ from the version before, ``days`` counts the rows and ``cost_usd`` adds up their cost, null as 0.

    All steps work within a resource, which has at most one row a date, so the rows are shuffled once.
    """
    by_date, by_version = (Window.partitionBy(*KEY).orderBy(c) for c in ("date", "version"))
    state = F.struct(*TRACKED)
    starts = clean.withColumn("starts", (~state.eqNullSafe(F.lag(state).over(by_date))).cast("int"))
    versions = starts.withColumn("version", F.sum("starts").over(by_date).cast("int")).groupBy(*KEY, "version", *TRACKED).agg(
        F.min("date").alias("valid_from"), F.count(F.lit(1)).alias("days"), total(F.col("cost_usd")).alias("cost_usd"))
    before = F.col("before")
    changed = F.array_compact(F.array(*[
        F.when(before.isNotNull() & ~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in TRACKED]))
    return versions.withColumns({"before": F.lag(state).over(by_version), "next": F.lead("valid_from").over(by_version)}).select(
        *KEY, "version", "valid_from", F.date_sub("next", 1).alias("valid_to"), *TRACKED, changed.alias("changed"), "days", "cost_usd")
