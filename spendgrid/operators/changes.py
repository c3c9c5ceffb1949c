"""How cost changes over time: restated months, month-to-month changes, and the month's end ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions.dates import month_start
from spendgrid.functions.money import AMOUNT, round_money, total
from spendgrid.schema import DAY_KEY, GROUP, RUN_RATE_DAYS
from spendgrid.sources.billing import pick_winners, typed_rows

ADJUSTMENT_COLUMNS = ["provider", "account_id", "usage_month", "export_month", "change_usd", "known_usd"]


def _utc_month(time: Column) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    return month_start(F.to_date(F.to_utc_timestamp(time, F.current_timezone())))


def billing_adjustments(raw: DataFrame) -> DataFrame:
    """What each month's exports changed in every account's monthly cost.

    One row per provider, account, ``usage_month`` and ``export_month`` with a change: the
    account's cost as known at the end of the export month (``known_usd``) less what was known before
    it. Late rows, restated costs and resource-days that move to another account all show
    in the month they became known, and a group's changes add up to its final cost.

    The copy of a resource-day that counts at the end of a month is the best one of the
    latest month that exported any, so each month's best copy replaces the one before it:
    once with its own cost in its account, once with the old cost taken off the old account.
    A null account is a group of its own, a null cost counts as 0, and repeated rows change nothing.
    """
    typed = typed_rows(raw.select(*DAY_KEY, "exported_at", "cost_usd", "export_file", "account_id"))
    exported = typed.withColumn("export_month", _utc_month(F.col("exported_at"))).where(F.col("export_month").isNotNull())
    history = Window.partitionBy(*DAY_KEY).orderBy("export_month")
    state = F.struct("account_id", F.coalesce("cost_usd", F.lit(0)).alias("cost_usd"))
    known = pick_winners(exported, ["account_id"], [*DAY_KEY, "export_month"]).withColumn("now", state)
    steps = known.withColumn("before", F.lag("now").over(history)).select(
        "provider", "export_month", month_start(F.col("date")).alias("usage_month"),
        F.explode(F.array(F.struct("now.account_id", F.col("now.cost_usd").alias("change")),
                          F.struct("before.account_id", (-F.col("before.cost_usd")).alias("change")))).alias("s"))
    changes = steps.where(F.col("s.change").isNotNull()).groupBy("provider", "s.account_id", "usage_month", "export_month").agg(
        total(F.col("s.change")).alias("change_usd"))
    so_far = Window.partitionBy("provider", "account_id", "usage_month").orderBy("export_month")
    return changes.withColumn("known_usd", F.sum("change_usd").over(so_far).cast(AMOUNT)).where("change_usd <> 0").select(*ADJUSTMENT_COLUMNS)


def monthly_cost_change(clean: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each group's change in cost from month to month, split into new, ended and existing resources.

    One row per provider, service, region (none null) and calendar month from the one after
    ``first`` to that of ``last`` in which, or in the month before which, the group has rows. A resource is new in
    a group if it has rows there this month but not in the month before, ended if the reverse: presence counts, not
    cost. ``days`` and ``previous_days`` tell how many dates of either month have any rows at all.

    Every billing row counts in its own month and, as the previous cost, in the next one, so a
    single aggregation by resource and month finds all three kinds.
    """
    month, cost = month_start(F.col("date")), F.coalesce("cost_usd", F.lit(0))
    both = F.explode(F.array(
        F.struct(month.alias("month"), cost.alias("now"), F.lit(None).cast("decimal(18,4)").alias("before")),
        F.struct(F.add_months(month, 1).alias("month"), F.lit(None).cast("decimal(18,4)").alias("now"), cost.alias("before"))))
    grouped = clean.where(" and ".join(f"{g} is not null" for g in GROUP))
    resources = grouped.select(*GROUP, "resource_id", both.alias("m")).groupBy(*GROUP, "resource_id", "m.month").agg(
        F.sum("m.now").alias("now"), F.sum("m.before").alias("before"))
    months = F.col("month").between(F.add_months(month_start(F.lit(first)), 1), month_start(F.lit(last)))
    new, ended = F.col("before").isNull(), F.col("now").isNull()
    changes = resources.where(months).groupBy(*GROUP, "month").agg(
        total(F.col("before")).alias("previous_usd"), total(F.col("now")).alias("cost_usd"),
        total(F.when(new, F.col("now"))).alias("new_usd"), total(F.when(ended, -F.col("before"))).alias("ended_usd"),
        total(F.when(~new & ~ended, F.col("now") - F.col("before"))).alias("existing_usd"),
        F.count_if(new).alias("new_resources"), F.count_if(ended).alias("ended_resources"))
    dated = clean.select("date").distinct().select(F.explode(F.array(
        F.struct(month.alias("month"), F.lit(1).alias("now")), F.struct(F.add_months(month, 1).alias("month"), F.lit(0).alias("now")))).alias("d"))
    days = dated.groupBy("d.month").agg(F.sum("d.now").cast("int").alias("days"), F.sum(1 - F.col("d.now")).cast("int").alias("previous_days"))
    return changes.join(days, "month").select(
        *GROUP, "month", "previous_usd", "cost_usd", "new_usd", "ended_usd", "existing_usd", "new_resources", "ended_resources", "days", "previous_days")


def cost_forecast(clean: DataFrame, first: dt.date, last: dt.date, rate_days: int = RUN_RATE_DAYS) -> DataFrame:
    """Month-end cost of every provider and service, as it could be projected on each date of the data.

    ``as_of`` runs from a group's first row in a month to the month's end, or to ``last``, dates without rows
    included. The forecast is the month's cost to date plus, for each day left, the mean daily cost of the
    last ``rate_days`` dates; dates before the month or before ``first`` are left out of the mean, and
    dates without rows are 0. Both amounts are exact until they are rounded half up to cents.

    Billing rows are summed to one row per group and date first; only those rows are
    filled up to a calendar and reach the running sums, which restart each month.
    """
    daily = clean.where("service is not null").groupBy("provider", "service", "date").agg(total(F.col("cost_usd")).alias("cost"))
    month = ["provider", "service", "month"]
    by_date = Window.partitionBy(*month).orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), F.least(F.last_day("date"), F.lit(last)))
    filled = daily.withColumn("month", month_start(F.col("date"))).withColumn("until", until).select(
        *month, "date", "cost", F.explode(F.sequence("date", "until")).alias("as_of"))
    cost = F.when(F.col("as_of") == F.col("date"), F.col("cost")).otherwise(0)
    so_far = Window.partitionBy(*month).orderBy("as_of")
    sums = filled.withColumn("cost", cost).select(
        "provider", "service", "as_of", F.sum("cost").over(so_far).alias("to_date"),
        F.sum("cost").over(so_far.rowsBetween(1 - rate_days, 0)).alias("recent"),
        F.least(F.lit(rate_days), F.day("as_of"), F.date_diff("as_of", F.lit(first)) + 1).alias("dates"),
        F.date_diff(F.last_day("as_of"), "as_of").alias("left"))
    ahead = F.col("recent").cast("decimal(26,4)") * F.col("left").cast("decimal(2,0)") / F.col("dates").cast("decimal(3,0)")
    return sums.select("provider", "service", "as_of", round_money(F.col("to_date")).alias("month_to_date_usd"),
                       round_money(F.col("to_date") + ahead).alias("forecast_usd"))
