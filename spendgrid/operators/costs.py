"""Cost aggregations: totals by any columns, daily series, week/month buckets, trends, showback.

All of them are partial-then-final aggregations: each task sums its own rows
first, so a skewed account, region or service shrinks to one row per task
before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions.dates import month_span_label, month_start, week_sunday
from spendgrid.operators.calendar import check_range
from spendgrid.functions.money import AMOUNT, percent, round_money, total
from spendgrid.schema import GROUP, TREND_DAYS

COST_COLUMNS = ["date", "provider", "account_id", "region", "service", "resource_id",
                "resource_name", "instance_type", "cost_usd"]


def _exact_div(num: Column, den: Column) -> Column:
    """Decimal quotient kept to 18 places, so later half-up rounding is exact."""
    return num.cast("decimal(38,18)") / den.cast("decimal(20,0)")


def _pct_change(first: Column, last: Column) -> Column:
    """(last - first) / first x 100, half up to 1 place; 0 when first is 0 or null."""
    return F.when(F.coalesce(first, F.lit(0)) == 0, F.lit(0.0)).otherwise(percent(last - first, first))


SCOPE_COLUMNS = ("provider", "service", "region", "environment", "business_unit", "instance_type")


def check_scope(providers: Sequence[str] = ("AWS", "Azure"), **filters) -> None:
    """Raise a ValueError for an unknown filter or cloud; reads no data."""
    unknown = set(filters) - set(SCOPE_COLUMNS)
    if unknown:
        raise ValueError(f"unknown filter {sorted(unknown)}; use {', '.join(SCOPE_COLUMNS)}")
    provider = filters.get("provider")
    if provider is not None and provider not in providers:
        raise ValueError(f"unknown provider {provider!r}; expected one of {', '.join(providers)}")


def scope(clean: DataFrame, providers: Sequence[str] = ("AWS", "Azure"), **filters) -> DataFrame:
    """Rows of one cloud and exact labels, or all clouds when no provider is named.

    ``filters`` takes any of provider, service, region, environment,
    business_unit and instance_type (None means no filter). A provider that is
    not one of ``providers`` is an error, raised before any job runs.
    """
    check_scope(providers, **filters)
    out = clean
    for column, value in filters.items():
        if value is not None:
            out = out.where(F.col(column) == F.lit(value))
    return out


def in_window(start: dt.date, end: dt.date) -> Column:
    return F.col("date").between(F.lit(start), F.lit(end))


def filter_cost(clean: DataFrame, start, end, **equals) -> DataFrame:
    """Cost rows in an inclusive date range with exact, case-sensitive equality filters.

    ``start`` and ``end`` are dates or ``yyyy-mm-dd`` strings; a bad date or a
    reversed range is a ValueError. ``equals`` maps column names to required
    values; ``None`` means no filter.
    """
    start, end = check_range(start, end)
    cond = in_window(start, end)
    for column, value in equals.items():
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    return clean.where(cond).select(*COST_COLUMNS)


def cost_by(clean: DataFrame, keys: Sequence[str], keep_null_keys: bool = False) -> DataFrame:
    """Total cost per distinct key; rows with a null key part are left out unless asked."""
    rows = clean
    if not keep_null_keys:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(total(F.col("cost_usd")).alias("cost_usd"))


def daily_cost(clean: DataFrame) -> DataFrame:
    """Total cost per date that has rows."""
    return cost_by(clean, ["date"])


def cost_by_provider(clean: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Total cost per cloud in a window, half up to cents."""
    return (
        clean.where(in_window(start, end)).groupBy("provider")
        .agg(round_money(total(F.col("cost_usd"))).alias("cost_usd"))
    )


def _calendar(spark, first: dt.date, last: dt.date, step: str) -> DataFrame:
    """Bucket starts (or Sundays) from ``first`` to ``last``, one row each."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr(f"INTERVAL 1 {step}"))).alias("slot")
    )


def bucket_cost(daily: DataFrame, granularity: str, first: dt.date, last: dt.date,
                value_cols: Sequence[str] = ("cost_usd",)) -> DataFrame:
    """Roll a daily series up to weeks or months, empty buckets shown as 0.

    Weeks run Monday to Sunday and are labelled by their Sunday, except that
    a label after ``last`` becomes ``last``. Months are labelled by their
    first day, even when that is before ``first``. The calendar is generated
    by Spark from the two bounds and joined to the (small) bucket sums.
    """
    spark = daily.sparkSession
    if granularity == "week":
        slot_of = week_sunday(F.col("date"))
        slots = _calendar(spark, week_sunday(F.lit(first)), week_sunday(F.lit(last)), "WEEK")
    elif granularity == "month":
        slot_of = month_start(F.col("date"))
        slots = _calendar(spark, month_start(F.lit(first)), month_start(F.lit(last)), "MONTH")
    else:
        raise ValueError(f"unknown granularity {granularity!r}; use day, week or month")
    sums = daily.groupBy(slot_of.alias("slot")).agg(*[F.sum(c).alias(c) for c in value_cols])
    zero = F.lit(0).cast(AMOUNT)
    out = slots.join(sums, "slot", "left").select(
        "slot", *[F.coalesce(F.col(c), zero).cast(AMOUNT).alias(c) if c == "cost_usd" else F.col(c) for c in value_cols]
    )
    label = F.least(F.col("slot"), F.lit(last)) if granularity == "week" else F.col("slot")
    return out.select(label.alias("bucket"), *value_cols)


def trend_buckets(clean: DataFrame, start: dt.date, end: dt.date, max_days: int = TREND_DAYS,
                  providers: Sequence[str] = ()) -> tuple[DataFrame, str]:
    """Unrounded cost buckets of a window and their granularity.

    Daily, one row per date with data; weekly (empty weeks 0) when more than
    ``max_days`` dates have data. A window of at most ``max_days`` calendar
    days can never switch, so the date count is only fetched for longer ones.
    ``providers`` adds one per-provider cost column each (null without rows).
    """
    rows = clean.where(in_window(start, end))
    per_provider = {
        f"cost_{p.lower()}": F.sum(F.when(F.col("provider") == F.lit(p), F.coalesce(F.col("cost_usd"), F.lit(0))))
        for p in providers
    }
    daily = rows.groupBy("date").agg(total(F.col("cost_usd")).alias("cost_usd"),
                                      *[e.alias(n) for n, e in per_provider.items()])
    long_window = (end - start).days + 1 > max_days
    if long_window and daily.count() > max_days:
        return bucket_cost(daily, "week", start, end, ["cost_usd", *per_provider]), "week"
    return daily.withColumnRenamed("date", "bucket"), "day"


GRANULARITIES = ("day", "week", "month")


def cost_trend(clean: DataFrame, start, end, max_days: int = TREND_DAYS, granularity: str = "day") -> DataFrame:
    """Cost series of a window, half up to cents, with its granularity.

    ``day`` gives one row per date with data, switching to weeks when more
    than ``max_days`` dates have data; ``week`` and ``month`` ask for those
    buckets directly (empty buckets 0; week labels clamped to ``end``, month
    labels on the 1st even before ``start``).
    """
    start, end = check_range(start, end)
    if granularity not in GRANULARITIES:
        raise ValueError(f"unknown granularity {granularity!r}; use day, week or month")
    if granularity == "day":
        buckets, granularity = trend_buckets(clean, start, end, max_days)
    else:
        daily = clean.where(in_window(start, end)).groupBy("date").agg(total(F.col("cost_usd")).alias("cost_usd"))
        buckets = bucket_cost(daily, granularity, start, end)
    return buckets.select("bucket", round_money(F.col("cost_usd")).alias("cost_usd"),
                          F.lit(granularity).alias("granularity"))


def trend_summary(clean: DataFrame, start: dt.date, end: dt.date, max_days: int = TREND_DAYS,
                  providers: Sequence[str] = ("AWS", "Azure")) -> DataFrame:
    """Headline numbers of a cost trend, as one row.

    total, the mean bucket (a weekly mean for weekly buckets), the
    first-to-last change in percent (0 with fewer than 2 buckets or a first
    bucket of 0), the number of buckets, each cloud's cost in the window (null
    without rows) and ``outcome`` 'no_data' when the window has no rows.
    """
    buckets, _ = trend_buckets(clean, start, end, max_days, providers)
    pcols = [f"cost_{p.lower()}" for p in providers]
    agg = buckets.agg(
        F.sum("cost_usd").alias("total"),
        F.count(F.lit(1)).alias("points"),
        F.min_by("cost_usd", "bucket").alias("first"),
        F.max_by("cost_usd", "bucket").alias("last"),
        *[F.sum(c).alias(c) for c in pcols],
    )
    has = F.col("points") > 0
    zero = F.lit(0).cast("decimal(28,2)")
    return agg.select(
        F.when(has, round_money(F.col("total"))).otherwise(zero).alias("total"),
        F.when(has, round_money(_exact_div(F.col("total"), F.col("points")))).otherwise(zero).alias("avg_daily"),
        F.when(F.col("points") >= 2, _pct_change(F.col("first"), F.col("last"))).otherwise(F.lit(0.0)).alias("pct_change_first_last"),
        F.col("points").cast("bigint").alias("points"),
        *[round_money(F.col(c)).alias(c) for c in pcols],
        F.when(has, F.lit(None).cast("string")).otherwise(F.lit("no_data")).alias("outcome"),
    )


def trend_headlines(clean: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Headline numbers of the cost trend of every combination of labels, from one pass over the rows.

    Each of ``labels`` is either one exact value or null for all rows, so a question that
    leaves labels open finds its answer too; a column ``open_<label>`` tells the two apart. ``total_usd``, ``avg_daily_usd``
    (over dates with rows) and ``pct_change`` (first to last date; 0 with one date or a first total of 0)
    are rounded half up once. Daily sums are combined, not billing rows.
    """
    daily = clean.groupBy(*labels, "date").agg(total(F.col("cost_usd")).alias("cost"))
    sets = [[c for k, c in enumerate(labels) if chosen >> k & 1] + ["date"] for chosen in range(1 << len(labels))]
    combined = daily.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in labels], F.col("date")).agg(
        F.sum("cost").alias("cost"), *[(F.grouping(c) == 1).alias(f"open_{c}") for c in labels])
    for c in labels:  # rows without a label are part of open combinations only
        combined = combined.where(F.col(f"open_{c}") | F.col(c).isNotNull())
    ends = combined.groupBy(*labels, *[f"open_{c}" for c in labels]).agg(
        F.sum("cost").alias("total"), F.count(F.lit(1)).alias("dates"), F.min_by("cost", "date").alias("first"), F.max_by("cost", "date").alias("last"))
    return ends.select(*labels, *[f"open_{c}" for c in labels], round_money(F.col("total")).alias("total_usd"),
                       round_money(_exact_div(F.col("total"), F.col("dates"))).alias("avg_daily_usd"),
                       _pct_change(F.col("first"), F.col("last")).alias("pct_change"))


def cost_trend_by_group(clean: DataFrame, start: dt.date, end: dt.date, group: Sequence[str] = GROUP) -> DataFrame:
    """Daily cost of every group in a window with the group's first-to-last change.

    The window function runs over the daily sums (groups x days), never over
    the billing rows themselves.
    """
    rows = clean.where(in_window(start, end))
    for g in group:
        rows = rows.where(F.col(g).isNotNull())
    daily = rows.groupBy(*group, "date").agg(total(F.col("cost_usd")).alias("cost_usd"))
    w = Window.partitionBy(*group)
    with_ends = daily.select(
        *group, "date", "cost_usd",
        F.min_by("cost_usd", "date").over(w).alias("first_cost"),
        F.max_by("cost_usd", "date").over(w).alias("last_cost"),
        F.count(F.lit(1)).over(w).alias("n"),
    )
    return with_ends.select(
        *group, "date",
        round_money(F.col("cost_usd")).alias("cost_usd"),
        round_money(F.col("first_cost")).alias("first_cost"),
        round_money(F.col("last_cost")).alias("last_cost"),
        F.when(F.col("n") >= 2, _pct_change(F.col("first_cost"), F.col("last_cost"))).otherwise(F.lit(0.0)).alias("pct_change"),
    )


def account_daily_cost(clean: DataFrame) -> DataFrame:
    """Daily cost and resource count per account and service (chargeback).

    A resource has one curated row per provider and date, so the rows of a
    (provider, account, service, date) group are distinct resources and a
    plain count is the exact distinct count, with no extra shuffle.
    """
    rows = clean.where(F.col("account_id").isNotNull() & F.col("service").isNotNull())
    return rows.groupBy("provider", "account_id", "service", "date").agg(
        total(F.col("cost_usd")).alias("cost_usd"),
        F.count(F.lit(1)).alias("resources"),
    )


def monthly_cost_by_tag(clean: DataFrame, tags: Sequence[str] = ("business_unit", "application", "environment")) -> DataFrame:
    """Monthly cost and distinct resources per tag combination; null tags form their own group.

    Two aggregation levels: per resource and month first (which shrinks the
    daily rows about thirty-fold on the map side), then per tag combination.
    """
    per_resource = clean.groupBy(month_start(F.col("date")).alias("month"), *tags, "provider", "resource_id").agg(
        total(F.col("cost_usd")).alias("cost_usd"))
    return per_resource.groupBy("month", *tags).agg(
        total(F.col("cost_usd")).alias("cost_usd"),
        F.count(F.lit(1)).alias("resources"),
    )


def approx_distinct_resources(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct resources per provider, service and day (HyperLogLog++ sketches).

    Each task keeps a fixed-size sketch per group, so memory does not grow with
    the number of resources; ``rsd`` is the relative standard deviation.
    """
    return (
        clean.where(F.col("service").isNotNull())
        .groupBy("provider", "service", "date")
        .agg(F.approx_count_distinct("resource_id", rsd).cast("double").alias("resources_est"))
    )


def available_services(clean: DataFrame) -> DataFrame:
    """Services with billing rows per cloud, compared exactly, with their row counts."""
    return (
        clean.where(F.col("service").isNotNull())
        .groupBy("provider", "service").agg(F.count(F.lit(1)).alias("rows"))
    )


def month_coverage(clean: DataFrame) -> DataFrame:
    """Calendar months each cloud's data spans, plus one row (provider null) for all clouds."""
    per = clean.rollup("provider").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.grouping("provider").alias("g"),
    )
    months = F.size(F.sequence(month_start(F.col("first_date")), month_start(F.col("last_date")), F.expr("INTERVAL 1 MONTH")))
    return per.select(
        F.when(F.col("g") == 0, F.col("provider")).alias("provider"),
        "first_date", "last_date",
        months.cast("int").alias("months"),
        month_span_label(F.col("first_date"), F.col("last_date")).alias("label"),
    )


def change_impact(clean: DataFrame, change_date: dt.date, before_days: int = 14, **equals) -> DataFrame:
    """Mean daily cost of the last ``before_days`` data days before a date and from it on.

    One row: change_date, the day counts, both means and the percent change
    (null when the earlier mean is null or 0). The window runs over daily
    totals, whose size is bounded by the calendar, not by the billing rows.
    """
    rows = clean
    for column, value in equals.items():
        if value is not None:
            rows = rows.where(F.col(column) == F.lit(value))
    daily = rows.groupBy("date").agg(total(F.col("cost_usd")).alias("cost"))
    recent_first = Window.partitionBy(F.col("date") < F.lit(change_date)).orderBy(F.col("date").desc())
    ranked = daily.withColumn("rn", F.row_number().over(recent_first))
    before = (F.col("date") < F.lit(change_date)) & (F.col("rn") <= before_days)
    after = F.col("date") >= F.lit(change_date)
    agg = ranked.agg(
        F.count(F.when(before, 1)).alias("before_days"),
        F.count(F.when(after, 1)).alias("after_days"),
        F.sum(F.when(before, F.col("cost"))).alias("before_sum"),
        F.sum(F.when(after, F.col("cost"))).alias("after_sum"),
    )
    before_mean = F.when(F.col("before_days") > 0, _exact_div(F.col("before_sum"), F.col("before_days")))
    after_mean = F.when(F.col("after_days") > 0, _exact_div(F.col("after_sum"), F.col("after_days")))
    b_mean, a_mean = before_mean.cast("double"), after_mean.cast("double")
    pct = F.when(b_mean.isNull() | (b_mean == 0), F.lit(None).cast("double")).otherwise((a_mean / b_mean - 1) * 100)
    return agg.select(
        F.lit(change_date).alias("change_date"),
        F.col("before_days").cast("int"), F.col("after_days").cast("int"),
        before_mean.cast("double").alias("before_mean"),
        after_mean.cast("double").alias("after_mean"),
        pct.alias("pct_change"),
    )


def chargeback_statement(clean: DataFrame) -> DataFrame:
    """Every month's whole cost billed to business units, untagged cost included.

    Each account's untagged cost of a month is shared by the units with cost above 0 in that account and month, in
    proportion to it (``shared_usd``). Where there is no such unit it stays unbilled, in one row a month without a unit.
    A null account is an account of its own. ``total_usd`` adds up to the month's cost.

    Rows are first summed to one per month, account and unit; only those sums are shared out.
    """
    unit, own = F.col("business_unit"), F.col("own")
    sums = clean.groupBy(month_start(F.col("date")).alias("month"), "provider", "account_id", "business_unit").agg(
        total(F.col("cost_usd")).alias("own"))
    account = Window.partitionBy("month", "provider", "account_id")
    sums = sums.withColumn("weight", F.when(unit.isNotNull() & (own > 0), own))
    parts = sums.withColumns({"weights": F.sum("weight").over(account), "untagged": F.sum(F.when(unit.isNull(), own)).over(account)})
    part = F.col("untagged").cast("double") * F.col("weight").cast("double") / F.col("weights").cast("double")
    billed = parts.where(unit.isNotNull() | F.col("weights").isNull()).groupBy("month", "business_unit").agg(
        total(own).alias("direct_usd"), F.coalesce(F.sum(part), F.lit(0.0)).alias("shared_usd"))
    return billed.withColumn("total_usd", F.col("direct_usd").cast("double") + F.col("shared_usd"))
