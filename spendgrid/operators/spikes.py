"""Daily cost spikes per (provider, service, region) and the new resources behind them.

The series is densified to every calendar day (missing days cost 0), each
day is compared with the previous 14 days, and a day is flagged when it jumps
above that baseline. All comparisons are exact: the baseline sum, sum of
squares and the tests are decimal arithmetic, so a flat series has a spread
of exactly 0 and a 25% jump on an exact mean is not over the line.

Window functions only ever run over group-day sums (groups x ~45 days), never
over the billing rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions.money import AMOUNT, percent, round_money, total
from spendgrid.schema import BASELINE_DAYS, BASELINE_MIN_DAYS, GROUP, SPIKE_PCT, SPIKE_SIGMAS

FLAG_COLUMNS = [*GROUP, "date", "baseline_daily", "spiked_daily", "pct_increase", "delta_usd_per_day"]


def _complete_group(df: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    for g in group:
        df = df.where(F.col(g).isNotNull())
    return df


def group_daily(clean: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Cost per group and date with rows, in a window; groups with a null part are left out."""
    rows = _complete_group(clean.where(F.col("date").between(F.lit(start), F.lit(end))))
    return rows.groupBy(*GROUP, "date").agg(total(F.col("cost_usd")).alias("cost_usd"))


def densify_daily(clean: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every group with rows in [start, end], on every calendar date of it; 0 where it has no rows."""
    return densify(group_daily(clean, start, end), start, end)


def densify(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Group-day sums (provider, service, region, date, cost_usd) made dense over [start, end].

    The calendar comes from ``explode(sequence(start, end))`` per group, so
    no cross join is needed.
    """
    daily = _complete_group(daily.where(F.col("date").between(F.lit(start), F.lit(end))))
    grid = daily.select(*GROUP).distinct().select(
        *GROUP, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    return grid.join(daily, [*GROUP, "date"], "left").select(
        *GROUP, "date", F.coalesce(F.col("cost_usd"), F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("cost_usd"))


def trailing_baseline(dense: DataFrame, days: int = BASELINE_DAYS, min_days: int = BASELINE_MIN_DAYS) -> DataFrame:
    """Mean and population spread of the previous ``days`` dates of each group, the day excluded.

    Adds n_prev, baseline_mean, baseline_std (both null with fewer than
    ``min_days`` previous dates) and the exact decimal parts that the spike
    test uses: prev_sum and prev_var_num = n * sum(x^2) - sum(x)^2.
    """
    w = Window.partitionBy(*GROUP).orderBy("date").rowsBetween(-days, -1)
    x = F.col("cost_usd").cast("decimal(18,4)")
    stats = dense.select(
        *GROUP, "date", "cost_usd",
        F.count(x).over(w).cast("int").alias("n_prev"),
        F.sum(x).over(w).alias("prev_sum"),
        F.sum(x * x).over(w).alias("prev_sumsq"),
    )
    n = F.col("n_prev").cast("decimal(2,0)")
    s = F.col("prev_sum").cast("decimal(18,4)")
    var_num = (F.col("prev_sumsq").cast("decimal(35,8)") * n).cast("decimal(37,8)") - (s * s).cast("decimal(37,8)")
    enough = F.col("n_prev") >= min_days
    mean = (F.col("prev_sum").cast("decimal(38,18)") / F.col("n_prev").cast("decimal(20,0)")).cast("double")
    std = F.sqrt(F.col("prev_var_num").cast("double")) / F.col("n_prev")
    return stats.withColumn("prev_var_num", var_num).select(
        *GROUP, "date", "cost_usd", "n_prev",
        F.when(enough, mean).alias("baseline_mean"),
        F.when(enough, std).alias("baseline_std"),
        F.when(enough, F.col("prev_sum")).alias("prev_sum"),
        F.when(enough, F.col("prev_var_num")).alias("prev_var_num"),
    )


def spike_test() -> Column:
    """mean > 0 and ((std > 0 and cost > mean + 2 std) or pct increase > 25), exactly.

    With d = n * cost - sum: cost > mean + 2 std  <=>  d > 0 and d^2 > 4 * var_num,
    and pct > 25  <=>  4 * n * cost > 5 * sum.
    """
    n = F.col("n_prev").cast("decimal(2,0)")
    c = F.col("cost_usd").cast("decimal(18,4)")
    s = F.col("prev_sum").cast("decimal(18,4)")
    d = (c * n - s).cast("decimal(18,4)")
    sigma_room = F.lit(SPIKE_SIGMAS * SPIKE_SIGMAS).cast("decimal(2,0)") * F.col("prev_var_num").cast("decimal(35,8)")
    two_sigma = (F.col("prev_var_num") > 0) & (d > 0) & ((d * d) > sigma_room)
    pct = (c * n * F.lit(100)) > (s * F.lit(100 + SPIKE_PCT))
    return F.coalesce((s > 0) & (two_sigma | pct), F.lit(False))


def flag_spikes(baseline: DataFrame, window_start: dt.date) -> DataFrame:
    """Flagged group-days on or after ``window_start``; keeps the exact delta for ranking."""
    n = F.col("n_prev").cast("decimal(20,0)")
    d = F.col("cost_usd").cast("decimal(18,4)") * F.col("n_prev").cast("decimal(2,0)") - F.col("prev_sum")
    delta = d.cast("decimal(38,18)") / n
    pct = percent(d, F.col("prev_sum"))
    mean = F.col("prev_sum").cast("decimal(38,18)") / n
    flagged = baseline.where((F.col("date") >= F.lit(window_start)) & spike_test())
    return flagged.select(
        *GROUP, "date",
        F.round(mean, 2).cast("double").alias("baseline_daily"),
        F.round(F.col("cost_usd"), 2).cast("double").alias("spiked_daily"),
        pct.alias("pct_increase"),
        F.round(delta, 2).cast("double").alias("delta_usd_per_day"),
        delta.alias("delta_exact"),
    )


def first_seen(clean: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per group and resource, the first date in [start, end] on which it has a row there."""
    rows = _complete_group(clean.where(F.col("date").between(F.lit(start), F.lit(end))))
    return rows.groupBy(*GROUP, "resource_id").agg(F.min("date").alias("first_seen"))


def new_resources(first: DataFrame, flags: DataFrame) -> DataFrame:
    """Resources whose first date in their group (since the query start) is a flagged date.

    Presence counts, not cost: an existing resource whose cost grows is not new.
    """
    keys = flags.select(*GROUP, F.col("date").alias("first_seen"))
    return first.join(keys, [*GROUP, "first_seen"]).select(*GROUP, F.col("first_seen").alias("spike_date"), "resource_id")


def explain_spikes(clean: DataFrame, flags: DataFrame, start: dt.date, days: int = BASELINE_DAYS) -> DataFrame:
    """What every resource of a spike's group added to the spike, or took away.

    ``flags`` are the group-days of :func:`flag_spikes`, ``clean`` the rows since ``start``, on which the
    baselines rest. A resource counts if it has a row on the spike's date or in its baseline. Its usual cost is
    its mean over all baseline dates, those without rows as 0, rounded half up to 4 places. It is
    ``new`` without an earlier row in the group, ``gone`` without one on the date, else ``existing``.

    The daily costs of a resource are gathered once, at most one a date, and then meet its group's
    spikes, so billing rows are not repeated for each of the spikes whose baselines they are in.
    """
    daily = F.struct("date", F.coalesce("cost_usd", F.lit(0)).cast(AMOUNT).alias("cost"))
    resources = _complete_group(clean).groupBy(*GROUP, "resource_id").agg(F.collect_list(daily).alias("days"))
    spike, first = F.col("spike_date"), F.date_sub("spike_date", days)

    def cost(of) -> Column:
        return F.aggregate(F.filter("days", of), F.lit(0).cast(AMOUNT), lambda sum_, day: (sum_ + day["cost"]).cast(AMOUNT))

    dates = F.least(F.lit(days), F.date_diff(spike, F.lit(start))).cast("decimal(3,0)")
    usual = cost(lambda day: (day["date"] >= first) & (day["date"] < spike)).cast("decimal(26,4)") / dates
    kind = (F.when(~F.exists("days", lambda day: day["date"] == spike), "gone")
            .when(F.exists("days", lambda day: day["date"] < spike), "existing").otherwise("new"))
    joined = resources.join(flags.select(*GROUP, F.col("date").alias("spike_date")), GROUP)
    present = joined.where(F.exists("days", lambda day: day["date"].between(first, spike)))
    return present.select(
        *GROUP, "spike_date", "resource_id", kind.alias("kind"), cost(lambda day: day["date"] == spike).alias("cost_usd"),
        round_money(usual, 4).alias("usual_usd")).withColumn("change_usd", (F.col("cost_usd") - F.col("usual_usd")).cast(AMOUNT))


def top_spike_per_group(flags: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each group's flagged day with the greatest exact delta (ties to the earliest) and its new-resource count."""
    best = Window.partitionBy(*GROUP).orderBy(F.col("delta_exact").desc(), F.col("date").asc())
    top = flags.withColumn("rn", F.row_number().over(best)).where(F.col("rn") == 1)
    counts = drivers.groupBy(*GROUP, F.col("spike_date").alias("date")).agg(F.count(F.lit(1)).alias("new_resources"))
    return top.join(counts, [*GROUP, "date"], "left").select(
        *FLAG_COLUMNS, F.coalesce(F.col("new_resources"), F.lit(0)).cast("bigint").alias("new_resources"))


def winner_order() -> list[Column]:
    """Greatest exact delta first; ties to the smallest (provider, service, region, date)."""
    return [F.col("delta_exact").desc(), *[F.col(c).asc() for c in GROUP], F.col("date").asc()]


def resource_launches(clean: DataFrame, exclude: dt.date | None) -> DataFrame:
    """Per group and day, how many resources appear there first and what they cost that day.

    ``exclude`` (the first date of the data) is left out: everything is new there.
    """
    rows = _complete_group(clean)
    firsts = rows.groupBy(*GROUP, "resource_id").agg(
        F.min("date").alias("date"), F.min_by("cost_usd", "date").alias("cost_usd"))
    if exclude is not None:
        firsts = firsts.where(F.col("date") != F.lit(exclude))
    return firsts.groupBy(*GROUP, "date").agg(
        F.count(F.lit(1)).alias("launches"), total(F.col("cost_usd")).alias("first_day_cost"))


def resource_churn(clean: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per group and day: resources with a row (active), seen there first (launched) and last (ended).

    Launches on the first date and ends on the last date of the data are 0:
    the history before and after them is unknown. Three aggregates of
    group x day size are joined; the billing rows are grouped once per
    resource and once per day.
    """
    rows = _complete_group(clean)
    active = rows.groupBy(*GROUP, "date").agg(F.count(F.lit(1)).alias("active"))
    spans = rows.groupBy(*GROUP, "resource_id").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    launched = spans.where(F.col("first_day") != F.lit(first)).groupBy(*GROUP, F.col("first_day").alias("date")).agg(
        F.count(F.lit(1)).alias("launched"))
    ended = spans.where(F.col("last_day") != F.lit(last)).groupBy(*GROUP, F.col("last_day").alias("date")).agg(
        F.count(F.lit(1)).alias("ended"))
    keys = [*GROUP, "date"]
    out = active.join(launched, keys, "left").join(ended, keys, "left")
    return out.select(*keys, "active", F.coalesce("launched", F.lit(0)).cast("bigint").alias("launched"),
                      F.coalesce("ended", F.lit(0)).cast("bigint").alias("ended"))
