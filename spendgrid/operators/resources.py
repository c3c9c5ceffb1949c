"""Per-resource views: latest metadata, utilization signals, run rate, activity, profile.

Everything a waste or savings rule needs about a resource comes from one
``groupBy(provider, resource_id)`` over its full curated history, so a
profile costs one shuffle however many signals it carries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions.money import monthly_run_rate as run_rate_expr
from spendgrid.functions.money import round_money, total
from spendgrid.schema import DESCRIPTIVE_COLUMNS, KEY, SWEPT_SERVICES


def exact_avg(column: str, days: tuple[dt.date, dt.date] | None = None) -> Column:
    """Mean of a measurement as an exact decimal (null when all are null).

    A double running sum depends on the order rows arrive in, which moves a
    mean sitting on a threshold (5.0) or a rounding tie (30.15) either way.
    ``days`` limits the mean to rows dated in that window.
    """
    x = F.col(column).cast("decimal(14,4)")
    if days is not None:
        x = F.when(F.col("date").between(F.lit(days[0]), F.lit(days[1])), x)
    return F.sum(x).cast("decimal(38,18)") / F.count(x).cast("decimal(20,0)")


def latest_known(column: str) -> Column:
    """Value of ``column`` on the latest date on which it is not null (empty strings count)."""
    return F.max_by(F.col(column), F.when(F.col(column).isNotNull(), F.col("date")))


def _window_cost(start: dt.date, end: dt.date) -> Column:
    in_window = F.col("date").between(F.lit(start), F.lit(end))
    return total(F.when(in_window, F.col("cost_usd")))


def latest_metadata(clean: DataFrame, columns: Sequence[str] = DESCRIPTIVE_COLUMNS) -> DataFrame:
    """Per resource, the latest non-null value of each descriptive column, each taken on its own."""
    return clean.groupBy(*KEY).agg(*[latest_known(c).alias(c) for c in columns])


def latest_row_metadata(clean: DataFrame, columns: Sequence[str] = DESCRIPTIVE_COLUMNS) -> DataFrame:
    """Per resource, the descriptive columns of its latest row, nulls included."""
    row = F.max_by(F.struct(F.col("date").alias("last_date"), *columns), F.col("date")).alias("r")
    return clean.groupBy(*KEY).agg(row).select(*KEY, "r.last_date", *[f"r.{c}" for c in columns])


def monthly_run_rate(clean: DataFrame, start: dt.date, end: dt.date, metadata: Sequence[str] = ()) -> DataFrame:
    """Per resource, cost in the run-rate window and its monthly projection (x 30 / 7).

    ``metadata`` adds the latest known value of those columns from the same aggregation.
    """
    return clean.groupBy(*KEY).agg(_window_cost(start, end).alias("window_cost"),
                                   *[latest_known(c).alias(c) for c in metadata]).select(
        *KEY, *metadata, "window_cost", run_rate_expr(F.col("window_cost")).alias("monthly_cost_usd"))


def utilization_summary(clean: DataFrame) -> DataFrame:
    """Per resource, over its whole history: mean CPU, total invocations, latest status and access age."""
    out = clean.groupBy(*KEY).agg(*_utilization_aggs(), F.count(F.lit(1)).alias("days"))
    return out.withColumn("avg_cpu", F.col("avg_cpu").cast("double"))


def _utilization_aggs() -> list[Column]:
    return [
        exact_avg("cpu_utilization_p95").alias("avg_cpu"),
        F.sum(F.coalesce(F.col("invocations"), F.lit(0))).cast("bigint").alias("total_invocations"),
        F.max_by("status", "date").alias("last_status"),
        F.max_by("last_access_days", "date").alias("last_access_days"),
    ]


def active_resources(clean: DataFrame, start: dt.date, end: dt.date,
                     services: Sequence[str] = SWEPT_SERVICES) -> DataFrame:
    """Resources with a row of a swept service dated in the window (zero-cost and stopped rows count)."""
    recent = F.col("date").between(F.lit(start), F.lit(end)) & F.col("service").isin(*services)
    return clean.where(recent).select(*KEY).distinct()


PROFILE_METADATA = ["service", "region", "instance_type", "environment", "business_unit", "status",
                    "attached_to", "storage_gb"]


def profile(clean: DataFrame, run_rate: tuple[dt.date, dt.date], active: tuple[dt.date, dt.date] | None = None,
            metadata: Sequence[str] = PROFILE_METADATA, services: Sequence[str] | None = SWEPT_SERVICES,
            keep_inactive: bool = False) -> DataFrame:
    """Metadata, utilization summary and run rate of every resource in one aggregation.

    With ``active`` the result keeps only resources that have a row of a swept
    service in that window (or, with ``keep_inactive``, marks them in
    ``is_active``); the values still come from the full history. Without
    ``services`` a row of any service counts.
    """
    aggs = [latest_known(c).alias(c) for c in metadata] + _utilization_aggs()
    aggs.append(_window_cost(*run_rate).alias("window_cost"))
    if active is not None:
        recent = F.col("date").between(F.lit(active[0]), F.lit(active[1]))
        if services is not None:
            recent &= F.col("service").isin(*services)
        aggs.append(F.bool_or(recent).alias("is_active"))
    out = clean.groupBy(*KEY).agg(*aggs)
    if active is not None and not keep_inactive:
        out = out.where(F.col("is_active")).drop("is_active")
    return out.withColumn("monthly_cost_usd", run_rate_expr(F.col("window_cost"))).drop("window_cost")


PROFILE_COLUMNS = ["provider", "resource_id", "service", "region", "instance_type", "environment",
                   "business_unit", "status", "attached_to", "storage_gb", "avg_cpu", "total_invocations",
                   "last_status", "last_access_days", "monthly_cost_usd"]


def resource_profile(clean: DataFrame, run_rate: tuple[dt.date, dt.date], active: tuple[dt.date, dt.date]) -> DataFrame:
    """One row per active resource: the input of every waste and savings rule."""
    return profile(clean, run_rate, active).withColumn("avg_cpu", F.col("avg_cpu").cast("double")).select(*PROFILE_COLUMNS)


def scope_resources(lists: DataFrame, clean: DataFrame) -> DataFrame:
    """Billed resources named by each pasted list, with the first position of each id.

    Ids match exactly; an id billed under both clouds gives two rows and ids
    with no billing are dropped. Repeats in a list collapse map-side before
    the join, and only rows of named ids are looked through for distinct resources.
    """
    first_pos = lists.groupBy("list_id", "resource_id").agg(F.min("pos").cast("int").alias("ord"))
    billed = clean.select(*KEY).join(lists.select("resource_id"), "resource_id", "left_semi").distinct()
    return first_pos.join(billed, "resource_id").select("list_id", "ord", "provider", "resource_id")


UTILIZATION_COLUMNS = ["status", "cpu_utilization_p95", "invocations", "attached_to", "storage_gb", "last_access_days"]


def utilization_history(scoped: DataFrame, clean: DataFrame) -> DataFrame:
    """Every curated row (all dates) of the resources in each list of ``scope_resources``, utilization columns only."""
    return scoped.select("list_id", *KEY).join(clean.select(*KEY, "date", *UTILIZATION_COLUMNS), KEY).select(
        "list_id", *KEY, "date", *UTILIZATION_COLUMNS)


def list_cost_trend(scoped: DataFrame, clean: DataFrame, start: dt.date, end: dt.date,
                    providers: Sequence[str] = ("AWS", "Azure")) -> DataFrame:
    """Daily cost in a window of the resources in each list of ``scope_resources``, in total and per cloud."""
    rows = clean.where(F.col("date").between(F.lit(start), F.lit(end))).select(*KEY, "date", "cost_usd")
    joined = scoped.select("list_id", *KEY).join(rows, KEY)
    per_provider = [
        round_money(F.sum(F.when(F.col("provider") == F.lit(p), F.coalesce(F.col("cost_usd"), F.lit(0))))).alias(f"cost_{p.lower()}")
        for p in providers
    ]
    return joined.groupBy("list_id", "date").agg(round_money(total(F.col("cost_usd"))).alias("cost_usd"), *per_provider)
