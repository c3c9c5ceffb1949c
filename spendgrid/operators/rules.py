"""Waste rules and priced savings actions, as column expressions over resource profiles.

Service families and thresholds are module constants. The four families are
disjoint, so a resource gets at most one waste reason and one action.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions.money import MONEY, share
from spendgrid.schema import (
    BLOB_SERVICES, COLD_ACCESS_DAYS, COMPUTE_SERVICES, DOWNSIZE_CPU_PERCENT, FUNCTION_SERVICES,
    IDLE_CPU_PERCENT, VOLUME_SERVICES,
)

IDLE_COLUMNS = ["provider", "resource_id", "service", "reason", "avg_cpu", "last_status", "storage_gb",
                "last_access_days", "invocations", "monthly_cost_usd"]


def _svc(services) -> Column:
    return F.col("service").isin(*services)


def _pct(value: float) -> Column:
    return F.lit(Decimal(str(value)))


def idle_cpu() -> Column:
    """Mean CPU (an exact decimal) under the idle threshold."""
    return F.col("avg_cpu") < _pct(IDLE_CPU_PERCENT)


def cpu_1dp() -> Column:
    """Mean CPU half up to one place, as a double."""
    return F.round(F.col("avg_cpu"), 1).cast("double")


def unattached() -> Column:
    """Latest known attachment is null or empty."""
    return F.coalesce(F.col("attached_to"), F.lit("")) == F.lit("")


def never_invoked() -> Column:
    return F.col("total_invocations") == 0


def cold() -> Column:
    """Latest row's days since last read exceed the threshold (exactly 90 is not cold)."""
    return F.col("last_access_days") > F.lit(COLD_ACCESS_DAYS)


def waste_reason() -> Column:
    """idle_compute, unattached_volume, zero_invocations, cold_blob, or null."""
    return (
        F.when(_svc(COMPUTE_SERVICES) & (F.col("last_status") == F.lit("running")) & idle_cpu(), F.lit("idle_compute"))
        .when(_svc(VOLUME_SERVICES) & unattached(), F.lit("unattached_volume"))
        .when(_svc(FUNCTION_SERVICES) & never_invoked(), F.lit("zero_invocations"))
        .when(_svc(BLOB_SERVICES) & cold(), F.lit("cold_blob"))
    )


def find_idle_resources(profile: DataFrame) -> DataFrame:
    """Wasted resources with one reason, the evidence of the rule that fired and the run rate."""
    flagged = profile.withColumn("reason", waste_reason()).where(F.col("reason").isNotNull())
    r = F.col("reason")
    return flagged.select(
        "provider", "resource_id", "service", "reason",
        F.when(r == "idle_compute", cpu_1dp()).alias("avg_cpu"),
        F.when(r == "idle_compute", F.col("last_status")).alias("last_status"),
        F.when(r.isin("unattached_volume", "cold_blob"), F.col("storage_gb")).alias("storage_gb"),
        F.when(r == "cold_blob", F.col("last_access_days")).alias("last_access_days"),
        F.when(r == "zero_invocations", F.col("total_invocations")).alias("invocations"),
        "monthly_cost_usd",
    )


# Savings actions: (action, share of the run rate saved).
ACTIONS = {
    "terminate": "1",
    "downsize": "0.5",
    "delete_volume": "1",
    "decommission": "1",
    "move_to_archive_tier": "0.8",
}


def savings_action() -> Column:
    """First matching action; status is ignored, so an idle machine now stopped is still terminated."""
    compute = _svc(COMPUTE_SERVICES)
    return (
        F.when(compute & idle_cpu(), F.lit("terminate"))
        .when(compute & (F.col("avg_cpu") >= _pct(IDLE_CPU_PERCENT)) & (F.col("avg_cpu") < _pct(DOWNSIZE_CPU_PERCENT)), F.lit("downsize"))
        .when(_svc(VOLUME_SERVICES) & unattached(), F.lit("delete_volume"))
        .when(_svc(FUNCTION_SERVICES) & never_invoked(), F.lit("decommission"))
        .when(_svc(BLOB_SERVICES) & cold(), F.lit("move_to_archive_tier"))
    )


def monthly_saving() -> Column:
    saving = None
    for action, fraction in ACTIONS.items():
        branch = share(F.col("monthly_cost_usd"), fraction)
        saving = F.when(F.col("action") == action, branch) if saving is None else saving.when(F.col("action") == action, branch)
    return saving


def recommend(profile: DataFrame, keys=("provider", "resource_id")) -> DataFrame:
    """Priced savings action of every profiled resource that matches a rule."""
    acted = profile.withColumn("action", savings_action()).where(F.col("action").isNotNull())
    return acted.select(
        *keys, "service", "action",
        F.when(_svc(COMPUTE_SERVICES), cpu_1dp()).alias("avg_cpu"),
        "monthly_cost_usd",
        monthly_saving().alias("monthly_saving_usd"),
    )


def _with_total(groups: DataFrame, grand: DataFrame) -> DataFrame:
    return groups.unionByName(grand)


def waste_by_reason(idle: DataFrame) -> DataFrame:
    """Count and run rate per reason, plus a total row (reason null), 0 when there is no waste."""
    per = idle.groupBy("reason").agg(F.count(F.lit(1)).alias("resources"),
                                     F.sum("monthly_cost_usd").cast("decimal(28,2)").alias("monthly_cost_usd"))
    grand = idle.agg(F.count(F.lit(1)).alias("resources"),
                     F.coalesce(F.sum("monthly_cost_usd"), F.lit(0)).cast("decimal(28,2)").alias("monthly_cost_usd")
                     ).select(F.lit(None).cast("string").alias("reason"), "resources", "monthly_cost_usd")
    return _with_total(per, grand)


def savings_summary(recs: DataFrame) -> DataFrame:
    """Savings per (provider, action), per provider (action null) and overall (both null)."""
    def agg(df):
        return df.agg(F.count(F.lit(1)).alias("resources"),
                      F.coalesce(F.sum("monthly_saving_usd"), F.lit(0)).cast("decimal(28,2)").alias("monthly_saving_usd"))

    per = recs.groupBy("provider", "action").agg(
        F.count(F.lit(1)).alias("resources"), F.sum("monthly_saving_usd").cast("decimal(28,2)").alias("monthly_saving_usd"))
    per_provider = recs.groupBy("provider").agg(
        F.count(F.lit(1)).alias("resources"), F.sum("monthly_saving_usd").cast("decimal(28,2)").alias("monthly_saving_usd")
    ).select("provider", F.lit(None).cast("string").alias("action"), "resources", "monthly_saving_usd")
    grand = agg(recs).select(F.lit(None).cast("string").alias("provider"), F.lit(None).cast("string").alias("action"),
                             "resources", "monthly_saving_usd")
    return per.unionByName(per_provider).unionByName(grand)


def waste_snapshot(clean: DataFrame, day: dt.date) -> DataFrame:
    """Counts of the four raw waste signals on one day's rows alone (no history)."""
    rows = clean.where(F.col("date") == F.lit(day))
    return rows.agg(
        F.count_if((F.col("status") == "running") & (F.col("cpu_utilization_p95") < F.lit(IDLE_CPU_PERCENT))).alias("idle_compute"),
        F.count_if(_svc(VOLUME_SERVICES) & F.col("attached_to").isNull()).alias("unattached"),
        F.count_if(_svc(FUNCTION_SERVICES) & (F.col("invocations") == 0)).alias("zero_invocation"),
        F.count_if(_svc(BLOB_SERVICES) & (F.col("last_access_days") > F.lit(COLD_ACCESS_DAYS))).alias("cold_blob"),
    ).select(F.lit(day).alias("snapshot_date"), "idle_compute", "unattached", "zero_invocation", "cold_blob")


def waste_cost_by_owner(idle_with_owner: DataFrame) -> DataFrame:
    """Wasted resources and their run rate per business unit, owner and reason (null tags grouped)."""
    return idle_with_owner.groupBy("business_unit", "owner", "reason").agg(
        F.count(F.lit(1)).alias("resources"),
        F.sum("monthly_cost_usd").cast("decimal(28,2)").alias("monthly_cost_usd"))


def savings_follow_up(advised: DataFrame, now: DataFrame) -> DataFrame:
    """What became of earlier savings actions, and how much less each resource costs a month now.

    ``advised`` are rows of :func:`recommend`; ``now`` profiles the same resources later, with ``is_active`` for any row
    in the latest week. A resource without one is ``removed``; one that would get the same action
    again is ``open``, any other ``changed``. ``saved_usd`` is negative for one that costs more now.
    """
    today = now.select("provider", "resource_id", "is_active", savings_action().alias("now_action"),
                       F.col("monthly_cost_usd").alias("now_cost_usd"))
    outcome = (F.when(~F.col("is_active"), "removed").when(F.col("now_action") == F.col("action"), "open").otherwise("changed"))
    return advised.join(today, ["provider", "resource_id"]).select(
        "provider", "resource_id", "service", "action", "monthly_cost_usd", "monthly_saving_usd", "now_cost_usd",
        (F.col("monthly_cost_usd") - F.col("now_cost_usd")).cast(MONEY).alias("saved_usd"), outcome.alias("outcome"))
