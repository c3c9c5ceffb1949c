"""Inventory jobs: per-resource metadata, utilization, run rate, active set, profile and lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.operators import history
from spendgrid.operators import resources as ops
from spendgrid.operators.costs import check_scope, scope
from spendgrid.operators.limits import top_n, with_position
from spendgrid.plans.common import Billing, with_clean, with_signals
from spendgrid.schema import DESCRIPTIVE_COLUMNS, KEY, RESULT_LIMIT
from spendgrid.session import ensure_checkpoint_dir

PROFILE_INPUTS = [*ops.PROFILE_METADATA, "cpu_utilization_p95", "invocations", "last_access_days", "cost_usd"]


def latest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource, the latest known value of each descriptive column."""
    return ops.latest_metadata(Billing(spark, data_dir).clean(*DESCRIPTIVE_COLUMNS))


LATEST_METADATA_SQL = with_signals(f"SELECT provider, resource_id, {', '.join(DESCRIPTIVE_COLUMNS)} FROM signals")


def latest_row_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource, the descriptive columns of its latest row, nulls included."""
    return ops.latest_row_metadata(Billing(spark, data_dir).clean(*DESCRIPTIVE_COLUMNS))


LATEST_ROW_METADATA_SQL = with_clean(f"""
SELECT c.provider, c.resource_id, c.date AS last_date, {', '.join('c.' + x for x in DESCRIPTIVE_COLUMNS)}
FROM clean_billing c JOIN (SELECT provider, resource_id, max(date) AS d FROM clean_billing GROUP BY ALL) m
  ON c.provider = m.provider AND c.resource_id = m.resource_id AND c.date = m.d
""")


def monthly_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource, the monthly cost projected from the last 7 days of data."""
    b = Billing(spark, data_dir)
    return ops.monthly_run_rate(b.clean("cost_usd"), *b.bounds.run_rate_window())


MONTHLY_RUN_RATE_SQL = with_signals("SELECT provider, resource_id, window_cost, monthly_cost_usd FROM profiles")


def utilization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource, CPU, invocation and access signals over its whole history."""
    b = Billing(spark, data_dir)
    return ops.utilization_summary(b.clean("status", "cpu_utilization_p95", "invocations", "last_access_days"))


UTILIZATION_SUMMARY_SQL = with_signals(
    "SELECT provider, resource_id, avg_cpu, total_invocations, last_status, last_access_days, days FROM signals")


def active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources of the six swept services billed in the last 7 days of data."""
    b = Billing(spark, data_dir)
    days = b.bounds.run_rate_window()
    return ops.active_resources(b.clean("service", days=days), *days)


ACTIVE_RESOURCES_SQL = with_signals("SELECT provider, resource_id FROM signals WHERE is_active")


def fleet_profile(b: Billing, active_only: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Profiles of the fleet (only active resources when asked), from one aggregation."""
    window = b.bounds.run_rate_window()
    clean = b.clean(*PROFILE_INPUTS, *extra)
    return ops.profile(clean, window, window if active_only else None, metadata=[*ops.PROFILE_METADATA, *extra])


def resource_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per active resource with metadata, utilization summary and run rate."""
    prof = fleet_profile(Billing(spark, data_dir))
    return prof.withColumn("avg_cpu", F.col("avg_cpu").cast("double")).select(*ops.PROFILE_COLUMNS)


def scoped_profile(b: Billing, extra: tuple[str, ...] = (), **filters) -> DataFrame:
    """Profiles of the resources with a row in the last 7 days of data that meets all ``filters``.

    The filters only choose resources: every value comes from the resource's whole
    history. Without a service, the six swept ones count. Only the chosen resources'
    rows are deduplicated.
    """
    window = b.bounds.run_rate_window()
    used = [c for c, value in filters.items() if value is not None]
    recent = scope(b.clean("service", *used, days=window), **filters)
    if filters.get("service") is None:
        recent = recent.where(F.col("service").isin(*ops.SWEPT_SERVICES))
    clean = b.clean_for(recent.select(*KEY).distinct(), *PROFILE_INPUTS, *extra)
    return ops.profile(clean, window, metadata=[*ops.PROFILE_METADATA, *extra])


RESOURCE_PROFILE_SQL = with_signals(f"SELECT {', '.join(ops.PROFILE_COLUMNS)} FROM profiles WHERE is_active")

LIST_COLUMNS = ["provider", "resource_id", "resource_name", "service", "region", "instance_type", "environment",
                "business_unit", "status", "monthly_cost_usd"]
def list_order():
    """Costliest first, then resource id, then provider."""
    return [F.col("monthly_cost_usd").desc(), F.col("resource_id").asc(), F.col("provider").asc()]


def _inventory(b: Billing) -> DataFrame:
    return fleet_profile(b, extra=("resource_name",)).select(*LIST_COLUMNS)


def list_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of active resources, costliest first, with rank and total count (uncapped)."""
    return with_position(_inventory(Billing(spark, data_dir)), list_order(), "rank", "count")


LIST_RESOURCES_SQL = with_signals(f"""
SELECT {', '.join(LIST_COLUMNS)},
  row_number() OVER (ORDER BY monthly_cost_usd DESC, resource_id ASC, provider ASC) AS rank,
  count(*) OVER () AS count
FROM profiles WHERE is_active
""")


STATUSES = ("running", "stopped")


def list_scoped(spark: SparkSession, data_dir: str, status: str | None = None, **filters) -> DataFrame:
    """``list_resources`` within a cloud, service, region, instance type or tags, and of one latest known status.

    A status other than running or stopped, or an unknown cloud, is a ValueError.
    """
    if status is not None and status not in STATUSES:
        raise ValueError(f"unknown status {status!r}; expected one of {', '.join(STATUSES)}")
    check_scope(**filters)
    found = scoped_profile(Billing(spark, data_dir), extra=("resource_name",), **filters).select(*LIST_COLUMNS)
    return with_position(found if status is None else found.where(F.col("status") == status), list_order(), "rank", "count")


def running_ec2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running EC2 machines, costliest first."""
    return list_scoped(spark, data_dir, "running", provider="AWS", service="EC2")


RUNNING_EC2_SQL = with_signals(f"""
SELECT {', '.join(LIST_COLUMNS)},
  row_number() OVER (ORDER BY monthly_cost_usd DESC, resource_id ASC, provider ASC) AS rank,
  count(*) OVER () AS count
FROM profiles WHERE status = 'running' AND (provider, resource_id) IN (
  SELECT (provider, resource_id) FROM clean_billing, run_window
  WHERE date BETWEEN rs AND re AND provider = 'AWS' AND service = 'EC2')
""")


def top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 costliest active resources by monthly run rate, with the uncapped count."""
    ensure_checkpoint_dir(spark)
    inv = _inventory(Billing(spark, data_dir)).checkpoint()  # one row per resource, counted and ranked
    n = inv.count()
    return top_n(inv, list_order(), RESULT_LIMIT, "rank").withColumn("count", F.lit(n).cast("bigint"))


TOP_RESOURCES_SQL = "SELECT * FROM (" + LIST_RESOURCES_SQL + ") WHERE rank <= 30"


def scoped_lists(b: Billing) -> DataFrame:
    """The billed resources that each pasted list names."""
    return ops.scope_resources(b.table("resource_lists").select("list_id", "pos", "resource_id"), b.dated_keys())


def scope_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pasted list resolved to the billed resources it names, in first-mention order."""
    return scoped_lists(Billing(spark, data_dir))


SCOPED_LISTS_CTE = """
scoped AS (
  SELECT l.list_id, CAST(l.ord AS INT) AS ord, r.provider, r.resource_id
  FROM (SELECT list_id, resource_id, min(pos) AS ord FROM resource_lists GROUP BY ALL) l
  JOIN (SELECT DISTINCT provider, resource_id FROM clean_billing) r ON r.resource_id = l.resource_id
)"""

SCOPE_RESOURCES_SQL = with_clean("WITH " + SCOPED_LISTS_CTE + "\nSELECT list_id, ord, provider, resource_id FROM scoped")


def utilization_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All utilization rows, over the whole history, of the resources each pasted list names."""
    b = Billing(spark, data_dir)
    scoped = scoped_lists(b)
    return ops.utilization_history(scoped, b.clean_for(scoped, *ops.UTILIZATION_COLUMNS))


UTILIZATION_HISTORY_SQL = with_clean("WITH " + SCOPED_LISTS_CTE + f"""
SELECT s.list_id, c.provider, c.resource_id, c.date, {', '.join('c.' + x for x in ops.UTILIZATION_COLUMNS)}
FROM scoped s JOIN clean_billing c ON c.provider = s.provider AND c.resource_id = s.resource_id
""")


def list_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost over the last 30 days of data of the resources each pasted list names."""
    b = Billing(spark, data_dir)
    days = b.bounds.trend_window()
    scoped = scoped_lists(b)
    return ops.list_cost_trend(scoped, b.clean_for(scoped, "cost_usd", days=days), *days)


LIST_COST_TREND_SQL = with_clean("WITH " + SCOPED_LISTS_CTE + """
SELECT s.list_id, c.date, round(coalesce(sum(c.cost_usd), 0), 2) AS cost_usd,
       round(sum(CASE WHEN c.provider = 'AWS' THEN coalesce(c.cost_usd, 0) END), 2) AS cost_aws,
       round(sum(CASE WHEN c.provider = 'Azure' THEN coalesce(c.cost_usd, 0) END), 2) AS cost_azure
FROM scoped s JOIN clean_billing c ON c.provider = s.provider AND c.resource_id = s.resource_id, trend_window
WHERE c.date BETWEEN ws AND we GROUP BY s.list_id, c.date
""")


def resource_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of every resource, with what changed in each and what it cost."""
    return history.resource_history(Billing(spark, data_dir).clean(*history.TRACKED, "cost_usd"))


RESOURCE_HISTORY_SQL = with_clean(f"""
WITH marked AS (
  SELECT *, {', '.join(f"lag({c}) OVER w AS old_{c}" for c in history.TRACKED)}, row_number() OVER w AS rn
  FROM clean_billing WINDOW w AS (PARTITION BY provider, resource_id ORDER BY date)),
compared AS (
  SELECT *, list_filter([{', '.join(f"CASE WHEN rn > 1 AND {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in history.TRACKED)}],
                        lambda c: c IS NOT NULL) AS changed FROM marked),
first_rows AS (
  SELECT *, row_number() OVER w AS version, lead(date) OVER w AS next FROM compared WHERE rn = 1 OR len(changed) > 0
  WINDOW w AS (PARTITION BY provider, resource_id ORDER BY date))
SELECT f.provider, f.resource_id, CAST(f.version AS INT) AS version, f.date AS valid_from, CAST(f.next - INTERVAL 1 DAY AS DATE) AS valid_to,
       {', '.join(f"f.{c}" for c in history.TRACKED)}, f.changed, count(*) AS days, coalesce(sum(c.cost_usd), 0) AS cost_usd
FROM first_rows f JOIN clean_billing c ON c.provider = f.provider AND c.resource_id = f.resource_id
  AND c.date >= f.date AND (f.next IS NULL OR c.date < f.next)
GROUP BY ALL
""")


def approx_run_rate_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 95th percentile of run rate per cloud and service.

    Quantile sketches are merged per group, so a service holding most
    resources never gathers its values in one place.
    """
    b = Billing(spark, data_dir)
    window = b.bounds.run_rate_window()
    per = ops.monthly_run_rate(b.clean("service", "cost_usd"), *window, metadata=["service"])
    per = per.where(F.col("service").isNotNull())
    q = F.percentile_approx("monthly_cost_usd", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = per.groupBy("provider", "service").agg(F.count(F.lit(1)).alias("resources"), q.alias("q"))
    return out.select("provider", "service", "resources",
                      *[F.col("q")[i].cast("decimal(28,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])])


