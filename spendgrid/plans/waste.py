"""Waste and savings jobs: idle resources, priced actions, summaries and the investigation chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.operators import resources as res
from spendgrid.operators import rules
from spendgrid.operators import spikes as spk
from spendgrid.operators.calendar import Bounds
from spendgrid.operators.costs import check_scope
from spendgrid.operators.limits import fair_limit as fair_limit_op
from spendgrid.operators.rightsizing import rightsizing_plan as rightsizing_op
from spendgrid.plans.common import Billing, with_signals
from spendgrid.plans.inventory import PROFILE_INPUTS, SCOPED_LISTS_CTE, fleet_profile, scoped_lists, scoped_profile
from spendgrid.plans.spikes import SPIKE_CTE, SPIKE_INPUTS, _flags, _windows, top_spike, winner_drivers
from spendgrid.schema import GROUP, KEY


def _idle(b: Billing) -> DataFrame:
    return rules.find_idle_resources(fleet_profile(b))


def find_idle_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All wasted active resources with one reason, its evidence and the run rate (uncapped)."""
    return _idle(Billing(spark, data_dir))


def find_scoped_waste(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """``find_idle_resources`` within a cloud, service, region, instance type or tags; an unknown cloud is a ValueError."""
    check_scope(**filters)
    return rules.find_idle_resources(scoped_profile(Billing(spark, data_dir), **filters))


def regional_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wasted resources billed in us-east-1 in the last 7 days of data, judged on all their rows."""
    return find_scoped_waste(spark, data_dir, region="us-east-1")


def idle_compute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running machines whose CPU averaged under 5 percent over their history."""
    idle = _idle(Billing(spark, data_dir)).where(F.col("reason") == "idle_compute")
    return idle.select("provider", "resource_id", "service", "avg_cpu", "last_status", "monthly_cost_usd")


def unattached_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block volumes whose latest known attachment is null or empty."""
    idle = _idle(Billing(spark, data_dir)).where(F.col("reason") == "unattached_volume")
    return idle.select("provider", "resource_id", "service", "storage_gb", "monthly_cost_usd")


def zero_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serverless functions never invoked over their whole history (null telemetry counts as 0)."""
    idle = _idle(Billing(spark, data_dir)).where(F.col("reason") == "zero_invocations")
    return idle.select("provider", "resource_id", "service", "invocations", "monthly_cost_usd")


def cold_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blob storage not read for more than 90 days on its latest row."""
    idle = _idle(Billing(spark, data_dir)).where(F.col("reason") == "cold_blob")
    return idle.select("provider", "resource_id", "service", "last_access_days", "storage_gb", "monthly_cost_usd")


def idle_compute_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running active machines whose CPU averaged under 5 percent over the last 7 days of data.

    The same test as ``idle_compute`` but on recent telemetry only, so a
    machine that was busy months ago and idles now is caught (and one that
    idled long ago but is busy now is not).
    """
    b = Billing(spark, data_dir)
    window = b.bounds.run_rate_window()
    clean = b.clean("service", "status", "cpu_utilization_p95", "cost_usd")
    recent = (F.col("date").between(F.lit(window[0]), F.lit(window[1]))
              & F.col("service").isin(*res.SWEPT_SERVICES))
    per = clean.groupBy(*KEY).agg(
        res.latest_known("service").alias("service"),
        F.max_by("status", "date").alias("last_status"),
        res.exact_avg("cpu_utilization_p95", window).alias("avg_cpu"),
        F.sum(F.when(F.col("date").between(F.lit(window[0]), F.lit(window[1])), F.col("cost_usd"))).alias("window_cost"),
        F.bool_or(recent).alias("is_active"),
    )
    idle = per.where(F.col("is_active") & F.col("service").isin(*rules.COMPUTE_SERVICES)
                     & (F.col("last_status") == "running") & rules.idle_cpu())
    return idle.select("provider", "resource_id", "service", rules.cpu_1dp().alias("avg_cpu"), "last_status",
                       res.run_rate_expr(F.coalesce(F.col("window_cost"), F.lit(0))).alias("monthly_cost_usd"))


def unattached_volumes_latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active block volumes whose latest row has no attachment (null or empty).

    Unlike ``unattached_volumes`` (latest known value), a volume detached by
    its latest export row counts even if older rows named an instance.
    """
    b = Billing(spark, data_dir)
    window = b.bounds.run_rate_window()
    clean = b.clean("service", "attached_to", "storage_gb", "cost_usd")
    recent = (F.col("date").between(F.lit(window[0]), F.lit(window[1]))
              & F.col("service").isin(*res.SWEPT_SERVICES))
    per = clean.groupBy(*KEY).agg(
        res.latest_known("service").alias("service"),
        F.max_by("attached_to", "date").alias("attached_to"),
        res.latest_known("storage_gb").alias("storage_gb"),
        F.sum(F.when(F.col("date").between(F.lit(window[0]), F.lit(window[1])), F.col("cost_usd"))).alias("window_cost"),
        F.bool_or(recent).alias("is_active"),
    )
    flagged = per.where(F.col("is_active") & F.col("service").isin(*rules.VOLUME_SERVICES) & rules.unattached())
    return flagged.select("provider", "resource_id", "service", "storage_gb",
                          res.run_rate_expr(F.coalesce(F.col("window_cost"), F.lit(0))).alias("monthly_cost_usd"))


def waste_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wasted resources and their run rate per reason, with an overall total row."""
    return rules.waste_by_reason(_idle(Billing(spark, data_dir)))


def waste_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the four waste signals on the latest day's rows alone."""
    b = Billing(spark, data_dir)
    day = b.bounds.last
    clean = b.clean("service", "status", "cpu_utilization_p95", "attached_to", "invocations", "last_access_days",
                    days=(day, day))
    return rules.waste_snapshot(clean, day)


def fair_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waste list capped to 30 rows, one resource from each reason in turn."""
    return fair_limit_op(_idle(Billing(spark, data_dir)), "reason", ["resource_id", "provider"])


def waste_cost_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rate of wasted resources per business unit, owner and reason."""
    b = Billing(spark, data_dir)
    prof = fleet_profile(b, extra=("owner",))
    idle = prof.withColumn("reason", rules.waste_reason()).where(F.col("reason").isNotNull())
    return rules.waste_cost_by_owner(idle)


def recommend_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced savings action of every billed resource, active or not, whatever its status."""
    return rules.recommend(fleet_profile(Billing(spark, data_dir), active_only=False))


def savings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible monthly savings per cloud and action, per cloud and overall."""
    return rules.savings_summary(recommend_fleet(spark, data_dir))


FOLLOW_UP_DATE = dt.date(2026, 5, 31)


def savings_follow_up(spark: SparkSession, data_dir: str, as_of: dt.date = FOLLOW_UP_DATE) -> DataFrame:
    """Which savings actions, advised for the resources active on ``as_of``, were followed since, and what they saved.

    The advice rests on the rows dated up to ``as_of``, whenever they were exported.
    """
    b = Billing(spark, data_dir)
    then = Bounds.of(b.raw.where(F.to_date("date") <= F.lit(as_of)))
    week, latest = then.run_rate_window(), b.bounds.run_rate_window()
    clean = b.clean(*PROFILE_INPUTS)
    # Later rows are blanked, not filtered out, so that both profiles use one deduplication.
    known_then = F.col("date").between(F.lit(then.first or week[0]), F.lit(week[1]))
    known = clean.select(*KEY, *[F.when(known_then, F.col(c)).alias(c) for c in clean.columns if c not in KEY])
    now = res.profile(clean, latest, latest, services=None, keep_inactive=True)
    return rules.savings_follow_up(rules.recommend(res.profile(known, week, week)), now)


def rightsizing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheaper instance type that every underused machine should move to, and the monthly saving."""
    b = Billing(spark, data_dir)
    machines = fleet_profile(b, active_only=False).where(rules.savings_action() == "downsize").withColumn("avg_cpu", rules.cpu_1dp())
    return rightsizing_op(machines, b.table("instance_catalog"), b.table("rate_card"))


def _list_profiles(b: Billing) -> DataFrame:
    """Profiles (full history) of the resources each pasted list names, one row per list and resource."""
    scoped = scoped_lists(b)
    history = b.clean_for(scoped, *PROFILE_INPUTS)
    prof = res.profile(history, b.bounds.run_rate_window())
    return scoped.select("list_id", *KEY).join(prof, KEY)


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced savings actions for the resources each pasted list names."""
    return rules.recommend(_list_profiles(Billing(spark, data_dir)), keys=("list_id", "provider", "resource_id"))


def find_idle_for_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waste check of the resources each pasted list names, billed recently or not."""
    prof = _list_profiles(Billing(spark, data_dir))
    flagged = prof.withColumn("reason", rules.waste_reason()).where(F.col("reason").isNotNull())
    return flagged.select(
        "list_id", "provider", "resource_id", "service", "reason",
        F.when(F.col("reason") == "idle_compute", rules.cpu_1dp()).alias("avg_cpu"),
        "monthly_cost_usd")


def _verdicts(b: Billing, resources: DataFrame) -> DataFrame:
    """Waste reason (active resources only), action, run rate and saving of the given resources."""
    window = b.bounds.run_rate_window()
    history = b.clean_for(resources, *PROFILE_INPUTS)
    prof = res.profile(history, window, window, keep_inactive=True)
    return prof.select(
        *KEY,
        F.when(F.col("is_active"), rules.waste_reason()).alias("idle_reason"),
        rules.savings_action().alias("action"),
        "monthly_cost_usd",
    ).withColumn("monthly_saving_usd", rules.monthly_saving())


INVESTIGATE_SCHEMA = ("spike_date date, provider string, service string, region string, "
                      "delta_usd_per_day double")


def investigate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why did cost go up: the top spike, its new resources, which are wasteful and the priced fixes.

    One row per driver of the winning spike (uncapped); one row with null
    driver columns when the spike has no new resources; no rows without a spike.
    """
    b = Billing(spark, data_dir)
    win = None if b.bounds.empty else top_spike(b)
    cols = ["spike_date", "provider", "service", "region", "resource_id", "delta_usd_per_day", "idle_reason",
            "action", "monthly_cost_usd", "monthly_saving_usd"]
    if win is None:
        empty = INVESTIGATE_SCHEMA + (", resource_id string, idle_reason string, action string, "
                                      "monthly_cost_usd decimal(28,2), monthly_saving_usd decimal(28,2)")
        return spark.createDataFrame([], empty).select(*cols)
    spike = spark.createDataFrame(
        [(win["date"], win["provider"], win["service"], win["region"], float(win["delta_usd_per_day"]))],
        INVESTIGATE_SCHEMA)
    drivers = winner_drivers(b, win).select(*KEY)
    per_driver = drivers.join(_verdicts(b, drivers), KEY, "left")
    return spike.join(per_driver, "provider", "left").select(*cols)


def investigate_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flagged spike of the last 30 days of data, its new resources and their priced fixes."""
    b = Billing(spark, data_dir)
    flags = _flags(b).select(*GROUP, F.col("date").alias("spike_date"), "delta_usd_per_day")
    _, qs, end = _windows(b)
    first = spk.first_seen(b.clean(*SPIKE_INPUTS, days=(qs, end)), qs, end)
    drivers = first.join(flags.select(*GROUP, F.col("spike_date").alias("first_seen")), [*GROUP, "first_seen"]).select(
        *GROUP, F.col("first_seen").alias("spike_date"), "resource_id")
    verdicts = _verdicts(b, drivers.select(*KEY).distinct())
    per_driver = drivers.join(verdicts, KEY, "left")
    return flags.join(per_driver, [*GROUP, "spike_date"], "left").select(
        *GROUP, "spike_date", "delta_usd_per_day", "resource_id", "idle_reason", "action", "monthly_saving_usd")


# --- Reference SQL (DuckDB) ---------------------------------------------------------------

REASON_CASE = """CASE
  WHEN service IN ('EC2', 'Virtual Machine') AND last_status = 'running' AND cpu_under_5 THEN 'idle_compute'
  WHEN service = 'EBS' AND coalesce(attached_to, '') = '' THEN 'unattached_volume'
  WHEN service IN ('Lambda', 'Azure Functions') AND total_invocations = 0 THEN 'zero_invocations'
  WHEN service = 'Blob Storage' AND last_access_days > 90 THEN 'cold_blob' END"""

ACTION_CASE = """CASE
  WHEN service IN ('EC2', 'Virtual Machine') AND cpu_under_5 THEN 'terminate'
  WHEN service IN ('EC2', 'Virtual Machine') AND NOT cpu_under_5 AND cpu_under_40 THEN 'downsize'
  WHEN service = 'EBS' AND coalesce(attached_to, '') = '' THEN 'delete_volume'
  WHEN service IN ('Lambda', 'Azure Functions') AND total_invocations = 0 THEN 'decommission'
  WHEN service = 'Blob Storage' AND last_access_days > 90 THEN 'move_to_archive_tier' END"""

SAVING_EXPR = """round(monthly_cost_usd * CASE action WHEN 'downsize' THEN 0.5 WHEN 'move_to_archive_tier' THEN 0.8
  ELSE 1 END, 2)"""

WASTE_CTE = f"""
idle AS (
  SELECT provider, resource_id, service, reason,
    CASE WHEN reason = 'idle_compute' THEN avg_cpu_1 END AS avg_cpu,
    CASE WHEN reason = 'idle_compute' THEN last_status END AS last_status,
    CASE WHEN reason IN ('unattached_volume', 'cold_blob') THEN storage_gb END AS storage_gb,
    CASE WHEN reason = 'cold_blob' THEN last_access_days END AS last_access_days,
    CASE WHEN reason = 'zero_invocations' THEN total_invocations END AS invocations,
    monthly_cost_usd, business_unit, owner
  FROM (SELECT *, {REASON_CASE} AS reason FROM profiles WHERE is_active) WHERE reason IS NOT NULL
),
acted AS (SELECT *, {ACTION_CASE} AS action FROM profiles),
recs AS (
  SELECT provider, resource_id, service, action,
    CASE WHEN service IN ('EC2', 'Virtual Machine') THEN avg_cpu_1 END AS avg_cpu,
    monthly_cost_usd, {SAVING_EXPR} AS monthly_saving_usd
  FROM acted WHERE action IS NOT NULL
)"""


def with_waste(sql: str) -> str:
    """Prefix with the waste CTEs; ``sql`` is a SELECT, or ", name AS (...) SELECT ..." adding CTEs."""
    return with_signals("WITH " + WASTE_CTE + "\n" + sql.strip())


IDLE_COLS = "provider, resource_id, service, reason, avg_cpu, last_status, storage_gb, last_access_days, invocations, monthly_cost_usd"
FIND_IDLE_RESOURCES_SQL = with_waste(f"SELECT {IDLE_COLS} FROM idle")
REGIONAL_WASTE_SQL = with_waste(f"""
SELECT {IDLE_COLS} FROM idle WHERE (provider, resource_id) IN (
  SELECT (provider, resource_id) FROM clean_billing, run_window
  WHERE date BETWEEN rs AND re AND region = 'us-east-1'
    AND service IN ('EC2', 'Virtual Machine', 'EBS', 'Lambda', 'Azure Functions', 'Blob Storage'))""")
IDLE_COMPUTE_SQL = with_waste(
    "SELECT provider, resource_id, service, avg_cpu, last_status, monthly_cost_usd FROM idle WHERE reason = 'idle_compute'")
UNATTACHED_VOLUMES_SQL = with_waste(
    "SELECT provider, resource_id, service, storage_gb, monthly_cost_usd FROM idle WHERE reason = 'unattached_volume'")
ZERO_INVOCATIONS_SQL = with_waste(
    "SELECT provider, resource_id, service, invocations, monthly_cost_usd FROM idle WHERE reason = 'zero_invocations'")
COLD_BLOBS_SQL = with_waste("""
SELECT provider, resource_id, service, last_access_days, storage_gb, monthly_cost_usd FROM idle WHERE reason = 'cold_blob'""")
WASTE_BY_REASON_SQL = with_waste("""
SELECT reason, count(*) AS resources, sum(monthly_cost_usd) AS monthly_cost_usd FROM idle GROUP BY reason
UNION ALL SELECT NULL, count(*), coalesce(sum(monthly_cost_usd), 0) FROM idle""")
WASTE_SNAPSHOT_SQL = with_signals("""
SELECT d1 AS snapshot_date,
  count(*) FILTER (WHERE status = 'running' AND cpu_utilization_p95 < 5) AS idle_compute,
  count(*) FILTER (WHERE service = 'EBS' AND attached_to IS NULL) AS unattached,
  count(*) FILTER (WHERE service IN ('Lambda', 'Azure Functions') AND invocations = 0) AS zero_invocation,
  count(*) FILTER (WHERE service = 'Blob Storage' AND last_access_days > 90) AS cold_blob
FROM clean_billing, bounds WHERE date = d1 GROUP BY d1""")
FAIR_LIMIT_SQL = with_waste(f"""
, ranked AS (SELECT *, row_number() OVER (PARTITION BY reason ORDER BY resource_id, provider) AS rn FROM idle),
groups AS (SELECT reason, row_number() OVER (ORDER BY resource_id, provider) AS grp FROM ranked WHERE rn = 1)
SELECT {IDLE_COLS}, CAST(rn AS INT) AS rn, CAST(out_order AS INT) AS out_order FROM (
  SELECT ranked.*, row_number() OVER (ORDER BY rn, grp) AS out_order FROM ranked JOIN groups USING (reason))
WHERE out_order <= 30""")
WASTE_COST_BY_OWNER_SQL = with_waste("""
SELECT business_unit, owner, reason, count(*) AS resources, sum(monthly_cost_usd) AS monthly_cost_usd
FROM idle GROUP BY ALL""")
RECOMMEND_FLEET_SQL = with_waste("SELECT * FROM recs")
RIGHTSIZING_PLAN_SQL = with_waste("""
, prices AS (
  SELECT provider, service, instance_type, min(price_usd) AS price FROM rate_card WHERE unit = 'hour' GROUP BY ALL),
targets AS (
  SELECT a.provider, p.service, a.type_name, p.price, t.type_name AS target_type, q.price AS target_price,
         row_number() OVER (PARTITION BY a.provider, p.service, a.type_name ORDER BY q.price, t.type_name) AS rn
  FROM instance_catalog a JOIN prices p ON p.provider = a.provider AND p.instance_type = a.type_name
  JOIN instance_catalog t ON t.provider = a.provider AND 2 * t.vcpus >= a.vcpus AND 2 * t.memory_gib >= a.memory_gib
  JOIN prices q ON q.provider = t.provider AND q.service = p.service AND q.instance_type = t.type_name AND q.price < p.price)
SELECT r.provider, r.resource_id, r.service, f.instance_type, r.avg_cpu, r.monthly_cost_usd, t.target_type,
       CAST(r.monthly_cost_usd AS DOUBLE) * (1 - t.target_price / t.price) AS monthly_saving_usd
FROM recs r JOIN profiles f USING (provider, resource_id)
LEFT JOIN targets t ON t.provider = r.provider AND t.service = r.service AND t.type_name = f.instance_type AND t.rn = 1
WHERE r.action = 'downsize'""")
SAVINGS_FOLLOW_UP_SQL = (
    "WITH advised AS (" + with_waste("SELECT r.* FROM recs r JOIN profiles p USING (provider, resource_id) WHERE p.is_active").replace(
        "WHERE date IS NOT NULL", "WHERE CAST(date AS DATE) <= DATE '2026-05-31'")
    + "), latest AS (" + with_waste("""
SELECT provider, resource_id, action, monthly_cost_usd AS now_cost_usd, (provider, resource_id) IN (
  SELECT (provider, resource_id) FROM clean_billing, run_window WHERE date BETWEEN rs AND re) AS billed
FROM acted""") + """)
SELECT a.provider, a.resource_id, a.service, a.action, a.monthly_cost_usd, a.monthly_saving_usd, n.now_cost_usd,
       a.monthly_cost_usd - n.now_cost_usd AS saved_usd,
       CASE WHEN NOT n.billed THEN 'removed' WHEN n.action = a.action THEN 'open' ELSE 'changed' END AS outcome
FROM advised a JOIN latest n USING (provider, resource_id)""")
SAVINGS_SUMMARY_SQL = with_waste("""
SELECT provider, action, count(*) AS resources, sum(monthly_saving_usd) AS monthly_saving_usd FROM recs GROUP BY ALL
UNION ALL SELECT provider, NULL, count(*), sum(monthly_saving_usd) FROM recs GROUP BY provider
UNION ALL SELECT NULL, NULL, count(*), coalesce(sum(monthly_saving_usd), 0) FROM recs""")

RECOMMEND_SQL = with_waste(", " + SCOPED_LISTS_CTE.strip() + """
SELECT s.list_id, r.* FROM scoped s JOIN recs r ON r.provider = s.provider AND r.resource_id = s.resource_id""")
FIND_IDLE_FOR_LISTS_SQL = with_waste(", " + SCOPED_LISTS_CTE.strip() + f"""
SELECT s.list_id, p.provider, p.resource_id, p.service, p.reason,
       CASE WHEN p.reason = 'idle_compute' THEN p.avg_cpu_1 END AS avg_cpu, p.monthly_cost_usd
FROM scoped s JOIN (SELECT *, {REASON_CASE} AS reason FROM profiles) p
  ON p.provider = s.provider AND p.resource_id = s.resource_id
WHERE p.reason IS NOT NULL""")
INVESTIGATE_SQL = with_signals("WITH " + SPIKE_CTE + ", " + WASTE_CTE + """
SELECT w.date AS spike_date, w.provider, w.service, w.region, d.resource_id, w.delta_usd_per_day,
       i.reason AS idle_reason, r.action, p.monthly_cost_usd, r.monthly_saving_usd
FROM winner w
LEFT JOIN all_drivers d ON d.provider = w.provider AND d.service = w.service AND d.region = w.region
  AND d.spike_date = w.date
LEFT JOIN idle i ON i.provider = d.provider AND i.resource_id = d.resource_id
LEFT JOIN recs r ON r.provider = d.provider AND r.resource_id = d.resource_id
LEFT JOIN profiles p ON p.provider = d.provider AND p.resource_id = d.resource_id""")
INVESTIGATE_FLEET_SQL = with_signals("WITH " + SPIKE_CTE + ", " + WASTE_CTE + """
SELECT f.provider, f.service, f.region, f.date AS spike_date, f.delta_usd_per_day, d.resource_id,
       i.reason AS idle_reason, r.action, r.monthly_saving_usd
FROM flags f
LEFT JOIN all_drivers d ON d.provider = f.provider AND d.service = f.service AND d.region = f.region
  AND d.spike_date = f.date
LEFT JOIN idle i ON i.provider = d.provider AND i.resource_id = d.resource_id
LEFT JOIN recs r ON r.provider = d.provider AND r.resource_id = d.resource_id""")

IDLE_COMPUTE_RECENT_SQL = with_signals("""
, recent AS (
  SELECT provider, resource_id,
    sum(CAST(round(cpu_utilization_p95 * 10000) AS HUGEINT))
      FILTER (WHERE date BETWEEN (SELECT rs FROM run_window) AND (SELECT re FROM run_window)) AS u,
    count(cpu_utilization_p95)
      FILTER (WHERE date BETWEEN (SELECT rs FROM run_window) AND (SELECT re FROM run_window)) AS n
  FROM clean_billing GROUP BY ALL)
SELECT p.provider, p.resource_id, p.service, CAST((r.u + 500 * r.n) // (1000 * r.n) AS DOUBLE) / 10 AS avg_cpu,
       p.last_status, p.monthly_cost_usd
FROM profiles p JOIN recent r USING (provider, resource_id)
WHERE p.is_active AND p.service IN ('EC2', 'Virtual Machine') AND p.last_status = 'running'
  AND r.n > 0 AND r.u < 5 * 10000 * r.n""")
UNATTACHED_VOLUMES_LATEST_ROW_SQL = with_signals("""
, last_row AS (SELECT provider, resource_id, arg_max({'v': attached_to}, date).v AS att FROM clean_billing GROUP BY ALL)
SELECT p.provider, p.resource_id, p.service, p.storage_gb, p.monthly_cost_usd
FROM profiles p JOIN last_row l USING (provider, resource_id)
WHERE p.is_active AND p.service = 'EBS' AND coalesce(l.att, '') = ''""")
