"""Shared inputs of the jobs: the raw exports, their curated form and the date bounds."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.operators.calendar import Bounds
from spendgrid.sources.billing import clean_billing, usable
from spendgrid.sources.tables import read_billing, read_table


class Billing:
    """The billing exports of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = read_billing(spark, data_dir)

    @cached_property
    def bounds(self) -> Bounds:
        """First and last date over all clouds, fetched once as literals."""
        return Bounds.of(self.raw)

    def clean(self, *columns: str, days=None) -> DataFrame:
        """The curated rows, carrying only ``columns`` (plus the key) when given.

        ``days`` = (start, end) limits the rows to those calendar days at the scan.
        """
        return clean_billing(self.raw, columns or None, days=days)

    def dated_keys(self) -> DataFrame:
        """Provider, resource id and date of every usable raw row.

        Choosing one copy of each resource-day adds and removes none of them, so what only needs
        to know which resources and dates there are reads three columns and deduplicates nothing.
        """
        return self.raw.where(usable()).select("provider", "resource_id", F.to_date("date").alias("date"))

    def clean_for(self, resources: DataFrame, *columns: str, days=None) -> DataFrame:
        """Curated rows of the given (provider, resource_id) pairs only.

        The pairs are part of the curated key, so they can be selected from the
        raw exports before deduplication: only those resources' rows are shuffled.
        """
        raw = self.raw.join(resources.select("provider", "resource_id"), ["provider", "resource_id"], "left_semi")
        return clean_billing(raw, columns or None, days=days)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


# DuckDB text shared by the reference SQL of the jobs: surrounding white space as in
# spendgrid.functions.text, and the curated billing rows as a CTE.
WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def status_sql(expr: str) -> str:
    w = f"lower({strip_sql(expr)})"
    return (f"CASE {w} WHEN 'deallocated' THEN 'stopped' WHEN 'in-use' THEN 'running' "
            f"WHEN 'available' THEN 'running' WHEN 'active' THEN 'running' ELSE {w} END")


CLEAN_BILLING_CTE = f"""
typed_billing AS (
  SELECT CAST(date AS DATE) AS date, provider, account_id, account_name, region, service, resource_id,
         resource_name, instance_type, environment, business_unit, application, owner,
         {status_sql('status')} AS status,
         CAST(cost_usd AS DECIMAL(18,4)) AS cost_usd, cpu_utilization_p95, invocations, attached_to,
         storage_gb, last_access_days, export_file, exported_at
  FROM billing_daily
  WHERE date IS NOT NULL AND resource_id IS NOT NULL
    AND ((provider = 'AWS' AND starts_with(export_file, 'exports/aws/'))
      OR (provider = 'Azure' AND starts_with(export_file, 'exports/azure/')))
),
clean_billing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY provider, resource_id, date
      ORDER BY exported_at DESC NULLS LAST, cost_usd DESC NULLS LAST, export_file DESC NULLS LAST,
               account_id DESC NULLS LAST, account_name DESC NULLS LAST, region DESC NULLS LAST,
               service DESC NULLS LAST, resource_name DESC NULLS LAST, instance_type DESC NULLS LAST,
               environment DESC NULLS LAST, business_unit DESC NULLS LAST, application DESC NULLS LAST,
               owner DESC NULLS LAST, status DESC NULLS LAST, cpu_utilization_p95 DESC NULLS LAST,
               invocations DESC NULLS LAST, attached_to DESC NULLS LAST, storage_gb DESC NULLS LAST,
               last_access_days DESC NULLS LAST) AS rn
    FROM typed_billing) WHERE rn = 1
),
bounds AS (SELECT min(date) AS d0, max(date) AS d1 FROM clean_billing),
trend_window AS (SELECT greatest(d0, CAST(d1 - INTERVAL 29 DAY AS DATE)) AS ws, d1 AS we FROM bounds),
run_window AS (SELECT CAST(d1 - INTERVAL 6 DAY AS DATE) AS rs, d1 AS re FROM bounds)
"""


def with_clean(sql: str) -> str:
    """Prefix a query with the curated-billing CTEs (it may add its own after a comma)."""
    body = sql.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + CLEAN_BILLING_CTE + ",\n" + body[5:]
    return "WITH " + CLEAN_BILLING_CTE + "\n" + body


def run_rate_sql(window_cost: str) -> str:
    """DuckDB: window cost x 30 / 7, half up to cents, in exact integer arithmetic."""
    units = f"CAST(round({window_cost} * 10000) AS HUGEINT)"
    return (f"(CAST(sign({units}) * ((60 * abs({units}) + 700) // 1400) AS DECIMAL(30,0)) "
            f"* CAST(0.01 AS DECIMAL(3,2)))")


# DuckDB: per-resource signals over the full history (the profile's inputs).
RESOURCE_SIGNALS_CTE = f"""
signals AS (
  SELECT provider, resource_id,
    arg_max(resource_name, date) FILTER (WHERE resource_name IS NOT NULL) AS resource_name,
    arg_max(account_id, date) FILTER (WHERE account_id IS NOT NULL) AS account_id,
    arg_max(account_name, date) FILTER (WHERE account_name IS NOT NULL) AS account_name,
    arg_max(region, date) FILTER (WHERE region IS NOT NULL) AS region,
    arg_max(service, date) FILTER (WHERE service IS NOT NULL) AS service,
    arg_max(instance_type, date) FILTER (WHERE instance_type IS NOT NULL) AS instance_type,
    arg_max(environment, date) FILTER (WHERE environment IS NOT NULL) AS environment,
    arg_max(business_unit, date) FILTER (WHERE business_unit IS NOT NULL) AS business_unit,
    arg_max(application, date) FILTER (WHERE application IS NOT NULL) AS application,
    arg_max(owner, date) FILTER (WHERE owner IS NOT NULL) AS owner,
    arg_max(status, date) FILTER (WHERE status IS NOT NULL) AS status,
    arg_max(attached_to, date) FILTER (WHERE attached_to IS NOT NULL) AS attached_to,
    arg_max(storage_gb, date) FILTER (WHERE storage_gb IS NOT NULL) AS storage_gb,
    CAST(sum(CAST(round(cpu_utilization_p95 * 10000) AS HUGEINT)) AS DOUBLE) / 10000 / count(cpu_utilization_p95) AS avg_cpu,
    sum(CAST(round(cpu_utilization_p95 * 10000) AS HUGEINT)) AS cpu_units, count(cpu_utilization_p95) AS cpu_n,
    CAST(sum(coalesce(invocations, 0)) AS BIGINT) AS total_invocations,
    arg_max({{'v': status}}, date).v AS last_status,
    arg_max({{'v': last_access_days}}, date).v AS last_access_days,
    count(*) AS days,
    coalesce(sum(cost_usd) FILTER (WHERE date BETWEEN (SELECT rs FROM run_window) AND (SELECT re FROM run_window)), 0)
      AS window_cost,
    coalesce(bool_or(date BETWEEN (SELECT rs FROM run_window) AND (SELECT re FROM run_window)
      AND service IN ('EC2', 'Virtual Machine', 'EBS', 'Lambda', 'Azure Functions', 'Blob Storage')), false)
      AS is_active
  FROM clean_billing GROUP BY provider, resource_id
),
profiles AS (
  SELECT *, {run_rate_sql('window_cost')} AS monthly_cost_usd,
    -- mean CPU half up to 1 place, from the exact sum in units of 0.0001
    CAST((cpu_units + 500 * cpu_n) // (1000 * cpu_n) AS DOUBLE) / 10 AS avg_cpu_1,
    cpu_units < 5 * 10000 * cpu_n AS cpu_under_5, cpu_units < 40 * 10000 * cpu_n AS cpu_under_40
  FROM signals
)
"""


def with_signals(sql: str) -> str:
    """Prefix a query with the curated-billing and per-resource signal CTEs."""
    body = sql.strip()
    if body.upper().startswith("WITH "):
        return with_clean("WITH " + RESOURCE_SIGNALS_CTE + ",\n" + body[5:])
    return with_clean("WITH " + RESOURCE_SIGNALS_CTE + "\n" + body)
