"""Jobs on how cost changes: corrections of months already charged, month-to-month changes, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendgrid.operators import changes as ops
from spendgrid.plans.common import CLEAN_BILLING_CTE, Billing, with_clean


def billing_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each account's monthly cost changed with each later month's exports, to correct past chargebacks."""
    return ops.billing_adjustments(Billing(spark, data_dir).raw)


BILLING_ADJUSTMENTS_SQL = "WITH " + CLEAN_BILLING_CTE + """,
months AS (SELECT DISTINCT date_trunc('month', exported_at AT TIME ZONE 'UTC') AS m FROM billing_daily),
states AS (SELECT m AS month, m AS cut, 0 AS later FROM months UNION ALL SELECT m, m + INTERVAL 1 MONTH, 1 FROM months),
known AS (
  SELECT month, later, provider, account_id, CAST(date_trunc('month', date) AS DATE) AS usage_month, cost_usd
  FROM (SELECT s.month, s.later, t.*, row_number() OVER (
          PARTITION BY s.month, s.later, provider, resource_id, date
          ORDER BY exported_at DESC, cost_usd DESC NULLS LAST, export_file DESC NULLS LAST, account_id DESC NULLS LAST) AS rn
        FROM typed_billing t JOIN states s ON t.exported_at AT TIME ZONE 'UTC' < s.cut)
  WHERE rn = 1)
SELECT provider, account_id, usage_month, CAST(month AS DATE) AS export_month,
       coalesce(sum(cost_usd) FILTER (WHERE later = 1), 0) - coalesce(sum(cost_usd) FILTER (WHERE later = 0), 0) AS change_usd,
       coalesce(sum(cost_usd) FILTER (WHERE later = 1), 0) AS known_usd
FROM known GROUP BY ALL HAVING change_usd <> 0
"""


def monthly_cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in cost per cloud, service and region: new, ended and existing resources."""
    b = Billing(spark, data_dir)
    clean = b.clean("service", "region", "cost_usd")
    first, last = (b.bounds.first, b.bounds.last) if not b.bounds.empty else b.bounds.recent(1)
    return ops.monthly_cost_change(clean, first, last)


MONTHLY_COST_CHANGE_SQL = with_clean("""
WITH per AS (
  SELECT provider, service, region, resource_id, CAST(date_trunc('month', date) AS DATE) AS m, coalesce(sum(cost_usd), 0) AS c
  FROM clean_billing WHERE provider IS NOT NULL AND service IS NOT NULL AND region IS NOT NULL GROUP BY ALL),
days AS (SELECT CAST(date_trunc('month', date) AS DATE) AS m, count(DISTINCT date) AS n FROM clean_billing GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.provider, b.provider) AS provider, coalesce(a.service, b.service) AS service, coalesce(a.region, b.region) AS region,
         CAST(coalesce(a.m, b.m + INTERVAL 1 MONTH) AS DATE) AS month, a.c AS c, b.c AS p
  FROM per a FULL JOIN per b ON a.provider = b.provider AND a.service = b.service AND a.region = b.region
    AND a.resource_id = b.resource_id AND a.m = b.m + INTERVAL 1 MONTH)
SELECT provider, service, region, month, coalesce(sum(p), 0) AS previous_usd, coalesce(sum(c), 0) AS cost_usd,
       coalesce(sum(c) FILTER (WHERE p IS NULL), 0) AS new_usd, coalesce(-sum(p) FILTER (WHERE c IS NULL), 0) AS ended_usd,
       coalesce(sum(c - p), 0) AS existing_usd,
       count(*) FILTER (WHERE p IS NULL) AS new_resources, count(*) FILTER (WHERE c IS NULL) AS ended_resources,
       CAST(coalesce((SELECT n FROM days WHERE m = month), 0) AS INT) AS days,
       CAST(coalesce((SELECT n FROM days WHERE m = month - INTERVAL 1 MONTH), 0) AS INT) AS previous_days
FROM pairs, bounds WHERE month > d0 AND month <= d1 GROUP BY provider, service, region, month
""")


def cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end cost per cloud and service, projected on every date of the data from the month so far."""
    b = Billing(spark, data_dir)
    first, last = (b.bounds.first, b.bounds.last) if not b.bounds.empty else b.bounds.recent(1)
    return ops.cost_forecast(b.clean("service", "cost_usd"), first, last)


COST_FORECAST_SQL = with_clean("""
WITH days AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS as_of, d0 FROM bounds),
sums AS (
  SELECT c.provider, c.service, as_of, CAST(round(coalesce(sum(cost_usd), 0) * 10000) AS HUGEINT) AS u,
    CAST(round(coalesce(sum(cost_usd) FILTER (WHERE date > as_of - 7), 0) * 10000) AS HUGEINT) AS r,
    least(7, day(as_of), date_diff('day', any_value(d0), as_of) + 1) AS n, date_diff('day', as_of, last_day(as_of)) AS l
  FROM days JOIN clean_billing c ON c.date <= as_of AND c.date >= date_trunc('month', as_of)
  WHERE c.service IS NOT NULL GROUP BY c.provider, c.service, as_of)
SELECT provider, service, as_of, CAST((2 * u + 100) // 200 AS DOUBLE) / 100 AS month_to_date_usd,
       CAST((2 * (u * n + r * l) + 100 * n) // (200 * n) AS DOUBLE) / 100 AS forecast_usd
FROM sums
""")
