"""Pricing jobs: list price of every billed resource-day and billed-versus-list per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendgrid.operators import commitments
from spendgrid.operators import pricing as ops
from spendgrid.plans.common import Billing, with_clean

PRICE_INPUTS = ("service", "instance_type", "status", "storage_gb", "invocations", "cost_usd")


def price_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every billed resource-day priced at list price from the rate card."""
    b = Billing(spark, data_dir)
    return ops.price_usage(b.clean(*PRICE_INPUTS), b.table("rate_card")).drop("cost_usd")


def billed_vs_list_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource and month, billed cost against list price and the unpriced days."""
    b = Billing(spark, data_dir)
    return ops.billed_vs_list_cost(ops.price_usage(b.clean(*PRICE_INPUTS), b.table("rate_card")))


def commitment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many machines of each type to buy at 30% off for constant use, from the last 30 days of data."""
    b = Billing(spark, data_dir)
    days = b.bounds.trend_window()
    return commitments.commitment_plan(b.clean("service", "region", "instance_type", "status", days=days), b.table("rate_card"), *days)


# Tries every number of machines; costs are in tenths of a machine-day.
COMMITMENT_PLAN_SQL = with_clean("""
WITH n AS (SELECT ws, we, date_diff('day', ws, we) + 1 AS n FROM trend_window),
daily AS (
  SELECT provider, service, region, instance_type, date, count(*) AS m FROM clean_billing, n
  WHERE status = 'running' AND service IN ('EC2', 'Virtual Machine') AND instance_type IS NOT NULL AND date BETWEEN ws AND we GROUP BY ALL),
counts AS (SELECT provider, service, region, instance_type, list(m) AS ms FROM daily GROUP BY ALL),
fleets AS (SELECT *, unnest(generate_series(0, list_max(ms))) AS k FROM counts),
costs AS (SELECT *, 7 * k * n + 10 * list_sum(list_transform(ms, lambda m: greatest(m - k, 0))) AS cost FROM fleets, n),
best AS (SELECT provider, service, region, instance_type, n, list_sum(ms) AS total, k, cost FROM costs
         QUALIFY row_number() OVER (PARTITION BY provider, service, region, instance_type ORDER BY cost, k) = 1),
prices AS (SELECT provider, service, instance_type, min(price_usd) AS price FROM rate_card WHERE unit = 'hour' GROUP BY ALL)
SELECT b.provider, b.service, region, b.instance_type, CAST(total AS DOUBLE) / n AS avg_running, k AS commit_machines,
       CAST(10 * total - cost AS DOUBLE) / 10 * 24 * price * 30 / n AS monthly_saving_usd
FROM best b LEFT JOIN prices p ON p.provider = b.provider AND p.service = b.service AND p.instance_type = b.instance_type
""")

PRICED_CTE = """
priced AS (
  SELECT c.provider, c.resource_id, c.date, c.service, c.instance_type, r.unit, c.cost_usd,
    CASE r.unit
      WHEN 'hour' THEN round(CASE WHEN c.status = 'stopped' THEN 0 ELSE CAST(r.price_usd AS DECIMAL(18,10)) * 24 END, 4)
      -- GB (4 places) x price (10 places) / 30, half up to 4 places, in integer arithmetic
      WHEN 'gb_month' THEN CAST((CAST(round(c.storage_gb * 10000) AS HUGEINT) * CAST(round(r.price_usd * 10000000000) AS HUGEINT)
                                 + 150000000000) // 300000000000 AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4))
      WHEN 'invocation' THEN round(CAST(coalesce(c.invocations, 0) AS DECIMAL(18,0)) * CAST(r.price_usd AS DECIMAL(18,10)), 4)
    END AS list_cost_usd
  FROM clean_billing c LEFT JOIN rate_card r
    ON r.provider = c.provider AND r.service = c.service AND (r.instance_type IS NULL OR r.instance_type = c.instance_type)
)"""

PRICE_USAGE_SQL = with_clean("WITH " + PRICED_CTE + """
SELECT provider, resource_id, date, service, instance_type, unit, list_cost_usd FROM priced""")

BILLED_VS_LIST_COST_SQL = with_clean("WITH " + PRICED_CTE + """
SELECT provider, resource_id, month, billed_usd, list_usd, unpriced_days,
  CASE WHEN list_usd IS NULL OR list_usd = 0 THEN NULL
       ELSE round(CAST(billed_usd - list_usd AS DOUBLE) * 100 / CAST(list_usd AS DOUBLE), 1) END AS variance_pct
FROM (SELECT provider, resource_id, CAST(date_trunc('month', date) AS DATE) AS month,
             coalesce(sum(cost_usd), 0) AS billed_usd, sum(list_cost_usd) AS list_usd,
             count(*) FILTER (WHERE list_cost_usd IS NULL) AS unpriced_days
      FROM priced GROUP BY ALL)""")
