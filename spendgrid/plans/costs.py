"""Spend jobs: totals, daily series, week and month buckets, trends and showback."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from spendgrid.operators import costs as ops
from spendgrid.plans.common import Billing, with_clean

FILTER_START = dt.date(2026, 6, 1)
FILTER_END = dt.date(2026, 6, 30)


def filter_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """EC2 cost rows in us-east-1 for June 2026 (exact, case-sensitive labels)."""
    b = Billing(spark, data_dir)
    days = (FILTER_START, FILTER_END)
    return ops.filter_cost(b.clean(*ops.COST_COLUMNS, days=days), *days, service="EC2", region="us-east-1")


FILTER_COST_SQL = with_clean("""
SELECT date, provider, account_id, region, service, resource_id, resource_name, instance_type, cost_usd
FROM clean_billing
WHERE date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' AND service = 'EC2' AND region = 'us-east-1'
""")


def cost_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost over all history per provider, service, region and environment."""
    keys = ["provider", "service", "region", "environment"]
    return ops.cost_by(Billing(spark, data_dir).clean(*keys, "cost_usd"), keys)


COST_BY_SQL = with_clean("""
SELECT provider, service, region, environment, coalesce(sum(cost_usd), 0) AS cost_usd
FROM clean_billing
WHERE provider IS NOT NULL AND service IS NOT NULL AND region IS NOT NULL AND environment IS NOT NULL
GROUP BY ALL
""")


def daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost per day across all clouds."""
    return ops.daily_cost(Billing(spark, data_dir).clean("cost_usd"))


DAILY_COST_SQL = with_clean("SELECT date, coalesce(sum(cost_usd), 0) AS cost_usd FROM clean_billing GROUP BY date")


def cost_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost per cloud over the last 30 days of data."""
    b = Billing(spark, data_dir)
    days = b.bounds.trend_window()
    return ops.cost_by_provider(b.clean("cost_usd", days=days), *days)


COST_BY_PROVIDER_SQL = with_clean("""
SELECT provider, round(coalesce(sum(cost_usd), 0), 2) AS cost_usd
FROM clean_billing, trend_window WHERE date BETWEEN ws AND we GROUP BY provider
""")


def _bucketed(spark: SparkSession, data_dir: str, granularity: str) -> DataFrame:
    b = Billing(spark, data_dir)
    if b.bounds.empty:
        return spark.createDataFrame([], "bucket date, cost_usd decimal(28,4)")
    daily = ops.daily_cost(b.clean("cost_usd"))
    return ops.bucket_cost(daily, granularity, b.bounds.first, b.bounds.last)


def bucket_cost_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per Monday-to-Sunday week over all history, labelled by Sunday, empty weeks 0."""
    return _bucketed(spark, data_dir, "week")


def bucket_cost_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per calendar month over all history, empty months 0."""
    return _bucketed(spark, data_dir, "month")


BUCKET_COST_WEEKLY_SQL = with_clean("""
WITH daily AS (SELECT date, coalesce(sum(cost_usd), 0) AS cost FROM clean_billing GROUP BY date),
wk AS (SELECT CAST(date + ((7 - isodow(date)) * INTERVAL 1 DAY) AS DATE) AS sun, cost FROM daily),
cal AS (SELECT CAST(unnest(generate_series(
          (SELECT CAST(d0 + ((7 - isodow(d0)) * INTERVAL 1 DAY) AS DATE) FROM bounds),
          (SELECT CAST(d1 + ((7 - isodow(d1)) * INTERVAL 1 DAY) AS DATE) FROM bounds),
          INTERVAL 7 DAY)) AS DATE) AS sun)
SELECT least(cal.sun, (SELECT d1 FROM bounds)) AS bucket, coalesce(sum(wk.cost), 0) AS cost_usd
FROM cal LEFT JOIN wk ON wk.sun = cal.sun GROUP BY cal.sun
""")

BUCKET_COST_MONTHLY_SQL = with_clean("""
WITH daily AS (SELECT date, coalesce(sum(cost_usd), 0) AS cost FROM clean_billing GROUP BY date),
cal AS (SELECT CAST(unnest(generate_series(
          (SELECT date_trunc('month', d0) FROM bounds), (SELECT date_trunc('month', d1) FROM bounds),
          INTERVAL 1 MONTH)) AS DATE) AS m)
SELECT cal.m AS bucket, coalesce(sum(daily.cost), 0) AS cost_usd
FROM cal LEFT JOIN daily ON CAST(date_trunc('month', daily.date) AS DATE) = cal.m GROUP BY cal.m
""")


def cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost series of the last 30 days of data (daily; weekly above 30 dates with data)."""
    b = Billing(spark, data_dir)
    days = b.bounds.trend_window()
    return ops.cost_trend(b.clean("cost_usd", days=days), *days)


COST_TREND_SQL = with_clean("""
SELECT date AS bucket, round(coalesce(sum(cost_usd), 0), 2) AS cost_usd, 'day' AS granularity
FROM clean_billing, trend_window WHERE date BETWEEN ws AND we GROUP BY date
""")


def scoped_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily AWS EC2 cost over the last 30 days of data (window from all clouds' dates)."""
    b = Billing(spark, data_dir)
    days = b.bounds.trend_window()
    rows = ops.scope(b.clean("service", "cost_usd", days=days), provider="AWS", service="EC2")
    return ops.cost_trend(rows, *days)


SCOPED_COST_TREND_SQL = with_clean("""
SELECT date AS bucket, round(coalesce(sum(cost_usd), 0), 2) AS cost_usd, 'day' AS granularity
FROM clean_billing, trend_window
WHERE date BETWEEN ws AND we AND provider = 'AWS' AND service = 'EC2' GROUP BY date
""")


TREND_SUMMARY_SCHEMA = ("total decimal(28,2), avg_daily decimal(28,2), pct_change_first_last double, points bigint, "
                        "cost_aws decimal(28,2), cost_azure decimal(28,2), outcome string")


def cost_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean bucket, first-to-last change and per-cloud totals of the default trend."""
    b = Billing(spark, data_dir)
    if b.bounds.empty:
        zero = Decimal("0.00")
        return spark.createDataFrame([(zero, zero, 0.0, 0, None, None, "no_data")], TREND_SUMMARY_SCHEMA)
    days = b.bounds.trend_window()
    return ops.trend_summary(b.clean("cost_usd", days=days), *days)


COST_TREND_SUMMARY_SQL = with_clean("""
WITH daily AS (
  SELECT date, coalesce(sum(cost_usd), 0) AS cost,
         sum(CASE WHEN provider = 'AWS' THEN coalesce(cost_usd, 0) END) AS aws,
         sum(CASE WHEN provider = 'Azure' THEN coalesce(cost_usd, 0) END) AS azure
  FROM clean_billing, trend_window WHERE date BETWEEN ws AND we GROUP BY date),
s AS (SELECT sum(cost) AS total, count(*) AS points, arg_min(cost, date) AS first, arg_max(cost, date) AS last,
             sum(aws) AS aws, sum(azure) AS azure FROM daily)
SELECT round(coalesce(total, 0), 2) AS total,
       CASE WHEN points > 0 THEN round(CAST(total AS DECIMAL(38,10)) / points, 2) ELSE 0 END AS avg_daily,
       CASE WHEN points < 2 OR first = 0 THEN 0.0
            ELSE round(CAST((last - first) * 100 AS DOUBLE) / CAST(first AS DOUBLE), 1) END AS pct_change_first_last,
       points, round(aws, 2) AS cost_aws, round(azure, 2) AS cost_azure,
       CASE WHEN points = 0 THEN 'no_data' END AS outcome
FROM s
""")


def cost_trend_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost of every provider, service and region over the last 30 days of data."""
    b = Billing(spark, data_dir)
    days = b.bounds.trend_window()
    return ops.cost_trend_by_group(b.clean("service", "region", "cost_usd", days=days), *days)


COST_TREND_BY_GROUP_SQL = with_clean("""
WITH d AS (
  SELECT provider, service, region, date, coalesce(sum(cost_usd), 0) AS cost
  FROM clean_billing, trend_window
  WHERE date BETWEEN ws AND we AND provider IS NOT NULL AND service IS NOT NULL AND region IS NOT NULL
  GROUP BY ALL),
g AS (SELECT provider, service, region, arg_min(cost, date) AS f, arg_max(cost, date) AS l, count(*) AS n
      FROM d GROUP BY ALL)
SELECT d.provider, d.service, d.region, d.date, round(d.cost, 2) AS cost_usd,
       round(g.f, 2) AS first_cost, round(g.l, 2) AS last_cost,
       CASE WHEN g.n < 2 OR g.f = 0 THEN 0.0
            ELSE round(CAST((g.l - g.f) * 100 AS DOUBLE) / CAST(g.f AS DOUBLE), 1) END AS pct_change
FROM d JOIN g USING (provider, service, region)
""")


def account_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost and resource count per account and service, all history."""
    return ops.account_daily_cost(Billing(spark, data_dir).clean("account_id", "service", "cost_usd"))


ACCOUNT_DAILY_COST_SQL = with_clean("""
SELECT provider, account_id, service, date, coalesce(sum(cost_usd), 0) AS cost_usd,
       count(DISTINCT resource_id) AS resources
FROM clean_billing WHERE account_id IS NOT NULL AND service IS NOT NULL GROUP BY ALL
""")


def monthly_cost_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly showback by business unit, application and environment; untagged cost kept."""
    b = Billing(spark, data_dir)
    return ops.monthly_cost_by_tag(b.clean("business_unit", "application", "environment", "cost_usd"))


MONTHLY_COST_BY_TAG_SQL = with_clean("""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, business_unit, application, environment,
       coalesce(sum(cost_usd), 0) AS cost_usd, count(DISTINCT (provider, resource_id)) AS resources
FROM clean_billing GROUP BY ALL
""")


def approx_distinct_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct resources per provider, service and day."""
    return ops.approx_distinct_resources(Billing(spark, data_dir).clean("service"))


def available_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services with billing rows per cloud, exact labels, with row counts."""
    return ops.available_services(Billing(spark, data_dir).clean("service"))


AVAILABLE_SERVICES_SQL = with_clean(
    "SELECT provider, service, count(*) AS rows FROM clean_billing WHERE service IS NOT NULL GROUP BY ALL")


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months each cloud's data spans (and all clouds together), as a readable label."""
    return ops.month_coverage(Billing(spark, data_dir).dated_keys())


MONTH_COVERAGE_SQL = with_clean("""
WITH spans AS (
  SELECT provider, min(date) AS first_date, max(date) AS last_date FROM clean_billing GROUP BY provider
  UNION ALL SELECT NULL, min(date), max(date) FROM clean_billing),
months AS (
  SELECT provider, first_date, last_date,
         list(CASE WHEN year(first_date) = year(last_date) THEN strftime(m, '%B') ELSE strftime(m, '%B %Y') END
              ORDER BY m) AS names
  FROM spans, LATERAL (SELECT unnest(generate_series(date_trunc('month', first_date), date_trunc('month', last_date),
                                                     INTERVAL 1 MONTH)) AS m)
  GROUP BY ALL)
SELECT provider, first_date, last_date, CAST(len(names) AS INT) AS months,
  CASE WHEN len(names) = 1 THEN names[1]
       WHEN len(names) = 2 THEN names[1] || ' and ' || names[2]
       ELSE array_to_string(names[1:len(names) - 1], ', ') || ', and ' || names[len(names)] END
  || CASE WHEN year(first_date) = year(last_date) THEN ' ' || CAST(year(last_date) AS VARCHAR) ELSE '' END AS label
FROM months
""")


def change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily AWS EC2 cost before and after 2026-06-16 and the percent change."""
    b = Billing(spark, data_dir)
    return ops.change_impact(b.clean("service", "cost_usd"), dt.date(2026, 6, 16), provider="AWS", service="EC2")


CHANGE_IMPACT_SQL = with_clean("""
WITH d AS (SELECT date, coalesce(sum(cost_usd), 0) AS cost FROM clean_billing
           WHERE provider = 'AWS' AND service = 'EC2' GROUP BY date),
b AS (SELECT * FROM d WHERE date < DATE '2026-06-16' ORDER BY date DESC LIMIT 14),
a AS (SELECT * FROM d WHERE date >= DATE '2026-06-16'),
s AS (SELECT (SELECT count(*) FROM b) AS nb, (SELECT count(*) FROM a) AS na,
             (SELECT CAST(avg(cost) AS DOUBLE) FROM b) AS mb, (SELECT CAST(avg(cost) AS DOUBLE) FROM a) AS ma)
SELECT DATE '2026-06-16' AS change_date, CAST(nb AS INT) AS before_days, CAST(na AS INT) AS after_days,
       mb AS before_mean, ma AS after_mean,
       CASE WHEN mb IS NULL OR mb = 0 THEN NULL ELSE (ma / mb - 1) * 100 END AS pct_change
FROM s
""")


def chargeback_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's cost per business unit, with its share of what carries no unit."""
    return ops.chargeback_statement(Billing(spark, data_dir).clean("account_id", "business_unit", "cost_usd"))


CHARGEBACK_STATEMENT_SQL = with_clean("""
WITH own AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, provider, account_id, business_unit, coalesce(sum(cost_usd), 0) AS c
  FROM clean_billing GROUP BY ALL),
accounts AS (
  SELECT month, provider, account_id, sum(c) FILTER (WHERE business_unit IS NULL) AS untagged,
         sum(c) FILTER (WHERE business_unit IS NOT NULL AND c > 0) AS weights
  FROM own GROUP BY ALL),
parts AS (
  SELECT o.month, business_unit, c,
         CASE WHEN business_unit IS NOT NULL AND c > 0 THEN CAST(untagged AS DOUBLE) * CAST(c AS DOUBLE) / CAST(weights AS DOUBLE) END AS part
  FROM own o JOIN accounts a ON a.month = o.month AND a.provider = o.provider AND a.account_id IS NOT DISTINCT FROM o.account_id
  WHERE business_unit IS NOT NULL OR weights IS NULL)
SELECT month, business_unit, sum(c) AS direct_usd, coalesce(sum(part), 0) AS shared_usd,
       CAST(sum(c) AS DOUBLE) + coalesce(sum(part), 0) AS total_usd
FROM parts GROUP BY ALL
""")
