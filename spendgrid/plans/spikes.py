"""Spike jobs: densified group series, trailing baselines, flags, the top spike and its drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.operators import spikes as ops
from spendgrid.operators.costs import check_scope, scope
from spendgrid.operators.resources import latest_known
from spendgrid.plans.common import Billing, with_clean
from spendgrid.schema import GROUP, KEY, SPIKE_LOOKBACK_DAYS

SPIKE_INPUTS = ("service", "region", "cost_usd")


def _windows(b: Billing, lookback: int = SPIKE_LOOKBACK_DAYS):
    return b.bounds.spike_windows(lookback)


def densify_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group on every calendar day of the spike query range, 0 where it has no rows."""
    b = Billing(spark, data_dir)
    _, qs, end = _windows(b)
    return ops.densify_daily(b.clean(*SPIKE_INPUTS, days=(qs, end)), qs, end)


def trailing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population spread of each group's previous 14 days, the day itself excluded."""
    b = Billing(spark, data_dir)
    _, qs, end = _windows(b)
    base = ops.trailing_baseline(ops.densify_daily(b.clean(*SPIKE_INPUTS, days=(qs, end)), qs, end))
    return base.select(*GROUP, "date", "cost_usd", "n_prev", "baseline_mean", "baseline_std")


def _spike_rows(b: Billing, lookback: int, filters: dict) -> DataFrame:
    _, qs, end = _windows(b, lookback)
    used = [c for c, value in filters.items() if value is not None]
    return scope(b.clean(*SPIKE_INPUTS, *used, days=(qs, end)), **filters)


def _flags(b: Billing, lookback: int = SPIKE_LOOKBACK_DAYS, **filters) -> DataFrame:
    ws, qs, end = _windows(b, lookback)
    rows = _spike_rows(b, lookback, filters)
    return ops.flag_spikes(ops.trailing_baseline(ops.densify_daily(rows, qs, end)), ws)


def flag_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-days of the last 30 days of data whose cost jumps above their trailing baseline."""
    return _flags(Billing(spark, data_dir)).select(*ops.FLAG_COLUMNS)


def _all_drivers(b: Billing, flags: DataFrame) -> DataFrame:
    _, qs, end = _windows(b)
    return ops.new_resources(ops.first_seen(b.clean(*SPIKE_INPUTS, days=(qs, end)), qs, end), flags)


def drivers_for_all_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new resources behind every flagged spike of the last 30 days of data."""
    b = Billing(spark, data_dir)
    return _all_drivers(b, _flags(b))


def explain_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each resource, new or not, added to every spike of the last 30 days of data or took away."""
    b = Billing(spark, data_dir)
    _, qs, end = _windows(b)
    return ops.explain_spikes(b.clean(*SPIKE_INPUTS, days=(qs, end)), _flags(b), qs)


def top_spike_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's largest flagged spike and how many new resources came with it."""
    b = Billing(spark, data_dir)
    flags = _flags(b)
    return ops.top_spike_per_group(flags, _all_drivers(b, flags))


def top_spike(b: Billing, lookback: int = SPIKE_LOOKBACK_DAYS, **filters):
    """The winning flagged row (largest exact delta), fetched as one row, or None."""
    rows = _flags(b, lookback, **filters).orderBy(*ops.winner_order()).limit(1).collect()
    return rows[0] if rows else None


def winner_drivers(b: Billing, win, lookback: int = SPIKE_LOOKBACK_DAYS) -> DataFrame:
    """Resources with a row in the winner's group on its date and none there since the query start."""
    _, qs, _ = _windows(b, lookback)
    d = win["date"]
    in_group = (F.col("provider") == win["provider"]) & (F.col("service") == win["service"]) & (F.col("region") == win["region"])
    rows = b.clean("service", "region", days=(qs, d)).where(in_group)
    firsts = rows.groupBy("provider", "resource_id").agg(F.min("date").alias("first_seen"))
    return firsts.where(F.col("first_seen") == F.lit(d)).select(
        "provider", "resource_id", F.lit(d).alias("spike_date"), "first_seen")


def spike_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources that newly appeared in the winning spike's group on the spike day."""
    b = Billing(spark, data_dir)
    win = None if b.bounds.empty else top_spike(b)
    if win is None:
        return spark.createDataFrame([], "provider string, resource_id string, spike_date date, first_seen date")
    return winner_drivers(b, win)


DETECT_SPIKE_SCHEMA = ("spike_date date, provider string, service string, region string, baseline_daily double, "
                       "spiked_daily double, pct_increase double, delta_usd_per_day double, driver_count bigint, "
                       "driver_instance_type string, driver_environment string, driver_ids array<string>, "
                       "outcome string")


def detect_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest daily cost spike of the last 30 days of data and a summary of its new resources."""
    return find_spike(spark, data_dir)


def production_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest spike of production cost in the last 60 days of data and all resources that came with it."""
    return find_spike(spark, data_dir, 60, environment="prod")


def find_spike(spark: SparkSession, data_dir: str, lookback_days: int = SPIKE_LOOKBACK_DAYS, **filters) -> DataFrame:
    """The largest daily cost spike of a lookback within a cloud, service, region, instance type or tags.

    The new resources behind it are those of its whole group (provider, service, region),
    whatever their tags or type. A lookback under 1 day or an unknown cloud is a ValueError.
    ``outcome`` is ``no_data`` when no row is in scope and ``no_anomaly`` when none spikes.
    """
    if lookback_days < 1:
        raise ValueError("lookback_days must be at least 1")
    check_scope(**filters)
    b = Billing(spark, data_dir)
    if b.bounds.empty:
        return spark.createDataFrame([(None,) * 12 + ("no_data",)], DETECT_SPIKE_SCHEMA)
    win = top_spike(b, lookback_days, **filters)
    if win is None:
        complete = _spike_rows(b, lookback_days, filters).dropna(subset=GROUP)
        outcome = "no_data" if complete.isEmpty() else "no_anomaly"
        return spark.createDataFrame([(None,) * 12 + (outcome,)], DETECT_SPIKE_SCHEMA)
    drivers = winner_drivers(b, win, lookback_days).select(*KEY)
    history = b.clean_for(drivers, "instance_type", "environment")
    meta = history.groupBy(*KEY).agg(latest_known("instance_type").alias("instance_type"),
                                      latest_known("environment").alias("environment"))
    summary = meta.agg(
        F.count(F.lit(1)).alias("driver_count"),
        F.mode("instance_type", True).alias("driver_instance_type"),
        F.mode("environment", True).alias("driver_environment"),
        F.sort_array(F.collect_list("resource_id")).alias("driver_ids"),
    )
    return summary.select(
        F.lit(win["date"]).alias("spike_date"), F.lit(win["provider"]).alias("provider"),
        F.lit(win["service"]).alias("service"), F.lit(win["region"]).alias("region"),
        *[F.lit(win[c]).cast("double").alias(c) for c in
          ("baseline_daily", "spiked_daily", "pct_increase", "delta_usd_per_day")],
        F.col("driver_count").cast("bigint"), "driver_instance_type", "driver_environment", "driver_ids",
        F.lit(None).cast("string").alias("outcome"),
    )


def resource_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and day, the resources that appear there for the first time and their cost that day."""
    b = Billing(spark, data_dir)
    return ops.resource_launches(b.clean(*SPIKE_INPUTS), b.bounds.first)


def resource_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider, service, region and day: active, newly launched and ended resources.

    Separates growth (launches outpacing ends) from churn (both high) behind
    a cost trend.
    """
    b = Billing(spark, data_dir)
    return ops.resource_churn(b.clean("service", "region"), b.bounds.first, b.bounds.last)


# --- Reference SQL (DuckDB) ---------------------------------------------------------------

SPIKE_CTE = """
sw AS (SELECT greatest(d0, CAST(d1 - INTERVAL 29 DAY AS DATE)) AS ws, d1 FROM bounds),
qw AS (SELECT ws, greatest((SELECT d0 FROM bounds), CAST(ws - INTERVAL 14 DAY AS DATE)) AS qs, d1 FROM sw),
gd AS (SELECT provider, service, region, date, coalesce(sum(cost_usd), 0) AS cost
       FROM clean_billing, qw WHERE date BETWEEN qs AND d1
         AND provider IS NOT NULL AND service IS NOT NULL AND region IS NOT NULL GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series((SELECT qs FROM qw), (SELECT d1 FROM qw), INTERVAL 1 DAY)) AS DATE) AS date),
dense AS (SELECT g.provider, g.service, g.region, cal.date, CAST(coalesce(gd.cost, 0) AS DECIMAL(28,4)) AS cost_usd
          FROM (SELECT DISTINCT provider, service, region FROM gd) g CROSS JOIN cal
          LEFT JOIN gd ON gd.provider = g.provider AND gd.service = g.service AND gd.region = g.region
                      AND gd.date = cal.date),
tb AS (SELECT *, CAST(count(cost_usd) OVER w AS INT) AS n_prev,
              CAST(avg(cost_usd) OVER w AS DOUBLE) AS m, stddev_pop(CAST(cost_usd AS DOUBLE)) OVER w AS s
       FROM dense WINDOW w AS (PARTITION BY provider, service, region ORDER BY date
                               ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)),
base AS (SELECT provider, service, region, date, cost_usd, n_prev,
                CASE WHEN n_prev >= 7 THEN m END AS baseline_mean,
                CASE WHEN n_prev >= 7 THEN s END AS baseline_std FROM tb),
flags AS (SELECT provider, service, region, date, round(baseline_mean, 2) AS baseline_daily,
                 round(CAST(cost_usd AS DOUBLE), 2) AS spiked_daily,
                 round((CAST(cost_usd AS DOUBLE) - baseline_mean) / baseline_mean * 100, 1) AS pct_increase,
                 round(CAST(cost_usd AS DOUBLE) - baseline_mean, 2) AS delta_usd_per_day,
                 CAST(cost_usd AS DOUBLE) - baseline_mean AS delta
          FROM base, sw
          WHERE date >= sw.ws AND baseline_mean > 0
            AND ((baseline_std > 0 AND CAST(cost_usd AS DOUBLE) > baseline_mean + 2 * baseline_std)
                 OR (CAST(cost_usd AS DOUBLE) - baseline_mean) / baseline_mean * 100 > 25)),
firsts AS (SELECT provider, service, region, resource_id, min(date) AS first_seen
           FROM clean_billing, qw WHERE date BETWEEN qs AND d1
             AND provider IS NOT NULL AND service IS NOT NULL AND region IS NOT NULL GROUP BY ALL),
all_drivers AS (SELECT f.provider, f.service, f.region, f.date AS spike_date, x.resource_id
                FROM flags f JOIN firsts x ON x.provider = f.provider AND x.service = f.service
                  AND x.region = f.region AND x.first_seen = f.date),
winner AS (SELECT * FROM flags ORDER BY delta DESC, provider, service, region, date LIMIT 1),
dm AS (SELECT c.provider, c.resource_id,
              arg_max(c.instance_type, c.date) FILTER (WHERE c.instance_type IS NOT NULL) AS instance_type,
              arg_max(c.environment, c.date) FILTER (WHERE c.environment IS NOT NULL) AS environment
       FROM clean_billing c JOIN all_drivers a ON a.provider = c.provider AND a.resource_id = c.resource_id
       JOIN winner w ON a.provider = w.provider AND a.service = w.service AND a.region = w.region
         AND a.spike_date = w.date
       GROUP BY c.provider, c.resource_id)
"""


def with_spikes(sql: str) -> str:
    body = sql.strip()
    assert body.upper().startswith("SELECT")
    return with_clean("WITH " + SPIKE_CTE + "\n" + body)


DENSIFY_DAILY_SQL = with_spikes("SELECT provider, service, region, date, cost_usd FROM dense")
TRAILING_BASELINE_SQL = with_spikes(
    "SELECT provider, service, region, date, cost_usd, n_prev, baseline_mean, baseline_std FROM base")
FLAG_SPIKES_SQL = with_spikes("""
SELECT provider, service, region, date, baseline_daily, spiked_daily, pct_increase, delta_usd_per_day FROM flags""")
DRIVERS_FOR_ALL_SPIKES_SQL = with_spikes("SELECT * FROM all_drivers")
EXPLAIN_SPIKES_SQL = with_spikes("""
SELECT provider, service, region, spike_date, resource_id,
       CASE WHEN NOT billed THEN 'gone' WHEN first_seen = spike_date THEN 'new' ELSE 'existing' END AS kind,
       cost AS cost_usd, usual AS usual_usd, cost - usual AS change_usd
FROM (SELECT *, CAST(sign(u) * ((2 * abs(u) + n) // (2 * n)) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS usual
      FROM (SELECT f.provider, f.service, f.region, f.date AS spike_date, c.resource_id, x.first_seen,
                   least(14, date_diff('day', qs, f.date)) AS n, bool_or(c.date = f.date) AS billed,
                   coalesce(sum(c.cost_usd) FILTER (WHERE c.date = f.date), 0) AS cost,
                   CAST(coalesce(sum(c.cost_usd) FILTER (WHERE c.date < f.date), 0) * 10000 AS HUGEINT) AS u
            FROM flags f JOIN clean_billing c ON c.provider = f.provider AND c.service = f.service AND c.region = f.region
              AND c.date BETWEEN f.date - INTERVAL 14 DAY AND f.date
            JOIN qw ON c.date >= qs
            JOIN firsts x ON x.provider = c.provider AND x.service = c.service AND x.region = c.region
              AND x.resource_id = c.resource_id
            GROUP BY ALL))""")
TOP_SPIKE_PER_GROUP_SQL = with_spikes("""
SELECT t.provider, t.service, t.region, t.date, t.baseline_daily, t.spiked_daily, t.pct_increase,
       t.delta_usd_per_day, CAST((SELECT count(*) FROM all_drivers a WHERE a.provider = t.provider
         AND a.service = t.service AND a.region = t.region AND a.spike_date = t.date) AS BIGINT) AS new_resources
FROM (SELECT *, row_number() OVER (PARTITION BY provider, service, region ORDER BY delta DESC, date) AS rn
      FROM flags) t WHERE rn = 1""")
SPIKE_DRIVERS_SQL = with_spikes("""
SELECT a.provider, a.resource_id, a.spike_date, a.spike_date AS first_seen
FROM all_drivers a JOIN winner w ON a.provider = w.provider AND a.service = w.service AND a.region = w.region
  AND a.spike_date = w.date""")
DETECT_SPIKE_SQL = with_spikes("""
SELECT w.date AS spike_date, w.provider, w.service, w.region, w.baseline_daily, w.spiked_daily, w.pct_increase,
       w.delta_usd_per_day,
       (SELECT count(*) FROM dm) AS driver_count,
       (SELECT instance_type FROM dm WHERE instance_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
         AS driver_instance_type,
       (SELECT environment FROM dm WHERE environment IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
         AS driver_environment,
       (SELECT coalesce(list(resource_id ORDER BY resource_id), []) FROM dm) AS driver_ids,
       CAST(NULL AS VARCHAR) AS outcome
FROM winner w""")
PRODUCTION_SPIKE_SQL = (
    DETECT_SPIKE_SQL.replace("sw AS (SELECT greatest(d0, CAST(d1 - INTERVAL 29 DAY", "sw AS (SELECT greatest(d0, CAST(d1 - INTERVAL 59 DAY")
    .replace("coalesce(sum(cost_usd), 0) AS cost\n       FROM clean_billing, qw WHERE",
             "coalesce(sum(cost_usd), 0) AS cost\n       FROM clean_billing, qw WHERE environment = 'prod' AND"))
RESOURCE_LAUNCHES_SQL = with_clean("""
WITH f AS (SELECT provider, service, region, resource_id, min(date) AS date, arg_min({'v': cost_usd}, date).v AS cost
           FROM clean_billing WHERE provider IS NOT NULL AND service IS NOT NULL AND region IS NOT NULL GROUP BY ALL)
SELECT provider, service, region, date, count(*) AS launches, coalesce(sum(cost), 0) AS first_day_cost
FROM f WHERE date <> (SELECT d0 FROM bounds) GROUP BY ALL
""")
RESOURCE_CHURN_SQL = with_clean("""
WITH g AS (SELECT * FROM clean_billing WHERE provider IS NOT NULL AND service IS NOT NULL AND region IS NOT NULL),
a AS (SELECT provider, service, region, date, count(*) AS active FROM g GROUP BY ALL),
s AS (SELECT provider, service, region, resource_id, min(date) AS f, max(date) AS l FROM g GROUP BY ALL),
lf AS (SELECT provider, service, region, f AS date, count(*) AS n FROM s, bounds WHERE f <> d0 GROUP BY ALL),
le AS (SELECT provider, service, region, l AS date, count(*) AS n FROM s, bounds WHERE l <> d1 GROUP BY ALL)
SELECT a.provider, a.service, a.region, a.date, a.active, coalesce(lf.n, 0) AS launched, coalesce(le.n, 0) AS ended
FROM a LEFT JOIN lf USING (provider, service, region, date) LEFT JOIN le USING (provider, service, region, date)
""")
