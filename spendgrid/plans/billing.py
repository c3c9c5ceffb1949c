"""Jobs over the raw exports: curated rows, rejected rows, status words, date bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendgrid.operators.calendar import date_range
from spendgrid.plans.common import Billing, status_sql, with_clean
from spendgrid.sources import billing as src


def clean_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per provider, resource and day, latest export winning."""
    return Billing(spark, data_dir).clean()


CLEAN_BILLING_SQL = with_clean("SELECT * FROM clean_billing")


def quarantine_billing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cannot enter the curated table, with the first reason that applies."""
    return src.quarantine_billing_rows(Billing(spark, data_dir).raw)


QUARANTINE_BILLING_ROWS_SQL = """
SELECT resource_id, provider, date, export_file, exported_at,
  CASE WHEN date IS NULL THEN 'missing_date'
       WHEN resource_id IS NULL THEN 'missing_resource_id'
       ELSE 'provider_mismatch' END AS reason
FROM billing_daily
WHERE date IS NULL OR resource_id IS NULL
   OR NOT coalesce((provider = 'AWS' AND starts_with(export_file, 'exports/aws/'))
                OR (provider = 'Azure' AND starts_with(export_file, 'exports/azure/')), false)
"""


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status words mapped to running or stopped, one row per raw row with a key."""
    return src.normalize_status(Billing(spark, data_dir).raw)


NORMALIZE_STATUS_SQL = f"""
SELECT resource_id, date, export_file, status AS status_raw, {status_sql('status')} AS status
FROM billing_daily WHERE resource_id IS NOT NULL AND date IS NOT NULL
"""


def data_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last billing date over all clouds and the number of dates with rows."""
    return date_range(Billing(spark, data_dir).raw)


DATA_DATE_RANGE_SQL = with_clean(
    "SELECT min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days FROM clean_billing")

