"""Small hand-made billing inputs for tests.

Every row built here is made up for the tests: the accounts, resource ids and
costs are invented and only shaped like real billing exports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendgrid.schema import RAW_BILLING_SCHEMA

FIELDS = [f.name for f in RAW_BILLING_SCHEMA.fields]


def raw_row(day: dt.date, resource_id: str = "i-test1", **values) -> dict:
    """One export row for ``day`` with plausible defaults; ``values`` override any column."""
    provider = values.get("provider", "AWS")
    folder = "aws" if (provider or "").strip().lower() == "aws" else "azure"
    exported = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(3), tzinfo=dt.timezone.utc)
    row = {
        "date": dt.datetime.combine(day, dt.time()), "provider": provider, "account_id": "000000000001",
        "account_name": "acct-test", "region": "us-east-1", "service": "EC2", "resource_id": resource_id,
        "resource_name": f"name-{resource_id}", "instance_type": "m5.large", "environment": "test",
        "business_unit": "Unit", "application": "app", "owner": "team", "status": "running", "cost_usd": 1.0,
        "cpu_utilization_p95": None, "invocations": None, "attached_to": None, "storage_gb": None,
        "last_access_days": None, "export_file": f"exports/{folder}/{day + dt.timedelta(days=1)}/cur-000.xlsx",
        "exported_at": exported,
    }
    row.update(values)
    return row


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in rows], RAW_BILLING_SCHEMA)


def days(start: dt.date, n: int) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range(n)]


def write_folder(spark: SparkSession, folder: str, rows: list[dict], copy_from: str | None = None,
                 tables: tuple[str, ...] = ()) -> str:
    """A data folder holding billing_daily built from ``rows`` (and other tables copied over)."""
    raw_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/billing_daily.parquet")
    for t in tables:
        spark.read.parquet(f"{copy_from}/{t}.parquet").write.mode("overwrite").parquet(f"{folder}/{t}.parquet")
    return folder
