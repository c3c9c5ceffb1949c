"""Laws of the curated billing rows: one winner per key, order-free, idempotent, every row accounted for."""

import datetime as dt

from pyspark.sql import functions as F

from spendgrid.sources.billing import clean_billing, quarantine_billing_rows
from spendgrid.sources.tables import read_billing
from tests.builders import raw_frame, raw_row

D = dt.date(2026, 6, 1)
UTC = dt.timezone.utc


def test_latest_export_then_cost_then_file_wins(spark):
    # Made-up copies of one resource-day in several exports.
    later = dt.datetime(2026, 6, 5, tzinfo=UTC)
    rows = [
        raw_row(D, cost_usd=1.0),
        raw_row(D, cost_usd=2.0, exported_at=later, export_file="exports/aws/2026-06-05/cur-000.xlsx"),
        raw_row(D, cost_usd=None, exported_at=later, export_file="exports/aws/2026-06-05/cur-009.xlsx"),
        raw_row(D, cost_usd=2.0, exported_at=later, export_file="exports/aws/2026-06-05/cur-001.xlsx"),
    ]
    got = clean_billing(raw_frame(spark, rows)).collect()
    assert len(got) == 1 and float(got[0].cost_usd) == 2.0 and got[0].export_file.endswith("cur-001.xlsx")


def test_unusable_rows_are_dropped_and_labels_kept_raw(spark):
    rows = [
        raw_row(D, "i-ok", status=" Running\t", service=" EC2"),
        raw_row(D, "i-lower", provider="aws"),
        raw_row(D, "i-misrouted", export_file="exports/azure/2026-06-02/cur-000.xlsx"),
        raw_row(D, None),
        raw_row(D, "i-nodate", date=None),
        raw_row(D, "i-vm", provider="Azure", status="deallocated", date=dt.datetime(2026, 6, 1, 5)),
    ]
    got = {r.resource_id: r for r in clean_billing(raw_frame(spark, rows)).collect()}
    assert set(got) == {"i-ok", "i-vm"}
    assert got["i-ok"].status == "running" and got["i-ok"].service == " EC2"
    assert got["i-vm"].status == "stopped" and got["i-vm"].date == D
    reasons = sorted(r.reason for r in quarantine_billing_rows(raw_frame(spark, rows)).collect())
    assert reasons == ["missing_date", "missing_resource_id", "provider_mismatch", "provider_mismatch"]


def test_order_free_and_idempotent(spark, small):
    raw = read_billing(spark, small)
    once = clean_billing(raw)
    shuffled = clean_billing(raw.repartition(5, F.rand(7)))
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0
    again = clean_billing(once.withColumn("date", F.col("date").cast("timestamp_ntz")))
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0
    assert once.groupBy("provider", "resource_id", "date").count().where("count > 1").count() == 0


def test_every_raw_row_is_curated_superseded_or_quarantined(spark, data_root):
    import os
    raw = read_billing(spark, os.path.join(data_root, "odd"))
    curated = clean_billing(raw).count()
    quarantined = quarantine_billing_rows(raw).count()
    usable = raw.count() - quarantined
    superseded = usable - curated
    assert curated > 0 and quarantined > 0 and superseded > 0
    assert raw.count() == curated + superseded + quarantined
