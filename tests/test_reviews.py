"""Explained spikes, followed advice, shared cost, purchase plans and resource versions, worked out by hand on invented rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendgrid.operators import costs, spikes
from spendgrid.operators.commitments import commitment_plan
from spendgrid.operators.history import resource_history
from spendgrid.plans import costs as cost_jobs
from spendgrid.plans import inventory, waste
from spendgrid.plans import spikes as spike_jobs
from spendgrid.plans.common import Billing
from spendgrid.sources.billing import clean_billing
from tests.builders import days, raw_frame, raw_row, write_folder

MAY = dt.date(2026, 5, 1)


def clean(spark, rows):
    return clean_billing(raw_frame(spark, rows))


def test_spikes_are_explained_by_every_resource_of_the_group(spark):
    spike = MAY + dt.timedelta(20)
    rows = [raw_row(d, "steady", cost_usd=2.0) for d in days(MAY, 21)]
    rows += [raw_row(spike, "new", cost_usd=50.0), raw_row(spike - dt.timedelta(14), "gone", cost_usd=1.0),
             raw_row(spike - dt.timedelta(15), "too old", cost_usd=9.0), raw_row(spike + dt.timedelta(1), "later"),
             raw_row(MAY, "back", cost_usd=3.0), raw_row(spike, "back", cost_usd=None), raw_row(spike, "elsewhere", region="other")]
    flags = spark.createDataFrame([("AWS", "EC2", "us-east-1", spike)], "provider string, service string, region string, date date")
    got = {r["resource_id"]: tuple(r)[5:] for r in spikes.explain_spikes(clean(spark, rows), flags, MAY).collect()}
    assert got == {"steady": ("existing", 2, 2, 0), "new": ("new", 50, 0, 50), "back": ("existing", 0, 0, 0),
                   "gone": ("gone", 0, D("0.0714"), D("-0.0714"))}


def test_baseline_of_an_early_spike_has_fewer_dates(spark):
    spike = MAY + dt.timedelta(8)
    flags = spark.createDataFrame([("AWS", "EC2", "us-east-1", spike)], "provider string, service string, region string, date date")
    rows = [raw_row(MAY, "i-1", cost_usd=4.0), raw_row(spike, "i-1", cost_usd=1.0)]
    assert spikes.explain_spikes(clean(spark, rows), flags, MAY).first()["usual_usd"] == D("0.5")


def test_explained_changes_add_up_and_name_the_new_resources(spark, small):
    key = ["provider", "service", "region", "spike_date"]
    parts = spike_jobs.explain_spikes(spark, small).cache()
    sums = parts.groupBy(*key).agg(F.sum("change_usd").cast("double").alias("change"), F.count("*").alias("n"))
    flags = spike_jobs.flag_spikes(spark, small).withColumnRenamed("date", "spike_date")
    joined = flags.join(sums, key, "left")
    assert joined.count() > 0
    assert joined.where("change is null or abs(change - delta_usd_per_day) > 0.0051 + n * 0.00005").isEmpty()
    new, drivers = parts.where("kind = 'new'").select(*key, "resource_id"), spike_jobs.drivers_for_all_spikes(spark, small).select(*key, "resource_id")
    assert new.exceptAll(drivers).isEmpty() and drivers.exceptAll(new).isEmpty() and not new.isEmpty()


def test_advice_is_followed_up(spark, tmp_path):
    def machine(name, before, after, cpu=1.0, later_cpu=1.0):
        return ([raw_row(d, name, cost_usd=before, cpu_utilization_p95=cpu) for d in days(dt.date(2026, 5, 25), 7)]
                + [raw_row(d, name, cost_usd=after, cpu_utilization_p95=later_cpu) for d in days(dt.date(2026, 6, 20), 7) if after is not None])

    rows = machine("removed", 7.0, None) + machine("kept", 7.0, 7.0) + machine("busy", 7.0, 14.0, later_cpu=99.0) + machine("fine", 7.0, 7.0, cpu=80.0)
    rows += [raw_row(dt.date(2026, 5, 1), "inactive", cost_usd=1.0, cpu_utilization_p95=1.0), raw_row(dt.date(2026, 6, 20), "late", cpu_utilization_p95=1.0)]
    rows += machine("other service", 7.0, None) + [raw_row(dt.date(2026, 6, 26), "other service", service="S3", cost_usd=0.7)]
    folder = write_folder(spark, str(tmp_path), rows)
    got = {r["resource_id"]: (r["action"], r["monthly_cost_usd"], r["now_cost_usd"], r["saved_usd"], r["outcome"])
           for r in waste.savings_follow_up(spark, folder).collect()}
    assert got == {"removed": ("terminate", 210, 0, 210, "removed"), "kept": ("terminate", 210, 210, 0, "open"),
                   "busy": ("terminate", 210, 420, -210, "changed"), "other service": ("terminate", 210, 3, 207, "changed")}
    assert waste.savings_follow_up(spark, folder, dt.date(2020, 1, 1)).isEmpty()


def test_advice_of_the_last_date_is_open(spark, small):
    got = waste.savings_follow_up(spark, small, Billing(spark, small).bounds.last)
    assert not got.isEmpty() and got.where("outcome <> 'open' or saved_usd <> 0").isEmpty()


def test_untagged_cost_is_shared_within_its_account(spark):
    def row(account, unit, cost, name):
        return raw_row(MAY, name, account_id=account, business_unit=unit, cost_usd=cost)

    rows = [row("a", "X", 30.0, "1"), row("a", "Y", 10.0, "2"), row("a", None, 8.0, "3"), row("a", "Z", 0.0, "4"),
            row(None, "Y", 1.0, "5"), row(None, None, 3.0, "6"), row("b", None, 5.0, "7"), row("c", "Z", None, "8"), row("c", None, 2.0, "9")]
    got = {r["business_unit"]: tuple(r)[2:] for r in costs.chargeback_statement(clean(spark, rows)).collect()}
    assert got == {"X": (30, 6.0, 36.0), "Y": (11, 5.0, 16.0), "Z": (0, 0.0, 0.0), None: (7, 0.0, 7.0)}


def test_statements_add_up_to_the_whole_cost(spark, small):
    billed = {r[0]: r[1] for r in cost_jobs.chargeback_statement(spark, small).groupBy("month").agg(F.sum("total_usd")).collect()}
    whole = {r["bucket"]: float(r["cost_usd"]) for r in cost_jobs.bucket_cost_monthly(spark, small).collect()}
    assert billed == pytest.approx(whole)


RATES = "provider string, service string, instance_type string, unit string, price_usd double"


def test_commitments_cover_constant_use_only(spark):
    rows = [raw_row(d, f"i-{k}") for n, d in enumerate(days(MAY, 10)) for k in range(5 if n < 7 else 2)]        # 5 machines on 7 of 10 dates, else 2
    rows += [raw_row(d, f"x-{k}", instance_type="x") for n, d in enumerate(days(MAY, 10)) for k in range(3 if n < 8 else 1)]
    rows += [raw_row(MAY, "rare", instance_type="rare"), raw_row(MAY, "off", status="stopped"), raw_row(MAY, "untyped", instance_type=None),
             raw_row(MAY - dt.timedelta(1), "before"), raw_row(MAY, "db", service="RDS"), raw_row(MAY, "nowhere", region=None, instance_type="rare")]
    rates = spark.createDataFrame([("AWS", "EC2", "m5.large", "hour", 0.2), ("AWS", "EC2", "m5.large", "hour", 0.1), ("AWS", "EC2", "x", "month", 9.0)], RATES)
    got = {(r["instance_type"], r["region"]): tuple(r)[4:] for r in commitment_plan(clean(spark, rows), rates, MAY, MAY + dt.timedelta(9)).collect()}
    # 3 more machines used on exactly 70% of the dates save nothing, so the smaller number stays: 2 machines x 10 dates x 30%.
    assert got == {("m5.large", "us-east-1"): (4.1, 2, pytest.approx(6 * 24 * 0.1 * 30 / 10)), ("x", "us-east-1"): (2.6, 3, None),
                   ("rare", "us-east-1"): (0.1, 0, None), ("rare", None): (0.1, 0, None)}
    with pytest.raises(ValueError):
        commitment_plan(clean(spark, rows), rates, MAY, MAY, discount=1.5)


def test_versions_follow_changes_and_span_gaps(spark):
    d = days(MAY, 10)
    rows = [raw_row(d[0], cost_usd=1.0), raw_row(d[3], cost_usd=None), raw_row(d[4], status="stopped", owner=None, cost_usd=2.0),
            raw_row(d[5], status="stopped", owner="", cost_usd=2.0), raw_row(d[9], cost_usd=5.0), raw_row(d[2], "j-1", attached_to=None)]
    got = resource_history(clean(spark, rows).repartition(3)).orderBy("resource_id", "version").collect()
    assert [(r["version"], r["valid_from"], r["valid_to"], r["status"], r["changed"], r["days"], r["cost_usd"]) for r in got] == [
        (1, d[0], d[3], "running", [], 2, 1), (2, d[4], d[4], "stopped", ["owner", "status"], 1, 2), (3, d[5], d[8], "stopped", ["owner"], 1, 2),
        (4, d[9], None, "running", ["owner", "status"], 1, 5), (1, d[2], None, "running", [], 1, 1)]


def test_every_row_is_in_one_version(spark, small):
    total = inventory.resource_history(spark, small).agg(F.sum("days"), F.sum("cost_usd")).first()
    assert tuple(total) == tuple(Billing(spark, small).clean("cost_usd").agg(F.count("*"), F.sum("cost_usd")).first())
