"""Cost changes, forecasts, moves to cheaper types and answered questions, worked out by hand on invented rows."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendgrid.operators import changes as ops
from spendgrid.operators.costs import trend_headlines
from spendgrid.operators.rightsizing import rightsizing_plan
from spendgrid.plans import answers, billing, changes
from spendgrid.plans.common import Billing
from spendgrid.sources.billing import clean_billing
from tests.builders import days, raw_frame, raw_row

UTC = dt.timezone.utc
APRIL = dt.date(2026, 4, 10)


def copy(cost, exported, account="a", resource="i-1", day=APRIL, **more):
    return raw_row(day, resource, cost_usd=cost, account_id=account, exported_at=dt.datetime(*exported, tzinfo=UTC), **more)


def test_adjustments_show_restated_moved_and_late_costs_when_known(spark):
    rows = [copy(10.0, (2026, 4, 11)), copy(12.0, (2026, 4, 30, 23, 59)),   # restated within the month: only the last counts
            copy(15.0, (2026, 5, 1)), copy(15.0, (2026, 5, 1)),              # restated later, and read twice
            copy(15.0, (2026, 7, 2), account="b"),                           # moved to another account
            copy(4.0, (2026, 6, 3), resource="i-2", account=None),           # late, without an account
            copy(None, (2026, 6, 3), resource="i-3"), copy(9.0, (2026, 5, 5), resource=None)]
    got = {tuple(r) for r in ops.billing_adjustments(raw_frame(spark, rows)).collect()}
    april = dt.date(2026, 4, 1)
    assert got == {("AWS", "a", april, april, D("12"), D("12")),
                   ("AWS", "a", april, dt.date(2026, 5, 1), D("3"), D("15")),
                   ("AWS", "a", april, dt.date(2026, 7, 1), D("-15"), D("0")),
                   ("AWS", "b", april, dt.date(2026, 7, 1), D("15"), D("15")),
                   ("AWS", None, april, dt.date(2026, 6, 1), D("4"), D("4"))}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adjustments_add_up_to_the_final_cost(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    key = ["provider", "account_id", "usage_month"]
    got = changes.billing_adjustments(spark, path).groupBy(*key).agg(F.sum("change_usd").alias("cost")).where("cost <> 0")
    want = billing.clean_billing(spark, path).groupBy("provider", "account_id", F.trunc("date", "month").alias("usage_month")).agg(
        F.sum("cost_usd").alias("cost")).where("cost <> 0")
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}
    raw = Billing(spark, path).raw
    again = ops.billing_adjustments(raw.union(raw).repartition(5))
    assert again.exceptAll(changes.billing_adjustments(spark, path)).isEmpty()


def test_monthly_change_tells_new_ended_and_existing_resources(spark):
    def row(resource, month, cost, region="r"):
        return raw_row(dt.date(2026, month, 3), resource, cost_usd=cost, region=region)

    rows = [row("stays", 1, 5.0), row("stays", 2, 8.0), row("ends", 1, 2.0), row("starts", 2, 1.5), row("free", 2, None),
            row("moves", 1, 3.0), row("moves", 2, 3.0, "other"), row("none", 2, 7.0, None), raw_row(dt.date(2026, 2, 4), "stays", cost_usd=1.0, region="r")]
    got = {(r["region"], r["month"].month): r for r in ops.monthly_cost_change(clean_billing(raw_frame(spark, rows)), dt.date(2026, 1, 3), dt.date(2026, 2, 4)).collect()}
    assert set(got) == {("r", 2), ("other", 2)}
    assert tuple(got["r", 2])[4:] == (D("10"), D("10.5"), D("1.5"), D("-5"), D("4"), 2, 2, 2, 1)
    assert tuple(got["other", 2])[4:] == (D("0"), D("3"), D("3"), D("0"), D("0"), 1, 0, 2, 1)


def test_monthly_changes_add_up(spark, small):
    off = changes.monthly_cost_change(spark, small).where("cost_usd - previous_usd <> new_usd + ended_usd + existing_usd")
    assert off.isEmpty()


def test_forecast_projects_the_last_week_of_the_month_so_far(spark):
    rows = [raw_row(dt.date(2026, 4, 29), "i-1", cost_usd=70.0), raw_row(dt.date(2026, 5, 2), "i-1", cost_usd=1.0),
            raw_row(dt.date(2026, 5, 9), "i-1", cost_usd=0.01), raw_row(dt.date(2026, 5, 10), "i-2", cost_usd=3.0, service=None)]
    got = {r["as_of"]: (r["month_to_date_usd"], r["forecast_usd"])
           for r in ops.cost_forecast(clean_billing(raw_frame(spark, rows)), dt.date(2026, 4, 29), dt.date(2026, 5, 10)).collect()}
    assert sorted(got) == [dt.date(2026, 4, 29), dt.date(2026, 4, 30), *days(dt.date(2026, 5, 2), 9)]
    assert got[dt.date(2026, 4, 29)] == (D("70"), D("140"))               # one date so far, one day left
    assert got[dt.date(2026, 4, 30)] == (D("70"), D("70"))                # the month's last day
    assert got[dt.date(2026, 5, 2)] == (D("1"), D("15.5"))                # 1 + 29 days at 1 / 2; April is left out
    assert got[dt.date(2026, 5, 8)] == (D("1"), D("4.29"))                # 1 + 23 / 7
    assert got[dt.date(2026, 5, 9)] == (D("1.01"), D("1.04"))             # 1.01 + 22 * 0.01 / 7


CATALOG = [("m.4xl", "AWS", 16, 64.0), ("m.2xl", "AWS", 8, 32.0), ("r.2xl", "AWS", 8, 64.0), ("c.4xl", "AWS", 16, 32.0), ("n.2xl", "AWS", 8, 32.0),
           ("m.xl", "AWS", 4, 16.0), ("unpriced", "AWS", 4, 16.0), ("D16", "Azure", 16, 64.0)]
RATES = [("AWS", "EC2", "m.4xl", "hour", 0.8), ("AWS", "EC2", "m.4xl", "hour", 0.9), ("AWS", "EC2", "m.2xl", "hour", 0.4), ("AWS", "EC2", "n.2xl", "hour", 0.4),
         ("AWS", "EC2", "r.2xl", "hour", 0.5), ("AWS", "EC2", "c.4xl", "hour", 0.7), ("AWS", "EC2", "m.xl", "hour", 0.45), ("AWS", "Other", "m.2xl", "hour", 0.1),
         ("AWS", "EC2", "gone", "hour", 0.3), ("AWS", "EC2", None, "hour", 0.01), ("Azure", "Virtual Machine", "D16", "hour", 0.7), ("AWS", "EC2", "m.2xl", "month", 0.2)]


def test_machines_move_to_the_cheapest_type_that_is_large_enough(spark):
    machines = [("AWS", f"i-{k}", "EC2", t, 20.0, D("100.00")) for k, t in enumerate(["m.4xl", "m.2xl", "m.xl", "unpriced", "gone", None, "M.4XL"])]
    machines.append(("Azure", "vm", "Virtual Machine", "D16", 20.0, D("100.00")))
    got = rightsizing_plan(
        spark.createDataFrame(machines, "provider string, resource_id string, service string, instance_type string, avg_cpu double, monthly_cost_usd decimal(28,2)"),
        spark.createDataFrame(CATALOG, "type_name string, provider string, vcpus int, memory_gib double"),
        spark.createDataFrame(RATES, "provider string, service string, instance_type string, unit string, price_usd double")).collect()
    targets = {r["resource_id"]: (r["target_type"], r["monthly_saving_usd"]) for r in got}
    # Half of m.4xl fits in m.2xl and n.2xl at the same price. Here m.xl costs more than the larger m.2xl.
    moves = {"i-0": ("m.2xl", pytest.approx(50.0)), "i-2": ("m.2xl", pytest.approx(100 / 9))}
    assert targets == {r["resource_id"]: (None, None) for r in got} | moves and len(got) == len(machines)


def test_questions_get_their_trend_or_a_reason(spark):
    first = dt.date(2026, 6, 1)
    rows = [raw_row(first, "i-1", cost_usd=10.0), raw_row(first + dt.timedelta(2), "i-1", cost_usd=25.01), raw_row(first, "i-2", cost_usd=None, instance_type=None),
            raw_row(first, "vm", provider="Azure", service="Virtual Machine", cost_usd=4.0, instance_type="D2"), raw_row(first, "v", service=None, cost_usd=1.0)]
    asked = [(1, "accepted", "AWS", "EC2", None), (2, "accepted", None, None, None), (3, "accepted", "Azure", None, "D2"), (4, "accepted", "AWS", "EC2", "m5.xlarge"),
             (5, "accepted", "GCP", None, None), (6, "unresolved_service", None, None, None), (7, "accepted", None, "EC2", "m5.large"), (8, "accepted", "aws", None, None)]
    requests = spark.createDataFrame([(*r, []) for r in asked], "request_id bigint, verdict string, provider string, service string, instance_type string, options array<string>")
    headlines = trend_headlines(clean_billing(raw_frame(spark, rows)), answers.ASKED)
    got = {r["request_id"]: (r["outcome"], r["total_usd"], r["avg_daily_usd"], r["pct_change"]) for r in answers.answered(requests, headlines).collect()}
    assert got == {1: (None, D("35.01"), D("17.51"), 150.1), 2: (None, D("40.01"), D("20.01"), 66.7), 3: (None, D("4"), D("4"), 0.0), 4: ("no_data", 0, 0, 0),
                   5: ("unknown_provider", None, None, None), 6: ("unresolved_service", None, None, None), 7: (None, D("35.01"), D("17.51"), 150.1),
                   8: ("unknown_provider", None, None, None)}


def test_every_question_has_one_answer(spark, small):
    got = answers.answer_requests(spark, small).toPandas()
    assert sorted(got.request_id) == sorted(r[0] for r in spark.read.parquet(f"{small}/lookup_requests.parquet").select("request_id").collect())
    assert got.total_usd[got.outcome.isna()].gt(0).all() and got.outcome.isna().any()
