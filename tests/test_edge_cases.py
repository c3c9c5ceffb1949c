"""Hand-computed cases for the rules that are easy to get wrong."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spendgrid.operators import costs, resources, rules, spikes
from spendgrid.operators.limits import fair_limit, with_position
from spendgrid.plans import spikes as spike_jobs
from spendgrid.plans import waste as waste_jobs
from spendgrid.sources.billing import clean_billing
from tests.builders import days, raw_frame, raw_row, write_folder

D = dt.date


def _daily(spark, pairs):
    return spark.createDataFrame([(d, Decimal(str(c))) for d, c in pairs], "date date, cost_usd decimal(28,4)")


def test_weekly_buckets_label_by_sunday_clamped_to_end(spark):
    daily = _daily(spark, [(D(2026, 6, 7), 1), (D(2026, 6, 8), 2), (D(2026, 6, 30), 4)])
    got = costs.bucket_cost(daily, "week", D(2026, 6, 7), D(2026, 6, 30)).orderBy("bucket").collect()
    assert [(r.bucket, float(r.cost_usd)) for r in got] == [
        (D(2026, 6, 7), 1.0), (D(2026, 6, 14), 2.0), (D(2026, 6, 21), 0.0), (D(2026, 6, 28), 0.0), (D(2026, 6, 30), 4.0)]


def test_monthly_buckets_label_first_day_and_fill_gaps(spark):
    daily = _daily(spark, [(D(2026, 4, 20), 1), (D(2026, 6, 2), 2)])
    got = costs.bucket_cost(daily, "month", D(2026, 4, 20), D(2026, 6, 2)).orderBy("bucket").collect()
    assert [(r.bucket, float(r.cost_usd)) for r in got] == [(D(2026, 4, 1), 1.0), (D(2026, 5, 1), 0.0), (D(2026, 6, 1), 2.0)]


def _clean(spark, rows):
    return clean_billing(raw_frame(spark, rows))


def test_trend_switches_to_weeks_above_the_limit_and_means_buckets(spark):
    rows = [raw_row(d, cost_usd=c) for d, c in [(D(2026, 6, 7), 1.0), (D(2026, 6, 8), 2.0), (D(2026, 6, 30), 4.0)]]
    clean = _clean(spark, rows)
    s = costs.trend_summary(clean, D(2026, 6, 7), D(2026, 6, 30), max_days=2).first()
    assert (s.points, float(s.total), float(s.avg_daily), s.pct_change_first_last) == (5, 7.0, 1.4, 300.0)
    assert costs.cost_trend(clean, D(2026, 6, 7), D(2026, 6, 30), max_days=3).first().granularity == "day"


def test_thirty_dates_stay_daily_and_thirty_one_become_weekly(spark):
    start = D(2026, 5, 1)
    clean30 = _clean(spark, [raw_row(d) for d in days(start, 30)])
    clean31 = _clean(spark, [raw_row(d) for d in days(start, 31)])
    assert costs.cost_trend(clean30, start, D(2026, 5, 31)).first().granularity == "day"
    assert costs.cost_trend(clean31, start, D(2026, 5, 31)).first().granularity == "week"


def _flags(spark, series, start=D(2026, 5, 1)):
    """series: {(service): [costs per day from start]} -> flagged rows."""
    rows = []
    for svc, values in series.items():
        for i, c in enumerate(values):
            if c is not None:
                rows.append(raw_row(start + dt.timedelta(days=i), f"r-{svc}", service=svc, cost_usd=c))
    clean = _clean(spark, rows)
    end = start + dt.timedelta(days=max(len(v) for v in series.values()) - 1)
    base = spikes.trailing_baseline(spikes.densify_daily(clean, start, end))
    return base, spikes.flag_spikes(base, start)


def test_baseline_needs_seven_previous_days(spark):
    _, f6 = _flags(spark, {"EC2": [10.0] * 6 + [100.0]})
    _, f7 = _flags(spark, {"EC2": [10.0] * 7 + [100.0]})
    assert f6.count() == 0 and f7.count() == 1


def test_a_jump_of_exactly_25_percent_on_a_flat_series_is_not_a_spike(spark):
    _, flat = _flags(spark, {"EC2": [100.0] * 14 + [125.0]})
    _, above = _flags(spark, {"EC2": [100.0] * 14 + [125.01]})
    assert flat.count() == 0 and above.count() == 1


def test_mean_of_fourteen_tenths_is_exactly_a_tenth(spark):
    base, _ = _flags(spark, {"EC2": [0.1] * 15})
    last = base.orderBy(F.col("date").desc()).first()
    assert last.baseline_mean == 0.1 and last.baseline_std == 0.0 and last.n_prev == 14


def test_new_group_cannot_spike_on_its_first_day(spark):
    _, flags = _flags(spark, {"EC2": [10.0] * 20, "EBS": [None] * 19 + [500.0]})
    assert flags.where(F.col("service") == "EBS").count() == 0


def test_largest_dollar_delta_wins_not_largest_percent(spark):
    _, flags = _flags(spark, {"EC2": [10.0] * 14 + [30.0], "EBS": [1000.0] * 14 + [1300.0]})
    top = flags.orderBy(*spikes.winner_order()).first()
    assert top.service == "EBS" and top.delta_usd_per_day == 300.0


def test_growth_of_an_existing_resource_gives_a_spike_without_drivers(spark, tmp_path):
    rows = [raw_row(d, "i-grow", cost_usd=10.0) for d in days(D(2026, 5, 1), 29)] + [
        raw_row(D(2026, 5, 30), "i-grow", cost_usd=20.0)]
    folder = write_folder(spark, str(tmp_path), rows)
    spike = spike_jobs.detect_spike(spark, folder).first()
    assert spike.outcome is None and spike.driver_count == 0 and spike.driver_ids == []
    inv = waste_jobs.investigate(spark, folder).collect()
    assert len(inv) == 1 and inv[0].resource_id is None and inv[0].spike_date == D(2026, 5, 30)


def test_no_flag_gives_no_anomaly_and_no_investigation(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path), [raw_row(d) for d in days(D(2026, 5, 1), 20)])
    assert spike_jobs.detect_spike(spark, folder).first().outcome == "no_anomaly"
    assert waste_jobs.investigate(spark, folder).count() == 0


def _profile(spark, rows, last=D(2026, 6, 30)):
    window = (last - dt.timedelta(days=6), last)
    return resources.profile(_clean(spark, rows), window)


def test_cpu_thresholds_pick_terminate_and_downsize(spark):
    rows = []
    for rid, cpu in [("i-a", 4.9), ("i-b", 5.0), ("i-c", 39.9), ("i-d", 40.0), ("i-e", None)]:
        rows.append(raw_row(D(2026, 6, 30), rid, cpu_utilization_p95=cpu))
    recs = {r.resource_id: r.action for r in rules.recommend(_profile(spark, rows)).collect()}
    assert recs == {"i-a": "terminate", "i-b": "downsize", "i-c": "downsize"}


def test_attachment_uses_latest_known_value(spark):
    rows = []
    for i, d in enumerate(days(D(2026, 6, 28), 3)):
        base = dict(service="EBS", instance_type=None, storage_gb=100.0)
        rows.append(raw_row(d, "vol-never", attached_to=None, **base))
        rows.append(raw_row(d, "vol-emptied", attached_to="i-x" if i < 2 else "", **base))
        rows.append(raw_row(d, "vol-nulled", attached_to="i-x" if i < 2 else None, **base))
    idle = {r.resource_id for r in rules.find_idle_resources(_profile(spark, rows)).collect()}
    assert idle == {"vol-never", "vol-emptied"}


def test_functions_with_only_null_telemetry_count_as_never_invoked(spark):
    rows = [raw_row(d, "fn-1", service="Lambda", instance_type=None, invocations=None) for d in days(D(2026, 6, 28), 3)]
    idle = rules.find_idle_resources(_profile(spark, rows)).collect()
    assert [(r.resource_id, r.reason, r.invocations) for r in idle] == [("fn-1", "zero_invocations", 0)]


def test_cold_blob_uses_latest_row_and_strict_threshold(spark):
    rows = []
    blob = dict(service="Blob Storage", provider="Azure", instance_type=None, storage_gb=10.0)
    for rid, values in [("b-90", [80, 90]), ("b-91", [80, 91]), ("b-null", [200, None])]:
        for d, v in zip(days(D(2026, 6, 29), 2), values):
            rows.append(raw_row(d, rid, last_access_days=v, **blob))
    idle = {r.resource_id for r in rules.find_idle_resources(_profile(spark, rows)).collect()}
    assert idle == {"b-91"}


def test_stopped_idle_machine_is_not_waste_but_is_terminated(spark):
    rows = [raw_row(D(2026, 6, 29), "i-old", cpu_utilization_p95=1.0),
            raw_row(D(2026, 6, 30), "i-old", status="deallocated", cpu_utilization_p95=None)]
    prof = _profile(spark, rows)
    assert rules.find_idle_resources(prof).count() == 0
    assert rules.recommend(prof).first().action == "terminate"


def test_one_row_of_seven_dollars_projects_to_thirty(spark):
    rows = [raw_row(D(2026, 6, 30), "i-new", cost_usd=7.0)]
    rr = resources.monthly_run_rate(_clean(spark, rows), D(2026, 6, 24), D(2026, 6, 30)).first()
    assert rr.monthly_cost_usd == Decimal("30.00")


def test_run_rate_rounds_half_up_exactly(spark):
    # 0.0035 x 30 / 7 = 0.015 exactly: half up gives 0.02.
    rows = [raw_row(D(2026, 6, 30), "i-half", cost_usd=0.0035)]
    rr = resources.monthly_run_rate(_clean(spark, rows), D(2026, 6, 24), D(2026, 6, 30)).first()
    assert rr.monthly_cost_usd == Decimal("0.02")


def test_fair_limit_takes_one_per_group_in_turn(spark):
    df = spark.createDataFrame([("a", "a1"), ("a", "a2"), ("a", "a3"), ("b", "b1"), ("c", "c1"), ("c", "c2")],
                               "reason string, resource_id string")
    got = fair_limit(df, "reason", ["resource_id"], limit=5).orderBy("out_order").collect()
    assert [r.resource_id for r in got] == ["a1", "b1", "c1", "a2", "c2"]
    assert [r.out_order for r in got] == [1, 2, 3, 4, 5]


def test_positions_follow_a_total_order(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"))
    got = with_position(df.repartition(7), [F.col("k").desc()], "pos", "n").orderBy("pos").collect()
    assert [r.k for r in got] == list(range(999, -1, -1)) and {r.n for r in got} == {1000}


def test_month_labels(spark):
    clean = _clean(spark, [raw_row(D(2026, 4, 2)), raw_row(D(2026, 6, 30), provider="Azure", service="Blob Storage"),
                           raw_row(D(2025, 12, 31), "i-x", provider="Azure")])
    got = {r.provider: (r.label, r.months) for r in costs.month_coverage(clean).collect()}
    assert got["AWS"] == ("April 2026", 1)
    assert got["Azure"] == ("December 2025, January 2026, February 2026, March 2026, April 2026, May 2026, and June 2026", 7)
    two = _clean(spark, [raw_row(D(2025, 12, 31)), raw_row(D(2026, 1, 1), "i-2")])
    assert {r.label for r in costs.month_coverage(two).collect()} == {"December 2025 and January 2026"}
    three = _clean(spark, [raw_row(D(2026, 4, 2)), raw_row(D(2026, 6, 30), "i-2")])
    assert {r.label for r in costs.month_coverage(three).collect()} == {"April, May, and June 2026"}


def test_scope_filters_exactly_and_rejects_unknown_clouds(spark):
    import pytest

    clean = _clean(spark, [raw_row(D(2026, 6, 1), "i-1"), raw_row(D(2026, 6, 1), "i-2", service="ec2"),
                           raw_row(D(2026, 6, 1), "vm-1", provider="Azure", service="Virtual Machine")])
    assert {r.resource_id for r in costs.scope(clean, service="EC2").collect()} == {"i-1"}
    assert costs.scope(clean).count() == 3
    with pytest.raises(ValueError):
        costs.scope(clean, provider="GCP")
    with pytest.raises(ValueError):
        costs.scope(clean, colour="red")


def test_clouds_union_by_name(spark):
    from spendgrid.sources.tables import union_clouds

    aws = spark.createDataFrame([("AWS", "i-1", 1.0)], "provider string, resource_id string, cost_usd double")
    azure = spark.createDataFrame([("vm-1", "Azure")], "resource_id string, provider string")
    got = sorted(union_clouds([aws, azure]).collect(), key=lambda r: r.provider)
    assert [(r.provider, r.resource_id, r.cost_usd) for r in got] == [("AWS", "i-1", 1.0), ("Azure", "vm-1", None)]


def test_bad_arguments_fail_before_any_job(spark):
    import pytest

    from spendgrid.operators.calendar import Bounds

    clean = _clean(spark, [raw_row(D(2026, 6, 1))])
    with pytest.raises(ValueError):
        costs.filter_cost(clean, "2026-06-30", "2026-06-01")
    with pytest.raises(ValueError):
        costs.filter_cost(clean, "2026-13-01", "2026-06-01")
    with pytest.raises(ValueError):
        costs.cost_trend(clean, "June", "2026-06-30")
    with pytest.raises(ValueError):
        costs.bucket_cost(_daily(spark, [(D(2026, 6, 1), 1)]), "fortnight", D(2026, 6, 1), D(2026, 6, 1))
    with pytest.raises(ValueError):
        Bounds(D(2026, 4, 2), D(2026, 6, 30)).spike_windows(lookback=0)
    assert costs.filter_cost(clean, "2026-06-01", "2026-06-01").count() == 1


def test_trend_in_months_labels_by_first_day(spark):
    clean = _clean(spark, [raw_row(D(2026, 4, 20), cost_usd=1.0), raw_row(D(2026, 6, 2), cost_usd=2.0)])
    got = costs.cost_trend(clean, D(2026, 4, 15), D(2026, 6, 30), granularity="month").orderBy("bucket").collect()
    assert [(r.bucket, float(r.cost_usd), r.granularity) for r in got] == [
        (D(2026, 4, 1), 1.0, "month"), (D(2026, 5, 1), 0.0, "month"), (D(2026, 6, 1), 2.0, "month")]


def test_empty_exports_give_no_data_rows(spark, tmp_path):
    from spendgrid.plans import billing as billing_jobs
    from spendgrid.plans import costs as cost_jobs

    folder = write_folder(spark, str(tmp_path), [])
    assert spike_jobs.detect_spike(spark, folder).first().outcome == "no_data"
    summary = cost_jobs.cost_trend_summary(spark, folder).first()
    assert (summary.points, summary.outcome, float(summary.total)) == (0, "no_data", 0.0)
    bounds = billing_jobs.data_date_range(spark, folder).first()
    assert (bounds.first_date, bounds.last_date, bounds.days) == (None, None, 0)
    assert waste_jobs.investigate(spark, folder).count() == 0
