"""Spikes, inventory and waste within a cloud, service, region, tags, status or lookback."""

import datetime as dt

import pytest

from spendgrid.plans import inventory, spikes, waste
from tests.builders import days, raw_row, write_folder

START = dt.date(2026, 5, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up exports of 40 days: a production machine whose cost jumps on day 30, when a test machine starts beside it."""
    rows = [raw_row(d, "i-prod", environment="prod", cost_usd=50.0 if k == 30 else 10.0) for k, d in enumerate(days(START, 40))]
    rows += [raw_row(d, "i-new", environment="test", cost_usd=500.0) for d in days(START + dt.timedelta(30), 10)]
    rows += [raw_row(d, "i-off", region="eu-west-1", status="stopped") for d in days(START, 40)]
    # A volume that moved into us-east-1 for one day of the last week, and back.
    rows += [raw_row(d, "vol-1", service="EBS", storage_gb=5.0, cost_usd=7.0, region="us-east-1" if k == 35 else "eu-west-1")
             for k, d in enumerate(days(START, 40))]
    return write_folder(spark, str(tmp_path_factory.mktemp("scopes")), rows)


def ids(df):
    return {r["resource_id"] for r in df.collect()}


def test_running_and_stopped_make_all(spark, folder):
    running, stopped = (ids(inventory.list_scoped(spark, folder, s)) for s in ("running", "stopped"))
    assert stopped == {"i-off"} and running | stopped == ids(inventory.list_resources(spark, folder))
    assert ids(inventory.list_scoped(spark, folder, "running", environment="prod")) == {"i-prod"}


def test_filters_choose_resources_but_not_their_values(spark, folder):
    found = waste.find_scoped_waste(spark, folder, region="us-east-1").collect()
    assert [(r["resource_id"], float(r["monthly_cost_usd"])) for r in found] == [("vol-1", 210.0)]
    assert set(found) <= set(waste.find_idle_resources(spark, folder).collect())


def test_spike_in_scope_names_all_new_resources_of_its_group(spark, folder):
    got = spikes.find_spike(spark, folder, 60, environment="prod").first()
    assert (got["spike_date"], got["delta_usd_per_day"], got["driver_ids"]) == (START + dt.timedelta(30), 40.0, ["i-new"])
    assert spikes.find_spike(spark, folder, 5, environment="prod").first()["outcome"] == "no_anomaly"
    assert spikes.find_spike(spark, folder, region="nowhere").first()["outcome"] == "no_data"


def test_bad_arguments_fail_before_any_read(spark):
    for call in (lambda: spikes.find_spike(spark, "/missing", 0), lambda: spikes.find_spike(spark, "/missing", provider="GCP"),
                 lambda: inventory.list_scoped(spark, "/missing", "paused"), lambda: inventory.list_scoped(spark, "/missing", provider="GCP"),
                 lambda: waste.find_scoped_waste(spark, "/missing", provider="GCP")):
        with pytest.raises(ValueError):
            call()
