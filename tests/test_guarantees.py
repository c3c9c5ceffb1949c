"""What the billing jobs promise on awkward input: rounding, file order, headers, pruned columns, reruns, empty tables."""

import datetime as dt
import os
import re
from decimal import Decimal
from glob import glob

import pytest
from pyspark.sql import functions as F

from spendgrid.functions.money import percent
from spendgrid.plans import costs, inventory, spikes, waste
from spendgrid.sources.billing import clean_billing
from spendgrid.sources.tables import read_billing, read_billing_exports
from tests.builders import raw_frame, raw_row, write_folder


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_percentages_are_rounded_once(spark):
    cases = [("300499999.99", "1000000000", 30.0), ("499999.99", "1000000000", 0.0), ("-300499999.99", "1000000000", -30.0),
             ("30.05", "100", 30.1), ("-30.05", "100", -30.1), ("1", "0", None)]
    rows = [(k, Decimal(part), Decimal(base)) for k, (part, base, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "k int, part decimal(28,4), base decimal(28,4)")
    found = df.select("k", percent(F.col("part"), F.col("base")).alias("p")).orderBy("k").collect()
    assert [r["p"] for r in found] == [want for _, _, want in cases]


def test_csv_columns_go_by_the_header(spark, tmp_path):
    raw = raw_frame(spark, [raw_row(dt.date(2026, 5, 1), region="eu-west-1", service="S3", cost_usd=2.5)])
    raw.select(*reversed(raw.columns)).write.option("header", True).csv(str(tmp_path / "turned"))
    found = read_billing_exports(spark, str(tmp_path / "turned"), "csv")
    assert found.columns == raw.columns
    assert found.select("region", "service", "cost_usd").first() == ("eu-west-1", "S3", 2.5)
    raw.drop("service").write.option("header", True).csv(str(tmp_path / "short"))
    with pytest.raises(ValueError, match="service"):
        read_billing_exports(spark, str(tmp_path / "short"), "csv")


@pytest.mark.parametrize("columns", [["cost_usd"], ["service", "region", "cost_usd"], ["status"], ["last_access_days"]])
def test_fewer_columns_have_the_same_winners(spark, data_root, columns):
    raw = read_billing(spark, os.path.join(data_root, "odd"))
    few = clean_billing(raw, columns)
    _same(few, clean_billing(raw).select(*few.columns))


def test_daily_cost_reads_only_what_it_needs(spark, small):
    plan = costs.daily_cost(spark, small)._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: struct<([^>]*)", plan)
    assert read and not any(c in r for r in read for c in ("service", "status", "owner", "instance_type"))


def test_empty_billing_gives_empty_answers(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path), [])
    for job in (costs.cost_trend, spikes.flag_spikes, inventory.list_resources, waste.find_idle_resources):
        assert job(spark, folder).count() == 0
    total = waste.waste_by_reason(spark, folder).collect()
    assert len(total) == 1 and total[0]["resources"] == 0
