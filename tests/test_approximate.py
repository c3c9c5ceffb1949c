"""Approximate answers stay within their stated error of the exact ones."""

import math
import os

import pytest
from pyspark.sql import functions as F

from spendgrid.plans import costs, inventory
from spendgrid.plans.common import Billing
from spendgrid.operators import resources


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    if os.path.isdir(os.path.join(data_root, "odd")):
        out.append(os.path.join(data_root, "odd"))
    return out


def test_distinct_resource_estimates_within_five_percent(spark, data_root):
    for folder in _folders(data_root):
        est = {(r.provider, r.service, r.date): r.resources_est
               for r in costs.approx_distinct_resources(spark, folder).collect()}
        clean = Billing(spark, folder).clean("service").where(F.col("service").isNotNull())
        exact = {(r.provider, r.service, r.date): r.n for r in
                 clean.groupBy("provider", "service", "date").agg(F.count_distinct("resource_id").alias("n")).collect()}
        assert est.keys() == exact.keys()
        assert all(abs(est[k] - n) <= 0.05 * n for k, n in exact.items())


def test_run_rate_quantiles_fall_in_the_allowed_rank_band(spark, data_root):
    for folder in _folders(data_root):
        b = Billing(spark, folder)
        per = resources.monthly_run_rate(b.clean("service", "cost_usd"), *b.bounds.run_rate_window(),
                                         metadata=["service"]).where(F.col("service").isNotNull())
        values = {}
        for r in per.select("provider", "service", "monthly_cost_usd").collect():
            values.setdefault((r.provider, r.service), []).append(r.monthly_cost_usd)
        got = inventory.approx_run_rate_quantiles(spark, folder).collect()
        assert {(r.provider, r.service) for r in got} == set(values)
        for r in got:
            vals = sorted(values[(r.provider, r.service)])
            n = len(vals)
            assert r.resources == n
            for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
                lo_rank = sum(1 for x in vals if x < v) + 1
                hi_rank = sum(1 for x in vals if x <= v)
                target = math.ceil(q * n)
                assert hi_rank >= target - 0.01 * n and lo_rank <= target + 0.01 * n, (r.provider, r.service, q)


@pytest.mark.parametrize("q", [0.25, 0.5, 0.75, 0.95])
def test_quantile_of_small_group_is_exact_rank(spark, q):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "x double")
    got = df.agg(F.percentile_approx("x", q, 10000)).first()[0]
    assert got == float(math.ceil(q * 10))
