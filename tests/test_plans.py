"""Plan shape: filters and columns reach the scan, Python stays out of the billing path,
windows never run over raw rows, and results do not depend on input partitioning."""

from pyspark.sql import functions as F

from spendgrid.plans import costs, inventory, spikes, waste
from spendgrid.sources.billing import clean_billing
from spendgrid.sources.tables import read_billing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trend_window_reaches_the_scan(spark, small):
    plan = _plan(costs.cost_trend(spark, small))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(date," in pushed and "LessThan(date," in pushed


def test_no_python_in_billing_analyses(spark, small):
    for job in (costs.cost_trend, spikes.detect_spike, waste.find_idle_resources, inventory.list_resources,
                waste.investigate_fleet):
        plan = _plan(job(spark, small))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_spike_windows_run_over_group_days_not_rows(spark, small):
    plan = _plan(spikes.flag_spikes(spark, small))
    # The only window is partitioned by the group; its input is an aggregate.
    assert "Window [" in plan and "SinglePartition" not in plan


def test_results_do_not_depend_on_input_partitioning(spark, small):
    raw = read_billing(spark, small)
    a = clean_billing(raw).groupBy("provider").agg(F.sum("cost_usd").alias("c"), F.count("*").alias("n"))
    b = clean_billing(raw.repartition(11, F.rand(3))).groupBy("provider").agg(F.sum("cost_usd").alias("c"),
                                                                             F.count("*").alias("n"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_buckets_sum_to_the_daily_total(spark, small):
    daily = costs.daily_cost(spark, small).agg(F.sum("cost_usd")).first()[0]
    weekly = costs.bucket_cost_weekly(spark, small).agg(F.sum("cost_usd")).first()[0]
    monthly = costs.bucket_cost_monthly(spark, small).agg(F.sum("cost_usd")).first()[0]
    assert daily == weekly == monthly


def test_running_plus_stopped_is_everything(spark, small):
    clean = clean_billing(read_billing(spark, small))
    total = clean.count()
    by_status = {r.status: r["count"] for r in clean.groupBy("status").count().collect()}
    assert by_status.get("running", 0) + by_status.get("stopped", 0) + by_status.get(None, 0) == total


def test_inventory_ranks_are_a_permutation(spark, small):
    inv = inventory.list_resources(spark, small)
    n = inv.count()
    ranks = sorted(r["rank"] for r in inv.select("rank").collect())
    assert ranks == list(range(1, n + 1)) and {r["count"] for r in inv.select("count").collect()} == {n}


def test_pasted_lists_choose_resources_before_deduplication(spark, small):
    for job in (inventory.utilization_history, inventory.list_cost_trend, waste.recommend, waste.find_idle_for_lists):
        optimized = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        under_the_winners = optimized.split("row_number()", 1)[1]
        assert "LeftSemi" in under_the_winners and optimized.count("row_number()") <= 3, job.__name__
    assert "Window" not in _plan(inventory.scope_resources(spark, small))
    assert "Window" not in _plan(costs.month_coverage(spark, small))
