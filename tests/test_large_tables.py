"""What keeps the jobs within memory and disk on large tables, read from their plans."""

import datetime
import re

import pytest

from spendgrid.plans import inventory, waste
from spendgrid.sources.billing import clean_billing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    inventory.latest_metadata,
    inventory.resource_history,
    waste.fair_limit,
    waste.find_idle_resources,
    waste.idle_compute,
    waste.rightsizing_plan,
    waste.savings_summary,
    waste.unattached_volumes,
    waste.unattached_volumes_latest_row,
    inventory.utilization_summary,
    waste.waste_cost_by_owner,
    waste.zero_invocations,
    inventory.resource_profile,
])
def test_rows_are_dealt_out_before_they_are_sorted(spark, small, job):
    text = plan(job(spark, small))
    assert "WindowGroupLimit" in text
    assert not re.search(r"WindowGroupLimit(?:(?!Exchange).)*FileScan", text, re.DOTALL)


def test_top_resources_work_out_the_inventory_once(spark, small):
    assert "FileScan" not in plan(inventory.top_resources(spark, small))


def test_followed_up_savings_deduplicate_once(spark, small):
    found = waste.savings_follow_up(spark, small)
    found.collect()
    assert "ReusedExchange" in plan(found)
