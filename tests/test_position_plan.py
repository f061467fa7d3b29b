"""Positions are brought together before their copies are removed, so reading tasks keep no table of them."""

from __future__ import annotations

import pytest

from yieldlake.operators import pools
from yieldlake.sources.tables import read_table


@pytest.mark.parametrize("job", [pools.position_amounts_table, pools.position_range_status])
def test_reading_tasks_do_not_aggregate_positions(spark, tiny_dir, job):
    plan = job(read_table(spark, tiny_dir, "pool_positions"))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]
