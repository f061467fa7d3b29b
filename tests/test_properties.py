"""Properties: partitioning does not change results, a backfill equals batch-by-batch runs,
and no job evaluates Python on executors (only the fetcher does)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from yieldlake.operators import ingest, pools
from yieldlake.plans import current, history, landing, liquidity
from yieldlake.sources.tables import read_table


def test_reserves_do_not_depend_on_partitioning(spark, small_dir):
    positions = read_table(spark, small_dir, "pool_positions")
    base = pools.pool_reserves(positions).collect()
    shuffled = positions.repartition(13, F.rand(seed=7))
    single = positions.coalesce(1)
    assert_same(pools.pool_reserves(shuffled).collect(), base, rel=1e-9)
    assert_same(pools.pool_reserves(single).collect(), base, rel=1e-9)


def test_backfill_equals_batch_by_batch(spark, small_dir):
    payloads = read_table(spark, small_dir, "payloads")
    registry = read_table(spark, small_dir, "asset_registry")
    positions = read_table(spark, small_dir, "pool_positions")
    whole_yields = ingest.asset_yield_rows(payloads, registry).collect()
    whole_pools = ingest.pool_rows(payloads, positions).collect()
    batches = [r.batch_id for r in payloads.select("batch_id").distinct().collect()]
    one_by_one_yields, one_by_one_pools = [], []
    for b in batches:
        only = payloads.filter(F.col("batch_id") == b)
        one_by_one_yields += ingest.asset_yield_rows(only, registry).collect()
        one_by_one_pools += ingest.pool_rows(only, positions.filter(F.col("batch_id") == b)).collect()
    assert_same(one_by_one_yields, whole_yields)
    assert_same(one_by_one_pools, whole_pools, json_cols=(25,), rel=1e-9)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JOBS = [
    (current, "unified_yields"), (current, "top_yields_now"), (history, "daily_yield_summary"),
    (history, "unified_yield_history"), (liquidity, "pool_reserves"), (landing, "flatten_site"),
    (landing, "explode_staking"), (landing, "flatten_pools"), (landing, "validate_non_negative"),
]


@pytest.mark.parametrize("module,name", JOBS)
def test_no_python_evaluation(spark, tiny_dir, module, name):
    plan = getattr(module, name)(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_hot_pool_with_mixed_prices_and_copies(spark, tiny_dir):
    import math

    import pandas as pd

    from tests import brute

    # Built for the test: a third of the positions moved into one pool of each batch (so that pool
    # mixes rows of different prices and decimals), then every tenth row delivered twice.
    positions = brute.load(tiny_dir, "pool_positions")
    hot = positions.index % 3 == 0
    positions.loc[hot, "pool_id"] = "0xHOT"
    skewed = pd.concat([positions, positions.iloc[::10]], ignore_index=True)
    df = spark.createDataFrame(skewed, schema=read_table(spark, tiny_dir, "pool_positions").schema)
    got = {(r.batch_id, r.pool_id): r for r in pools.pool_reserves(df.repartition(7)).collect()}
    want = brute.reserves(skewed)
    assert set(got) == set(want)
    for key, (n, a0, a1) in want.items():
        assert got[key].positions == n
        assert math.isclose(got[key].amount_token0, a0, rel_tol=1e-9, abs_tol=1e-300)
        assert math.isclose(got[key].amount_token1, a1, rel_tol=1e-9, abs_tol=1e-300)
