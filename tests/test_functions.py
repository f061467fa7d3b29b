"""Known answers of the formulas (fee APR, rounding, decimals, liquidity math, JSON cleaning)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldlake.functions import numbers
from yieldlake.functions.cleaning import json_safe


def one(spark, expr, schema="x double", rows=((1.0,),)):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def test_fee_apr(spark):
    df = spark.createDataFrame([(100000.0, 1000.0), (0.0, 1000.0), (10000.0, 500.0), (None, 1.0)], "tvl double, vol double")
    got = [r[0] for r in df.select(numbers.fee_apr(F.col("tvl"), F.col("vol"))).collect()]
    assert math.isclose(got[0], 0.9125) and got[1] == 0.0 and math.isclose(got[2], 4.5625) and got[3] is None


def test_round2_rounds_the_binary_value(spark):
    got = one(spark, numbers.round2(F.col("x")), rows=[(2.675,), (0.125,), (4.5625,), (14.5625,), (float("nan"),)])
    assert got[:4] == [2.67, 0.12, 4.56, 14.56]
    assert math.isnan(got[4])


def test_text_to_decimal(spark):
    texts = [("10",), ("10.5",), ("nan",), (None,), (" 1,234.5% ",), ("abc",), ("NaN",), ("",), ("1" * 21,)]
    got = one(spark, numbers.text_to_decimal38(F.col("x")), "x string", texts)
    assert [None if g is None else float(g) for g in got] == [10.0, 10.5, None, None, 1234.5, None, None, None, None]


def test_decimal38_range(spark):
    got = one(spark, numbers.to_decimal38(F.col("x")), rows=[(1e19,), (1e20,), (0.1,)])
    assert got[0] is not None and got[1] is None and float(got[2]) == 0.1


def test_position_amounts_known_answers(spark):
    # Liquidity 1000 over prices 20..30 (given directly as square-root prices).
    df = spark.createDataFrame([(1000.0, c) for c in (10.0, 25.0, 40.0)], "L double, cur double")
    lo, hi = F.lit(20.0), F.lit(30.0)
    p = F.least(F.greatest(F.col("cur"), lo), hi)
    a0 = F.when(F.col("cur") < hi, F.col("L") * (hi - p) / (p * hi)).otherwise(0.0)
    a1 = F.when(F.col("cur") > lo, F.col("L") * (p - lo)).otherwise(0.0)
    got = [(r[0], r[1]) for r in df.select(a0, a1).collect()]
    want = [(50 / 3, 0.0), (20 / 3, 5000.0), (0.0, 10000.0)]
    for (g0, g1), (w0, w1) in zip(got, want):
        assert math.isclose(g0, w0, abs_tol=1e-9) and math.isclose(g1, w1, abs_tol=1e-9)


def test_reserve_known_answer(spark):
    # One position: L 1e6, ticks 1000..2000, sqrt price 25 * 2^96, 18 decimals.
    from yieldlake.operators.pools import pool_reserves

    rows = [(1, "0xAB", "7", 1000, 2000, "1000000", 0, str(25 * 2**96), 18, 18, None)]
    schema = ("batch_id long, pool_id string, position_id string, tick_lower int, tick_upper int, liquidity string, "
              "pool_tick int, pool_sqrt_price string, token0_decimals int, token1_decimals int, fetched_at timestamp")
    r = pool_reserves(spark.createDataFrame(rows, schema)).collect()[0]
    assert r.pool_id == "0xab" and r.positions == 1 and r.amount_token0 == 0.0
    assert math.isclose(r.amount_token1, 5.3896924e-14, rel_tol=1e-6)


def test_json_safe_nested(spark):
    schema = T.StructType([T.StructField("a", T.ArrayType(T.DoubleType())), T.StructField("d", T.DecimalType(20, 6))])
    df = spark.createDataFrame([([1.0, 2.5, float("inf"), None, float("-inf"), 10.0], None)], schema)
    got = df.select(F.to_json(json_safe(F.struct("a", "d"), schema), {"ignoreNullFields": "false"})).first()[0]
    assert got == '{"a":[1.0,2.5,null,null,null,10.0],"d":null}'
