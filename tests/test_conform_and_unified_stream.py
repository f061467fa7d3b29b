"""Older schema versions conform to the current one; the unified stream appends whole runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from tests.compare import assert_same
from yieldlake.plans import current
from yieldlake.sources.conform import conform, union_versions
from yieldlake.streaming import unified

CURRENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DecimalType(20, 6)),
    T.StructField("chain", T.StringType()),
    T.StructField("data_hash", T.StringType()),
    T.StructField("token0_symbol", T.StringType()),
])


def test_old_versions_gain_typed_defaults_and_wider_ids(spark):
    # Made-up rows of two older versions: integer ids, no chain/price/hash, the pair symbol under 'symbol'.
    v1 = spark.createDataFrame([(1, "DOT")], "id int, symbol string")
    v2 = spark.createDataFrame([("0xab", "KSM", 1.5, "bifrost")], "id string, symbol string, price double, chain string")
    rows = union_versions([v1, v2], CURRENT).orderBy("symbol").collect()
    assert [f.dataType for f in union_versions([v1], CURRENT).schema.fields] == [f.dataType for f in CURRENT.fields]
    assert (rows[0].id, rows[0].chain, rows[0].price, rows[0].data_hash, rows[0].token0_symbol) == ("1", "hydration", None, None, "DOT")
    assert (rows[1].id, rows[1].chain, float(rows[1].price)) == ("0xab", "bifrost", 1.5)


def test_conform_is_identity_on_current_rows(spark, tiny_dir):
    from yieldlake.sources.tables import read_table

    pools = read_table(spark, tiny_dir, "pool_metrics")
    assert sorted(map(tuple, conform(pools, pools.schema).collect())) == sorted(map(tuple, pools.collect()))


def test_unified_stream_appends_the_current_table_once(spark, tiny_dir, scratch_dir):
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    for _ in range(2):  # a restart over the same ledger adds nothing
        unified.run_stream_unified(spark, tiny_dir, tiny_dir, out, ckpt)
    stored = spark.read.parquet(f"{out}/unified_yields.parquet")
    assert stored.select("inserted_at").distinct().count() == 1
    want = current.unified_yields(spark, tiny_dir).collect()
    got = stored.drop("run", "inserted_at").select(*current.unified_yields(spark, tiny_dir).columns).collect()
    assert_same(got, want, json_cols=(2,))
    newest = spark.read.parquet(f"{tiny_dir}/batch_ledger.parquet").agg({"created_at": "max"}).first()[0]
    assert stored.first().inserted_at == newest.replace(tzinfo=None) if isinstance(newest, dt.datetime) else True


def test_old_pool_files_conform_to_the_current_schema(spark, tiny_dir, scratch_dir):
    from pyspark.sql import functions as F

    from yieldlake.plans.history import conform_schema
    from yieldlake.sources.tables import read_table

    # Made-up old version of the pool table: 'symbol' for token0_symbol, no token_rewards, int tx_count.
    current = read_table(spark, tiny_dir, "pool_metrics")
    old = current.withColumnRenamed("token0_symbol", "symbol").drop("token_rewards").withColumn("tx_count", F.col("tx_count").cast("int"))
    old.write.parquet(f"{scratch_dir}/pool_metrics.parquet")
    got = conform_schema(spark, scratch_dir)
    assert got.schema.simpleString() == current.schema.simpleString()
    assert got.filter(F.col("token_rewards").isNotNull()).count() == 0
    assert sorted(r.token0_symbol or "" for r in got.collect()) == sorted(r.token0_symbol or "" for r in current.collect())
