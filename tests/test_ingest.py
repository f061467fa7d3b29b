"""Collector jobs on small landing tables built here, and the writers' idempotence."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from tests.landing_rows import landing, reply
from yieldlake.operators import ingest
from yieldlake.plans import ingest as ingest_plans

B = 1_748_736_000


def registry(spark):
    # Made-up registry lines: id 7 twice (the later line wins), an N/A symbol, mixed case.
    rows = [(1, "GND", 2), (7, "OLD", 3), (7, "NEW", 4), (10, "USDT", 5), (23, "usdt", 6), (3, "N/A", 7)]
    return spark.createDataFrame(rows, "asset_id long, symbol string, line_no int")


def test_asset_yields_known_answer(spark):
    # Made-up farm APR replies: a number, numeric text, an error object and a bare NaN.
    body = '{"1": 10, "7": "2.5", "3": {"error": "farm 3 not found"}, "9": NaN, "99": 1}'
    rows = [
        reply("farm_apr", B, body),
        reply("tvl", B, '[{"tvl_usd": 10000, "timestamp": "x"}, {"tvl_usd": 1}]', key="1"),
        reply("volume", B, '[{"volume_usd": 1}, {"volume_usd": 500}]', key="1"),
        reply("tvl", B, '{"error": "down"}', key="7", status=503),
    ]
    got = {r.asset_id: r for r in ingest.asset_yield_rows(landing(spark, rows), registry(spark)).collect()}
    assert set(got) == {"1", "7", "99"}
    assert (got["1"].pool_apr, got["1"].total_apr, got["1"].symbol) == (4.56, 14.56, "GND")
    assert (got["7"].symbol, got["7"].tvl_usd, got["7"].pool_apr, got["7"].farm_apr) == ("NEW", 0.0, 0.0, 2.5)
    assert got["99"].symbol == "N/A"


def test_price_batches_validation_and_changes(spark):
    good = json.dumps([{"assetId": "1", "price": 2.5}, {"assetId": "10", "price": 1}, {"assetId": "7", "price": 0}])
    other = json.dumps([{"assetId": "1", "price": 3.0}, {"assetId": "10", "price": 1}])
    negative = json.dumps([{"assetId": "1", "price": -1}, {"assetId": "10", "price": 1}])
    text = json.dumps([{"assetId": "1", "price": "abc"}])
    rows = [
        reply("quotes", B + 1, good), reply("quotes", B + 2, good), reply("quotes", B + 3, other),
        reply("quotes", B + 4, good), reply("quotes", B + 5, negative), reply("quotes", B + 6, text),
        reply("quotes", B + 7, '{"error": "timeout"}'), reply("quotes", B + 8, ""),
        reply("quotes", B + 9, json.dumps([{"assetId": "55", "price": 1}])),
    ]
    outcomes, _ = ingest.price_batches(landing(spark, rows), registry(spark))
    got = {r.batch_id - B: (r.outcome, r.kept_rows, r.bad_rows) for r in outcomes.collect()}
    assert got == {
        1: ("stored", 2, 0), 2: ("unchanged", 2, 0), 3: ("stored", 2, 0), 4: ("stored", 2, 0),
        5: ("rejected", 2, 1), 6: ("rejected", 1, 1), 7: ("failed", 0, 0), 8: ("failed", 0, 0), 9: ("empty", 0, 0),
    }


def test_staking_batches_a_a_b_a(spark):
    site_a = '{"vDOT": {"apy": 5.1, "tvl": 1}, "tvl": 100}'
    site_a_reordered = '{"tvl": 100, "vDOT": {"tvl": 1, "apy": 5.1}}'
    site_b = '{"vDOT": {"apy": 6.0}}'
    staking = '{"supportedAssets": [{"symbol": "vDOT", "price": 7.5}]}'
    rows = []
    for i, site in enumerate([site_a, site_a_reordered, site_b, site_a], start=1):
        rows += [reply("site", B + i, site), reply("staking", B + i, staking)]
    rows.append(reply("site", B + 5, site_a))  # no staking reply: a failed batch
    got = {r.batch_id - B: (r.outcome, r.site_rows, r.staking_rows) for r in ingest.staking_batches(landing(spark, rows)).collect()}
    assert got == {1: ("stored", 2, 1), 2: ("unchanged", 2, 1), 3: ("stored", 1, 1), 4: ("stored", 2, 1), 5: ("failed", 0, 0)}


def test_site_rows_typed_with_extras(spark):
    # Made-up site reply with a non-finite value, a token text, an unknown key and a scalar.
    body = '{"vKSM": {"apy": NaN, "apyBase": "Inf", "tvl": 12.5, "holders": 3, "brandNew": 1}, "bncPrice": 0.25}'
    rows = {r.Asset: r for r in ingest.site_rows(landing(spark, [reply("site", B, body)])).collect()}
    assert rows["vKSM"].apy is None and rows["vKSM"].apyBase is None and float(rows["vKSM"].tvl) == 12.5
    assert rows["vKSM"].holders == 3 and json.loads(rows["vKSM"].extras) == {"brandNew": 1}
    assert float(rows["bncPrice"].Value) == 0.25 and rows["bncPrice"].tvl is None


def test_site_metrics_are_unpacked_once_for_all_columns(spark):
    rows = ingest.site_rows(landing(spark, [reply("site", B, "{}")]))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("MapType(StringType,VariantType") <= 2  # the names of a reply, and the metrics of a name


def test_explode_staking_defaults_and_nulls(spark):
    from yieldlake.operators.decode import explode_staking

    body = '{"supportedAssets": [{"symbol": "vDOT", "fee": null, "price": "nan"}, {"apr": "1.5"}]}'
    got = explode_staking(landing(spark, [reply("staking", B, body)])).orderBy("item_no").collect()
    assert (got[0].fee, got[0].exchangeRatio, got[0].price, got[0].slug) == (None, 1.0, None, "")
    assert (got[1].symbol, got[1].fee, got[1].apr, got[1].users) == ("", 10.0, 1.5, 0)


def test_lookback_bounds_are_inclusive(spark):
    from yieldlake.operators import decode

    hours = [
        {"periodStartUnix": B - 90000, "volumeUSD": "1", "feesUSD": "1"},
        {"periodStartUnix": B - 82800, "volumeUSD": "800", "feesUSD": "8"},
        {"periodStartUnix": B - 82800, "volumeUSD": "700", "feesUSD": "7"},
        {"periodStartUnix": B - 3600, "volumeUSD": "999", "feesUSD": "9"},
    ]
    pools = [
        {"id": "0xA", "volumeUSD": "1000", "feesUSD": "10", "poolHourData": hours},
        {"id": "0xB", "volumeUSD": "5", "feesUSD": "1", "poolHourData": [{"periodStartUnix": B - 100000}]},
    ]
    body = json.dumps({"data": {"pools": pools}})
    items = decode.last_item_per_pool(decode.pool_items(landing(spark, [reply("pools", B, body)])))
    got = {r.pool_id: r for r in decode.pool_24h_deltas(items).collect()}
    assert (got["0xA"].volume_usd_24h, got["0xA"].fees_usd_24h) == (300.0, 3.0)
    assert got["0xB"].volume_usd_24h is None and got["0xB"].fees_usd_24h_ago is None


def test_writers_are_idempotent(spark, tiny_dir, scratch_dir):
    out = f"{scratch_dir}/store"
    for hour in range(2):
        ingest_plans.store_prices(spark, tiny_dir, out, f"2025-07-01 0{hour}:00:00")
        ingest_plans.store_asset_yields(spark, tiny_dir, out, f"2025-07-01 0{hour}:00:00")
    prices = spark.read.parquet(f"{out}/asset_prices.parquet")
    expected = ingest_plans.ingest_prices(spark, tiny_dir).count()
    assert prices.count() == expected
    ledger = spark.read.parquet(f"{out}/batch_ledger.parquet")
    stored = ingest_plans.price_batch_outcomes(spark, tiny_dir).filter("outcome = 'stored'").count()
    assert ledger.filter(F.col("feed") == "hydration_price").count() == stored
    assert {r.t for r in ledger.select(F.col("created_at").cast("string").alias("t")).collect()} == {"2025-07-01 00:00:00"}
    assert spark.read.parquet(f"{out}/asset_yields.parquet").count() == ingest_plans.ingest_asset_yields(spark, tiny_dir).count()


def test_stored_facts_feed_the_unified_table(spark, tiny_dir, scratch_dir):
    from yieldlake.plans.current import unified_rows
    from yieldlake.sources.tables import FactStore

    out = f"{scratch_dir}/store"
    ingest_plans.store_pools(spark, tiny_dir, out, "2025-07-01 00:00:00")
    ingest_plans.store_asset_yields(spark, tiny_dir, out, "2025-07-01 00:00:00")
    ingest_plans.store_staking(spark, tiny_dir, out, "2025-07-01 00:00:00")
    ingest_plans.store_prices(spark, tiny_dir, out, "2025-07-01 00:00:00")
    store = FactStore.load(spark, out)
    chains = {r.chain for r in unified_rows(store).collect()}
    assert chains == {"hydration", "moonbeam", "bifrost"}
    assert not math.isnan(spark.read.parquet(f"{out}/pool_metrics.parquet").agg(F.sum("final_apr")).first()[0])


def test_crash_before_commit_then_rerun(spark, tiny_dir, scratch_dir):
    from yieldlake.operators.quality import ledger_mismatches
    from yieldlake.sources import sinks
    from yieldlake.sources.tables import FactStore, read_table

    out = f"{scratch_dir}/store"
    payloads, registry = read_table(spark, tiny_dir, "payloads"), read_table(spark, tiny_dir, "asset_registry")
    # First run dies after the facts, before its ledger rows.
    rows = ingest.asset_yield_rows(payloads, registry)
    sinks.append_batch(sinks.stamp_batch(rows, "2025-07-01 00:00:00", [F.col("asset_id")]), out, "asset_yields")
    facts = {"asset_yields": spark.read.parquet(f"{out}/asset_yields.parquet")}
    empty_ledger = spark.createDataFrame([], "feed string, batch_id long, chain string, status string, data_hash string, created_at timestamp")
    store = FactStore(facts, empty_ledger)
    assert store.committed("asset_yields").count() == 0  # readers see nothing of the half-written run
    assert {r.kind for r in ledger_mismatches(facts, empty_ledger).collect()} == {"uncommitted"}
    # The rerun replaces the facts and commits each batch once.
    ingest_plans.store_asset_yields(spark, tiny_dir, out, "2025-07-01 00:05:00")
    stored = spark.read.parquet(f"{out}/asset_yields.parquet")
    ledger = spark.read.parquet(f"{out}/batch_ledger.parquet")
    assert stored.count() == rows.count()
    assert ledger.count() == stored.select("batch_id").distinct().count()
    assert ledger_mismatches({"asset_yields": stored}, ledger).count() == 0


def test_a_later_error_does_not_undo_a_price_list(spark):
    """Made-up replies: a good list, then an error for the same batch."""
    rows = [
        reply("quotes", 1_748_736_000, '[{"assetId": 5, "price": 6.5}]'),
        reply("quotes", 1_748_736_000, '{"error": "x"}', landed_after=60),
        reply("quotes", 1_748_739_600, '{"error": "x"}'),
    ]
    registry = spark.createDataFrame([(5, "DOT", 2)], "asset_id long, symbol string, line_no int")
    outcomes, prices = ingest.price_batches(landing(spark, rows), registry)
    assert {r.batch_id: (r.outcome, r.kept_rows) for r in outcomes.collect()} == {1_748_736_000: ("stored", 1), 1_748_739_600: ("failed", 0)}
    assert [r.price_usdt for r in prices.collect()] == [6.5]


def test_many_batches_fill_few_files_and_the_newest_write_counts(spark, scratch_dir):
    from pathlib import Path

    from yieldlake.sources import sinks
    from yieldlake.sources.tables import read_table

    first = 1_748_736_000
    rows = spark.range(200).select(
        (first + F.col("id") * 3600).alias("batch_id"), F.lit("5").alias("asset_id"), F.lit("DOT").alias("symbol"), F.lit(1.0).alias("price_usdt"))
    replies = rows.select(
        F.lit("quotes").alias("feed"), F.lit(None).cast("string").alias("key"), "batch_id", F.current_timestamp().alias("fetched_at"),
        F.current_timestamp().alias("landed_at"), F.lit(200).alias("status"), F.lit("[]").alias("body"))
    stamp = "2025-07-01 00:00:00"
    sinks.append_landing(replies, scratch_dir)
    sinks.append_batch(sinks.stamp_batch(rows, stamp), scratch_dir, "asset_prices")
    sinks.commit_batch(rows.select("batch_id"), scratch_dir, "hydration_price", "hydration", stamp)
    assert len(list(Path(scratch_dir).rglob("*.parquet/**/part-*.parquet"))) < 50
    again = rows.filter(F.col("batch_id") == first).withColumn("price_usdt", F.lit(2.0))
    sinks.append_batch(sinks.stamp_batch(again, stamp), scratch_dir, "asset_prices")
    sinks.append_landing(replies, scratch_dir)
    prices = read_table(spark, scratch_dir, "asset_prices")
    assert prices.groupBy("price_usdt").count().orderBy("price_usdt").collect() == [(1.0, 199), (2.0, 1)]
    assert read_table(spark, scratch_dir, "payloads").count() == 200
