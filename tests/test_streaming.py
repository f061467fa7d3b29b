"""Streaming jobs equal the batch jobs whatever the micro-batch split, across a restart.

The landed tables are split into several files in shuffled order (so rows of
one batch arrive in different micro-batches, some late), one file is
delivered twice, and the stream is stopped and restarted halfway.
"""

from __future__ import annotations

import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from yieldlake.plans import ingest as ingest_plans
from yieldlake.plans import landing, liquidity
from yieldlake.sources.tables import read_ledger
from yieldlake.streaming import collectors, freshness, reserves


def split_table(src_dir: str, name: str, dest_dir: str, parts: int = 4) -> list[pa.Table]:
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    shuffled = table.take(order)
    size = math.ceil(table.num_rows / parts)
    chunks = [shuffled.slice(i * size, size) for i in range(parts)]
    chunks.append(chunks[0])  # redelivered file
    os.makedirs(f"{dest_dir}/{name}.parquet", exist_ok=True)
    return chunks


def land(dest_dir: str, name: str, chunks, indexes):
    for i in indexes:
        pq.write_table(chunks[i], f"{dest_dir}/{name}.parquet/part-{i}.parquet")


def copy_registry(src_dir: str, dest_dir: str):
    pq.write_table(pq.read_table(f"{src_dir}/asset_registry.parquet"), f"{dest_dir}/asset_registry.parquet")


@pytest.fixture()
def landed(tiny_dir, scratch_dir):
    src = f"{scratch_dir}/landing"
    os.makedirs(src)
    copy_registry(tiny_dir, src)
    return src


def test_stream_pool_reserves_equals_batch(spark, tiny_dir, landed, scratch_dir):
    chunks = split_table(tiny_dir, "pool_positions", landed)
    state = f"{scratch_dir}/state"
    land(landed, "pool_positions", chunks, [0, 1])
    reserves.run_stream_pool_reserves(spark, landed, state, max_files_per_trigger=1)
    land(landed, "pool_positions", chunks, [2, 3, 4])
    reserves.run_stream_pool_reserves(spark, landed, state, max_files_per_trigger=1)
    got = reserves.read_stream_reserves(spark, state).collect()
    assert_same(got, liquidity.pool_reserves(spark, tiny_dir).collect(), rel=1e-9)


def test_stream_feed_freshness_equals_batch(spark, tiny_dir, landed, scratch_dir):
    chunks = split_table(tiny_dir, "payloads", landed)
    state = f"{scratch_dir}/state"
    land(landed, "payloads", chunks, [0, 1])
    freshness.run_stream_feed_freshness(spark, landed, state, max_files_per_trigger=1)
    land(landed, "payloads", chunks, [2, 3, 4])
    freshness.run_stream_feed_freshness(spark, landed, state, max_files_per_trigger=1)
    assert_same(freshness.read_stream_freshness(spark, state).collect(), landing.feed_freshness(spark, tiny_dir).collect())


def _batch_changes(spark, tables_dir):
    from yieldlake.operators import ingest
    from yieldlake.operators.fingerprint import flag_changes
    from yieldlake.sources.tables import read_table

    payloads = read_table(spark, tables_dir, "payloads")
    registry = read_table(spark, tables_dir, "asset_registry")
    bifrost = ingest.staking_batches(payloads).filter("valid").select(F.lit("bifrost").alias("collector"), "batch_id", "data_hash")
    prices, _ = ingest.price_batches(payloads, registry)
    price = prices.filter("valid").select(F.lit("hydration_price").alias("collector"), "batch_id", "data_hash")
    return flag_changes(bifrost.unionByName(price), partition="collector").select("collector", "batch_id", "changed")


def test_stream_changes_only_equals_batch(spark, tiny_dir, landed, scratch_dir):
    chunks = split_table(tiny_dir, "payloads", landed)
    state = f"{scratch_dir}/state"
    land(landed, "payloads", chunks, [0, 2])
    collectors.run_collectors(spark, landed, landed, state, collectors.HASHING, max_files_per_trigger=1)
    land(landed, "payloads", chunks, [1, 3, 4])
    collectors.run_collectors(spark, landed, landed, state, collectors.HASHING, max_files_per_trigger=1)
    got = collectors.change_report(spark.read.parquet(f"{state}/batch_state")).collect()
    assert_same(got, _batch_changes(spark, tiny_dir).collect())


def test_stream_ingest_equals_batch_jobs(spark, tiny_dir, landed, scratch_dir):
    pay = split_table(tiny_dir, "payloads", landed)
    pos = split_table(tiny_dir, "pool_positions", landed)
    state = f"{scratch_dir}/state"
    land(landed, "payloads", pay, [0, 1])
    land(landed, "pool_positions", pos, [2, 3])
    collectors.run_collectors(spark, landed, landed, state, facts_root=f"{state}/facts", max_files_per_trigger=1)
    land(landed, "payloads", pay, [2, 3, 4])
    land(landed, "pool_positions", pos, [0, 1, 4])
    collectors.run_collectors(spark, landed, landed, state, facts_root=f"{state}/facts", max_files_per_trigger=1)
    got = collectors.ingest_report(spark.read.parquet(f"{state}/batch_state")).collect()

    staking = ingest_plans.ingest_staking(spark, tiny_dir).select(
        F.lit("bifrost").alias("collector"), "batch_id",
        F.when(F.col("outcome") == "stored", F.col("site_rows") + F.col("staking_rows")).otherwise(0).cast("long").alias("stored_rows"),
    )
    counted = [
        ingest_plans.ingest_asset_yields(spark, tiny_dir).groupBy("batch_id").count().select(F.lit("hydration").alias("collector"), "batch_id", F.col("count").alias("stored_rows")),
        ingest_plans.ingest_prices(spark, tiny_dir).groupBy("batch_id").count().select(F.lit("hydration_price").alias("collector"), "batch_id", F.col("count").alias("stored_rows")),
        ingest_plans.ingest_pools(spark, tiny_dir).groupBy("batch_id").count().select(F.lit("moonbeam").alias("collector"), "batch_id", F.col("count").alias("stored_rows")),
    ]
    want = staking
    for c in counted:
        want = want.unionByName(c)
    assert_same(got, want.collect())
    ledger = read_ledger(spark, f"{state}/facts").select("feed", "batch_id").collect()
    assert sorted(map(tuple, ledger)) == sorted((r.collector, r.batch_id) for r in got if r.stored_rows > 0)


def test_crash_mid_batch_then_restart_equals_batch(spark, tiny_dir, landed, scratch_dir):
    from pyspark.errors import StreamingQueryException

    from yieldlake.streaming.sources import run_micro_batches

    chunks = split_table(tiny_dir, "pool_positions", landed)
    land(landed, "pool_positions", chunks, [0, 1, 2, 3, 4])
    state = f"{scratch_dir}/state"
    handle = reserves.reserves_handler(spark, state)
    crashed = []

    def crash_once(batch, epoch_id):
        if epoch_id == 2 and not crashed:
            # Land the rows, then fail before the reserves are rewritten.
            from yieldlake.streaming.sources import write_epoch

            write_epoch(batch, f"{state}/positions", epoch_id, ["batch_id"])
            crashed.append(epoch_id)
            raise RuntimeError("simulated loss in the middle of a micro-batch")
        handle(batch, epoch_id)

    stream = reserves.read_landed_stream(spark, landed, "pool_positions", 1)
    with pytest.raises(StreamingQueryException):
        run_micro_batches(stream, crash_once, f"{state}/checkpoint")
    reserves.run_stream_pool_reserves(spark, landed, state, max_files_per_trigger=1)
    assert crashed == [2]
    got = reserves.read_stream_reserves(spark, state).collect()
    assert_same(got, liquidity.pool_reserves(spark, tiny_dir).collect(), rel=1e-9)


def test_ledger_follows_late_batches_and_later_replies(spark, tiny_dir, scratch_dir):
    """Made-up price batches: 1 and 3 are equal, 2 differs and lands late, then 1 gets a list with a bad price."""
    from tests.landing_rows import landing, reply

    def price(value):
        return f'[{{"assetId": "5", "price": {value}}}]'

    first, later = 1_748_736_000, 3600
    arrivals = [
        [reply("quotes", first, price(1)), reply("quotes", first + 2 * later, price(1))],
        [reply("quotes", first + later, price(2), landed_after=90_000)],
        [reply("quotes", first, price(-1), landed_after=99_000)],
    ]
    stored = [[0], [0, 1, 2], [1, 2]]
    source, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    os.makedirs(source)
    copy_registry(tiny_dir, source)
    created = {}
    for rows, want in zip(arrivals, stored):
        landing(spark, rows).coalesce(1).write.mode("append").parquet(f"{source}/payloads.parquet")
        collectors.run_collectors(spark, source, source, state, ("hydration_price",), facts_root=f"{state}/facts")
        ledger = {r.batch_id: r.created_at for r in read_ledger(spark, f"{state}/facts").collect()}
        report = collectors.ingest_report(spark.read.parquet(f"{state}/batch_state")).filter("stored_rows > 0").collect()
        assert sorted(ledger) == sorted(r.batch_id for r in report) == [first + i * later for i in want]
        assert all(ledger[b] == created[b] for b in ledger.keys() & created.keys())
        created |= ledger


def test_streams_read_files_and_folders_by_path_or_uri(spark, tiny_dir, scratch_dir):
    folders = {"files": tiny_dir, "folders": f"{scratch_dir}/folders", "partitions": f"{scratch_dir}/partitions"}
    payloads = spark.read.parquet(f"{tiny_dir}/payloads.parquet")
    payloads.repartition(3).write.parquet(f"{folders['folders']}/payloads.parquet")
    payloads.write.partitionBy("feed").parquet(f"{folders['partitions']}/payloads.parquet")
    want = sorted(map(tuple, landing.feed_freshness(spark, tiny_dir).collect()))
    for folder in folders.values():
        for scheme in ("", "file://"):
            assert sorted(map(tuple, freshness.stream_feed_freshness(spark, scheme + folder).collect())) == want


def parquet_files(folder):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)


def test_reserves_of_many_batches_fill_few_files(spark, scratch_dir):
    """Made-up positions: one in each of 300 batches."""
    source, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    spark.range(300).selectExpr(
        "1748736000 + id * 3600 AS batch_id", "'0xa' AS pool_id", "'1' AS position_id", "-100 AS tick_lower", "100 AS tick_upper",
        "'1000' AS liquidity", "0 AS pool_tick", "'79228162514264337593543950336' AS pool_sqrt_price", "6 AS token0_decimals",
        "6 AS token1_decimals", "current_timestamp() AS fetched_at").write.parquet(f"{source}/pool_positions.parquet")
    reserves.run_stream_pool_reserves(spark, source, state)
    assert reserves.read_stream_reserves(spark, state).count() == 300
    assert parquet_files(state) < 60


def price_stream(spark, registry_dir, scratch_dir, **options):
    """Run the price collector over 300 made-up batches of one quote each; returns its state."""
    from tests.landing_rows import landing, reply

    source, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    rows = [reply("quotes", 1_748_736_000 + i * 3600, f'[{{"assetId": "5", "price": {1 + i // 2}}}]') for i in range(300)]
    landing(spark, rows).write.parquet(f"{source}/payloads.parquet")
    collectors.run_collectors(spark, source, registry_dir, state, ("hydration_price",), **options)
    assert parquet_files(state) < 100
    return spark.read.parquet(f"{state}/batch_state")


def test_changes_of_many_batches_fill_few_files(spark, tiny_dir, scratch_dir):
    report = collectors.change_report(price_stream(spark, tiny_dir, scratch_dir))
    assert sorted(map(tuple, report.groupBy("changed").count().collect())) == [(False, 150), (True, 150)]


def test_many_ingested_batches_fill_few_files(spark, tiny_dir, scratch_dir):
    report = collectors.ingest_report(price_stream(spark, tiny_dir, scratch_dir, facts_root=f"{scratch_dir}/state/facts"))
    assert report.filter("stored_rows = 1").count() == 150
    assert read_ledger(spark, f"{scratch_dir}/state/facts").count() == 150


def test_pool_rows_are_worked_out_once_for_judging_and_storing(spark, tiny_dir, scratch_dir, monkeypatch):
    from yieldlake.operators import pools
    from yieldlake.sources.tables import read_table

    calls = []
    whole = pools.pool_reserves
    monkeypatch.setattr(pools, "pool_reserves", lambda positions: calls.append(1) or whole(positions))
    state = f"{scratch_dir}/state"
    collectors.run_collectors(spark, tiny_dir, tiny_dir, state, ("moonbeam",), facts_root=f"{state}/facts")
    assert len(calls) == 1
    got = read_table(spark, f"{state}/facts", "pool_metrics").select(*ingest_plans.POOL_COLUMNS).collect()
    assert_same(got, ingest_plans.ingest_pools(spark, tiny_dir).collect(), rel=1e-9)
