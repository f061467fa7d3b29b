"""Fact tables over JDBC, with the embedded in-memory Derby database (no server)."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from yieldlake.sources.jdbc import append_facts_jdbc, committed_over_jdbc, read_facts_jdbc
from yieldlake.sources.tables import read_table

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_round_trip_and_partitioned_read(spark, tiny_dir):
    url = f"jdbc:derby:memory:yl{uuid.uuid4().hex[:8]};create=true"
    prices = read_table(spark, tiny_dir, "asset_prices").select("batch_id", "row_seq", "asset_id", "symbol", "price_usdt")
    ledger = read_table(spark, tiny_dir, "batch_ledger").select("feed", "batch_id", "data_hash")
    append_facts_jdbc(prices, url, "ASSET_PRICES", DRIVER)
    # Derby stores Spark strings as CLOB, which it cannot compare; declare the filtered column.
    append_facts_jdbc(ledger, url, "BATCH_LEDGER", {**DRIVER, "createTableColumnTypes": "feed VARCHAR(32)"})
    back = read_facts_jdbc(spark, url, "ASSET_PRICES", DRIVER, partitions=3)
    assert back.rdd.getNumPartitions() == 3
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, prices.collect()))
    committed = committed_over_jdbc(back, read_facts_jdbc(spark, url, "BATCH_LEDGER", DRIVER), "hydration_price")
    expected = prices.join(ledger.filter(F.col("feed") == "hydration_price"), "batch_id", "left_semi")
    assert committed.count() == expected.count()
