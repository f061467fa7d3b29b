"""Batches that the store jobs committed are found again if their rows change, and only then."""

from __future__ import annotations

from pyspark.sql import functions as F

from yieldlake.operators.audit import batch_prints, changed_batches
from yieldlake.plans import audit, ingest
from yieldlake.sources import sinks
from yieldlake.sources.tables import read_table


def test_changes_after_the_commit_are_found(spark, tiny_dir, scratch_dir):
    ingest.store_prices(spark, tiny_dir, scratch_dir, "2025-06-20 00:00:00")
    assert audit.audit_stored_batches(spark, scratch_dir).count() == 0
    prices = read_table(spark, scratch_dir, "asset_prices")
    batch = prices.agg(F.min("batch_id")).first()[0]
    rows = spark.createDataFrame(prices.where(F.col("batch_id") == batch).collect(), prices.schema)
    sinks.append_batch(rows.where("row_seq > 0"), scratch_dir, "asset_prices")
    found = audit.audit_stored_batches(spark, scratch_dir).collect()
    assert [tuple(r) for r in found] == [("asset_prices", batch, rows.count(), rows.count() - 1)]
    sinks.record_prints(spark, scratch_dir, "hydration_price", spark.createDataFrame([(batch,)], "batch_id long"))
    assert audit.audit_stored_batches(spark, scratch_dir).count() == 0


def test_prints_tell_null_from_empty_and_count_repeats(spark):
    ddl = "batch_id long, a string, b string, n int"
    base = [(1, None, "x", 0), (1, "", None, None)]
    recorded = batch_prints(spark.createDataFrame(base, ddl))
    others = [base[::-1], [(1, "x", None, 0), (1, "", None, None)], [(1, "", "x", 0), (1, "", None, None)], [(1, None, "x", None), (1, "", None, 0)], base + base[:1]]
    changed = [changed_batches(recorded, batch_prints(spark.createDataFrame(rows, ddl))).count() for rows in others]
    assert changed == [0, 1, 1, 1, 1]
