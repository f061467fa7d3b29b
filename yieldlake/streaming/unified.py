"""The unified yield table rebuilt whenever new batches are committed.

The stream reads the batch ledger; each micro-batch that brings ledger rows
rebuilds the current unified rows from the fact tables and appends them as
one run, keyed by the newest commit time it saw and its own number, so a
replayed micro-batch rewrites its own run instead of adding another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.functions.text import iso_timestamp
from yieldlake.plans.current import unified_rows
from yieldlake.session import prepare, scratch_path
from yieldlake.sources import sinks
from yieldlake.sources.tables import FactStore, table_path
from yieldlake.streaming.sources import read_landed_stream, run_micro_batches


def run_stream_unified(spark: SparkSession, ledger_dir: str, facts_dir: str, out_root: str, checkpoint: str, once: bool = True):
    prepare(spark)
    stream = read_landed_stream(spark, ledger_dir, "batch_ledger")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        newest = batch.agg(iso_timestamp(F.max("created_at")).alias("t")).first().t
        if newest is None:
            return
        run = f"{newest.replace(':', '')}-{epoch_id}"
        sinks.append_unified(unified_rows(FactStore.load(spark, facts_dir)), out_root, newest, run)

    return run_micro_batches(stream, handle, checkpoint, once)


def stream_unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ledger stream once over the committed batches and return the appended runs."""
    state = scratch_path(spark, "stream_unified")
    run_stream_unified(spark, tables_dir, tables_dir, f"{state}/out", f"{state}/checkpoint")
    return spark.read.parquet(table_path(f"{state}/out", "unified_yields")).drop("run")
