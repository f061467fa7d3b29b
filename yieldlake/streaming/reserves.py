"""Pool reserves maintained continuously as position rows arrive.

Each micro-batch lands its position rows, then recomputes the reserves of
exactly the batches it touched from everything landed for them so far.  Of each
batch the reserves of the last micro-batch that touched it count.  Late rows
and redelivered copies therefore always end up counted once, and the result
does not depend on how the input was split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldlake.operators import pools
from yieldlake.session import prepare, scratch_path
from yieldlake.sources.tables import newest
from yieldlake.streaming.sources import (
    landed_rows,
    read_landed_stream,
    run_micro_batches,
    touched_batches,
    write_epoch,
)


def reserves_handler(spark: SparkSession, state_root: str):
    landed = f"{state_root}/positions"
    output = f"{state_root}/reserves"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        write_epoch(batch, landed, epoch_id, ["batch_id"])
        touched = touched_batches(spark, [landed], state_root, epoch_id)
        reserves = pools.pool_reserves(landed_rows(spark, landed, batch.schema, touched))
        write_epoch(reserves, output, epoch_id, [])

    return handle


def run_stream_pool_reserves(spark: SparkSession, source_dir: str, state_root: str, once: bool = True, max_files_per_trigger=None):
    prepare(spark)
    stream = read_landed_stream(spark, source_dir, "pool_positions", max_files_per_trigger)
    return run_micro_batches(stream, reserves_handler(spark, state_root), f"{state_root}/checkpoint", once)


def read_stream_reserves(spark: SparkSession, state_root: str) -> DataFrame:
    return newest(spark.read.parquet(f"{state_root}/reserves"), ["batch_id"], "epoch").select(
        "batch_id", "pool_id", "positions", "amount_token0", "amount_token1"
    )


def stream_pool_reserves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the reserves stream over the landed positions, then return its result table."""
    state = scratch_path(spark, "stream_pool_reserves")
    run_stream_pool_reserves(spark, tables_dir, state)
    return read_stream_reserves(spark, state)
