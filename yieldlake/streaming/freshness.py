"""Feed freshness kept in streaming state.

A stateful streaming aggregate keeps, per feed, the last good fetch time and
the last landing time; Spark's state store checkpoints it, so it survives
restarts.  The report is derived from that small state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.operators.landing import freshness_report
from yieldlake.schemas import LANDING_FEEDS
from yieldlake.session import prepare, scratch_path
from yieldlake.streaming.sources import read_landed_stream, write_epoch


def run_stream_feed_freshness(spark: SparkSession, source_dir: str, state_root: str, once: bool = True, max_files_per_trigger=None):
    prepare(spark)
    stream = read_landed_stream(spark, source_dir, "payloads", max_files_per_trigger)
    state = stream.groupBy("feed").agg(
        F.max(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("last_fetched_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    output = f"{state_root}/feed_state"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # Complete output: each micro-batch writes the whole (small) state as its own
        # epoch; readers take the newest epoch.  Nothing earlier is rewritten.
        write_epoch(batch, output, epoch_id, [])

    writer = state.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", f"{state_root}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def read_stream_freshness(spark: SparkSession, state_root: str, max_age_seconds: int = 7200) -> DataFrame:
    epochs = spark.read.parquet(f"{state_root}/feed_state")
    newest = F.broadcast(epochs.agg(F.max("epoch").alias("epoch")))
    state = epochs.join(newest, "epoch", "left_semi")
    moment = F.broadcast(state.agg(F.max("last_landed_at").alias("as_of")))
    names = spark.createDataFrame([(f,) for f in LANDING_FEEDS], "feed string")
    rows = names.join(state.select("feed", "last_fetched_at"), "feed", "left").crossJoin(moment)
    return freshness_report(rows, max_age_seconds)


def stream_feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = scratch_path(spark, "stream_feed_freshness")
    run_stream_feed_freshness(spark, tables_dir, state)
    return read_stream_freshness(spark, state)
