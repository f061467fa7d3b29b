"""What came in at every collector run and what became of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.operators import decode, ingest
from yieldlake.schemas import COLLECTOR_FEEDS
from yieldlake.session import prepare
from yieldlake.sources import sinks
from yieldlake.sources.tables import read_table
from yieldlake.streaming.collectors import ALL_COLLECTORS, ingest_report, judge_batches

RUN = ["collector", "batch_id"]
FIGURES = ["replies", "failed_replies", "rows_stored", "rows_set_aside", "values_nulled"]


def run_report(payloads: DataFrame, positions: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per collector run: its replies, failures, rows stored and set aside, and values lost.

    Copies of a reply count once. A hydration run sets unusable farm APRs
    aside, a price run all its rows if one is bad; values are lost where a
    stored site reply holds a number that is not finite.
    """
    collector = F.create_map(*[F.lit(x) for name, feeds in COLLECTOR_FEEDS.items() for feed in feeds for x in (feed, name)])
    replies = payloads.distinct().groupBy(collector[F.col("feed")].alias("collector"), "batch_id").agg(
        F.count("*").alias("replies"), F.count_if(F.col("status") != 200).alias("failed_replies"))
    judged = [
        judge_batches(name, payloads, positions, registry).select(F.lit(name).alias("collector"), F.lit(True).alias("known"), "*")
        for name in ALL_COLLECTORS]
    stored = ingest_report(reduce(DataFrame.unionByName, judged)).withColumnRenamed("stored_rows", "rows_stored")
    prices, _ = ingest.judged_prices(payloads, registry)
    aside = decode.farm_apr_quarantine(payloads).groupBy("batch_id").agg(F.count("*").alias("rows_set_aside")).select(
        F.lit("hydration").alias("collector"), "*"
    ).unionByName(prices.filter("base = 'rejected'").select(
        F.lit("hydration_price").alias("collector"), "batch_id", F.col("kept_rows").alias("rows_set_aside")))
    kept = stored.filter("collector = 'bifrost' AND rows_stored > 0").select(*RUN)
    nulled = decode.null_non_finite(payloads).filter("was_nulled").groupBy("batch_id").agg(F.count("*").alias("values_nulled")).join(kept, "batch_id")
    rows = replies.filter("collector IS NOT NULL")
    for figures in (stored, aside, nulled):
        rows = rows.join(figures, RUN, "left")
    return rows.select(*RUN, *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in FIGURES])


def collector_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of every landed collector run."""
    prepare(spark)
    return run_report(*[read_table(spark, tables_dir, name) for name in ("payloads", "pool_positions", "asset_registry")])


def store_run_report(spark: SparkSession, tables_dir: str, out_root: str, landing_dir: str | None = None) -> None:
    """Keep the report in ``run_report``, one row per run; a rerun replaces the figures of its runs."""
    prepare(spark)
    payloads = read_table(spark, landing_dir or tables_dir, "payloads")
    positions, registry = (read_table(spark, tables_dir, name) for name in ("pool_positions", "asset_registry"))
    sinks.replace_runs(run_report(payloads, positions, registry), out_root, "run_report")
