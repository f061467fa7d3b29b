"""Fetch paged feeds until nothing is missing, and refresh what depends on them.

Which pages there are follows from the pages before, so requests go out in
rounds: send what is pending, land the replies, derive the next requests from
them.  What was asked and answered is read from the landing table, so a
restarted run goes on where the last one stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.operators import pages, pools
from yieldlake.plans.ingest import GATEWAY, store_positions
from yieldlake.session import prepare, scratch_path
from yieldlake.sources import sinks
from yieldlake.sources.fetch import HttpTransport, fetch_payloads
from yieldlake.sources.tables import read_table

#: Takes requests (batch_id, feed, key, page, tries, url, body) and returns their replies as landing rows.
Send = Callable[[DataFrame], DataFrame]


def send_over_http(requests: DataFrame) -> DataFrame:
    return fetch_payloads(requests, HttpTransport())


def fetch_pages(spark: SparkSession, runs: DataFrame, out_root: str, send: Send = send_over_http, tries: int = 3, gateway: str = GATEWAY) -> int:
    """Land every page of the pools, and of their positions, for each batch_id of ``runs``; returns the number of rounds.

    A request that fails is sent again, ``tries`` times in all within one call.  The next call starts
    with the requests that are still unanswered.
    """
    landed = sinks.stored_table(prepare(spark), out_root, "paged_payloads").join(runs.select("batch_id"), "batch_id", "left_semi")
    answered = pages.listed_pages(landed).filter("listed IS NOT NULL")
    first = runs.select("batch_id", F.lit("pools").alias("feed"), F.lit(None).cast("string").alias("key"), F.lit(0).alias("page"))
    wanted = first.unionByName(pages.further_requests(answered)).distinct()
    pending = pages.without(wanted, answered.select(*pages.REQUEST_KEYS)).withColumn("tries", F.lit(1))
    staged, rounds = scratch_path(spark, "fetch"), 0
    while True:
        pending.write.parquet(f"{staged}/requests/{rounds}")
        asked = spark.read.parquet(f"{staged}/requests/{rounds}")
        if asked.isEmpty():
            return rounds
        send(pages.with_call(asked, gateway)).write.parquet(f"{staged}/replies/{rounds}")
        replies = spark.read.parquet(f"{staged}/replies/{rounds}")
        sinks.append_pages(replies, out_root)
        judged = pages.listed_pages(replies)
        answered = judged.filter("listed IS NOT NULL")
        known = read_table(spark, out_root, "paged_payloads").select(
            "batch_id", "feed", F.when(F.col("feed") == "positions", F.lower("key")).alias("key"), "page")
        failed = pages.without(asked, answered.select(*pages.REQUEST_KEYS)).filter(F.col("tries") < tries)
        pending = pages.without(pages.further_requests(answered), known).withColumn("tries", F.lit(1)).unionByName(
            failed.withColumn("tries", F.col("tries") + 1))
        rounds += 1


def refresh_pool_reserves(spark: SparkSession, runs: DataFrame, out_root: str, send: Send = send_over_http, tries: int = 3) -> DataFrame:
    """Fetch all positions of the given runs, store those of complete pools, and return every pool's reserves.

    Pools with a page that fails for good are set aside with that page; the
    next refresh asks for it again.
    """
    fetch_pages(spark, runs, out_root, send, tries)
    store_positions(spark, out_root, out_root)
    wanted = runs.select("batch_id")
    replies, positions = (read_table(spark, out_root, name).join(wanted, "batch_id", "left_semi") for name in ("paged_payloads", "pool_positions"))
    return pages.fetched_reserves(replies, pools.pool_reserves(positions))
