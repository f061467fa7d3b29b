"""Collector jobs over the landing table, and the writers that store their results.

The query functions return what each job decides, lazily; the ``store_*``
functions write the fact rows of the stored batches and then their ledger
rows, so a reader never sees a batch before it is whole.  A run takes only
the batches that the ledger does not commit yet: earlier ones keep their rows
and their time, and the work follows what is new.  ``payloads`` are read from
``landing_dir`` if one is given, all other inputs from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.functions.text import utc_timestamp
from yieldlake.operators import decode, ingest, pages, pools
from yieldlake.operators.fingerprint import canonical_body, digest
from yieldlake.operators.landing import counting_replies
from yieldlake.session import prepare
from yieldlake.sources import sinks
from yieldlake.sources.tables import WRITE, read_table


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def ingest_staking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bifrost batch: failed, unchanged or stored, with its site and staking row counts."""
    (payloads,) = _read(spark, tables_dir, "payloads")
    return ingest.staking_batches(payloads).select("batch_id", "outcome", "site_rows", "staking_rows")


def ingest_asset_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One yield row per farmed asset and hydration batch."""
    payloads, registry = _read(spark, tables_dir, "payloads", "asset_registry")
    return ingest.asset_yield_rows(payloads, registry)


def price_batch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed price batch: stored, rejected, unchanged, failed or empty, and why."""
    payloads, registry = _read(spark, tables_dir, "payloads", "asset_registry")
    outcomes, _ = ingest.price_batches(payloads, registry)
    return outcomes.select("batch_id", "outcome", "kept_rows", "bad_rows")


def stored_price_rows(payloads: DataFrame, registry: DataFrame) -> DataFrame:
    outcomes, rows = ingest.price_batches(payloads, registry)
    stored = outcomes.filter(F.col("outcome") == "stored").select("batch_id")
    return rows.join(stored, "batch_id", "left_semi")


def ingest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price rows of every stored price batch."""
    payloads, registry = _read(spark, tables_dir, "payloads", "asset_registry")
    return stored_price_rows(payloads, registry).select("batch_id", "asset_id", "symbol", "price_usdt")


POOL_COLUMNS = [
    "batch_id", "pool_id", "token0_symbol", "token1_symbol", "tx_count", "volume_usd_current",
    "volume_usd_24h", "fees_usd_current", "fees_usd_24h", "amount_token0", "amount_token1",
    "pools_apr", "farming_apr", "final_apr",
]


def ingest_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pool row per moonbeam batch, with APRs, 24-hour deltas and reserves."""
    payloads, positions = _read(spark, tables_dir, "payloads", "pool_positions")
    return ingest.pool_rows(payloads, positions).select(*POOL_COLUMNS)


def capped_pool_reserves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reserves as the original collector computed them: 55 pools, 1,000 positions each."""
    payloads, positions = _read(spark, tables_dir, "payloads", "pool_positions")
    return pools.capped_pool_reserves(positions, ingest.pool_order(payloads))


def batch_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A content hash per landed batch of the hashing collectors (bifrost, hydration_price)."""
    (payloads,) = _read(spark, tables_dir, "payloads")
    return batch_fingerprints(payloads)


def batch_fingerprints(payloads: DataFrame) -> DataFrame:
    collector = F.when(F.col("feed").isin("site", "staking"), F.lit("bifrost")).otherwise(F.lit("hydration_price"))
    batches = payloads.filter(F.col("feed").isin("site", "staking", "quotes")).select(
        collector.alias("collector"), "batch_id"
    ).distinct()
    replies = counting_replies(payloads, ["site", "staking", "quotes"]).select(
        "batch_id", "feed", canonical_body(F.col("body")).alias("canon")
    )
    per_batch = replies.groupBy("batch_id").agg(
        *[F.max(F.when(F.col("feed") == f, F.col("canon"))).alias(f) for f in ["site", "staking", "quotes"]]
    )
    joined = batches.join(per_batch, "batch_id", "left")
    data_hash = F.when(
        F.col("collector") == "bifrost", digest(F.col("site"), F.col("staking"))
    ).otherwise(digest(F.col("quotes")))
    return joined.select("collector", "batch_id", data_hash.alias("data_hash"))


def ingest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position rows of every pool whose pages have all been fetched."""
    return pages.position_rows(*_read(spark, tables_dir, "paged_payloads"))


#: Stands for the address of the service that forwards requests and adds credentials.
GATEWAY = "https://gateway.example"


def collector_requests(spark: SparkSession, tables_dir: str, gateway: str = GATEWAY) -> DataFrame:
    """Every request that collector runs still have to send, with its URL and body."""
    return pages.with_call(pages.pending_requests(*_read(spark, tables_dir, "payloads", "paged_payloads")), gateway)


# --- writers -------------------------------------------------------------------

def _new_batches(
    spark: SparkSession, tables_dir: str, landing_dir: str | None, out_root: str, feed: str, *names: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Committed (batch_id, data_hash) of a feed, and the named inputs: the landed ones without these batches."""
    committed = sinks.committed_hashes(prepare(spark), out_root, feed)
    inputs = []
    for name in names:
        table = read_table(spark, landing_dir or tables_dir if name == "payloads" else tables_dir, name)
        inputs.append(table if name == "asset_registry" else table.join(committed.select("batch_id"), "batch_id", "left_anti").select(table.columns))
    return committed, inputs


def store_staking(spark: SparkSession, tables_dir: str, out_root: str, created_at, landing_dir: str | None = None) -> DataFrame:
    """Write site_metrics and staking_assets rows of stored bifrost batches, then their ledger rows."""
    committed, (payloads,) = _new_batches(spark, tables_dir, landing_dir, out_root, "bifrost", "payloads")
    outcomes = ingest.staking_batches(payloads, committed)
    stored = outcomes.filter(F.col("outcome") == "stored")
    keep = stored.select("batch_id")
    site = ingest.site_rows(payloads).join(keep, "batch_id", "left_semi")
    staking = ingest.staking_rows(payloads).join(keep, "batch_id", "left_semi")
    sinks.append_batch(sinks.stamp_batch(site, created_at), out_root, "site_metrics")
    sinks.append_batch(sinks.stamp_batch(staking, created_at), out_root, "staking_assets")
    sinks.commit_batch(stored, out_root, "bifrost", "bifrost", created_at)
    return outcomes


def store_asset_yields(spark: SparkSession, tables_dir: str, out_root: str, created_at, landing_dir: str | None = None) -> DataFrame:
    """Write asset_yields rows and one ledger row per batch with rows; quarantine unusable APRs."""
    _, (payloads, registry) = _new_batches(spark, tables_dir, landing_dir, out_root, "hydration", "payloads", "asset_registry")
    rows = ingest.asset_yield_rows(payloads, registry).withColumn("timestamp", utc_timestamp(created_at))
    sinks.set_aside(decode.farm_apr_quarantine(payloads), out_root, "quarantine_farm_apr")
    sinks.append_batch(sinks.stamp_batch(rows, created_at, [F.col("asset_id")]), out_root, "asset_yields")
    sinks.commit_batch(rows.select("batch_id").distinct(), out_root, "hydration", "hydration", created_at)
    return rows


def store_prices(spark: SparkSession, tables_dir: str, out_root: str, created_at, landing_dir: str | None = None) -> DataFrame:
    """Write stored price batches and their ledger rows; quarantine every row of rejected batches."""
    committed, (payloads, registry) = _new_batches(spark, tables_dir, landing_dir, out_root, "hydration_price", "payloads", "asset_registry")
    outcomes, rows = ingest.price_batches(payloads, registry, committed=committed)
    rejected = rows.join(outcomes.filter(F.col("outcome") == "rejected"), "batch_id", "left_semi").select(
        "batch_id", "asset_id", "symbol", "price_usdt",
        F.when(F.col("no_price_key"), F.lit("missing_key"))
        .when(F.col("bad_price"), F.lit("bad_price"))
        .otherwise(F.lit("batch_rejected")).alias("reason"),
    )
    sinks.set_aside(rejected, out_root, "quarantine_prices")
    stored = outcomes.filter(F.col("outcome") == "stored")
    facts = rows.join(stored.select("batch_id"), "batch_id", "left_semi").select(
        "batch_id", "asset_id", "symbol", "price_usdt", "line_no"
    )
    sinks.append_batch(sinks.stamp_batch(facts, created_at, [F.col("line_no")]).drop("line_no"), out_root, "asset_prices")
    sinks.commit_batch(stored, out_root, "hydration_price", "hydration", created_at)
    return outcomes


def quarantined_prices(spark: SparkSession, out_root: str) -> DataFrame:
    """The price rows set aside, without those of batches that a later reply let through."""
    committed = sinks.committed_hashes(spark, out_root, "hydration_price").select("batch_id")
    return spark.read.parquet(f"{out_root}/quarantine_prices").drop(WRITE).join(committed, "batch_id", "left_anti")


def store_pools(spark: SparkSession, tables_dir: str, out_root: str, created_at, landing_dir: str | None = None) -> DataFrame:
    """Write pool_metrics rows and one ledger row per moonbeam batch with rows."""
    _, (payloads, positions) = _new_batches(spark, tables_dir, landing_dir, out_root, "moonbeam", "payloads", "pool_positions")
    rows = ingest.pool_rows(payloads, positions).withColumn("timestamp", utc_timestamp(created_at))
    sinks.append_batch(sinks.stamp_batch(rows, created_at, [F.col("pool_id")]), out_root, "pool_metrics")
    sinks.commit_batch(rows.select("batch_id").distinct(), out_root, "moonbeam", "moonbeam", created_at)
    return rows


def store_positions(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Write the positions of complete pools to pool_positions; set incomplete pools aside.

    A run's positions are one partition, rewritten as a whole from all its
    landed pages, so a rerun adds nothing and a late page completes its pool.
    ``pool_pages`` holds the state of every pool, complete or not, so that a
    completed pool leaves the list of incomplete ones, which is returned.
    """
    (replies,) = _read(spark, tables_dir, "paged_payloads")
    sinks.replace_batches(pages.page_completeness(pages.position_pages(replies)), out_root, "pool_pages")
    sinks.replace_batches(pages.position_rows(replies), out_root, "pool_positions")
    return incomplete_pools(spark, out_root)


def incomplete_pools(spark: SparkSession, out_root: str) -> DataFrame:
    """(batch_id, pool_id, missing_page) of the pools that are set aside until their pages arrive."""
    return read_table(spark, out_root, "pool_pages").filter("missing_page IS NOT NULL").select("batch_id", "pool_id", "missing_page")
