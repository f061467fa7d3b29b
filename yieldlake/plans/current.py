"""Jobs answering 'what is the state now' (or at a past moment) from the fact tables.

Each job takes the folder of stored tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldlake.operators import latest, monitoring, unify
from yieldlake.sources.tables import FactStore


def unified_rows(store: FactStore) -> DataFrame:
    """Current yields of all three chains with prices, in the unified layout."""
    parts = [
        unify.unify_asset_yields(store.latest_rows("asset_yields")),
        unify.unify_pools(store.latest_rows("pool_metrics")),
        unify.unify_site_yields(latest.latest_yield_per_asset(store)),
    ]
    return unify.attach_prices(unify.union_sources(parts), latest.price_book(store))


def unified_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each asset or pool on each chain yields now, and at what price."""
    return unified_rows(FactStore.load(spark, tables_dir))


def unified_yields_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The unified table as it looked at ``as_of`` (default: now, i.e. every row)."""
    return unified_rows(FactStore.load(spark, tables_dir, as_of=as_of))


def top_yields(unified: DataFrame, n: int = 10) -> DataFrame:
    """Per chain the ``n`` highest yields: apy desc, symbol asc (nulls last), batch desc.

    ``row_number() <= n`` is planned with a per-partition group limit before
    the shuffle, so a large chain moves at most ``n`` rows per task.
    """
    order = Window.partitionBy("chain").orderBy(
        F.col("apy").desc(), F.col("symbol").asc_nulls_last(), F.col("batch_id").desc()
    )
    ranked = unified.filter(F.col("apy").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= n).select("chain", "rank", "symbol", "apy", "tvl", "price")


def top_yields_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chain, the ten highest current yields of the unified table."""
    return top_yields(unified_yields(spark, tables_dir))


def latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact table, the latest committed batch by write time: the base of every 'now' view."""
    return latest.latest_batch(FactStore.load(spark, tables_dir))


def feed_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest committed batch and time of the four snapshot feeds, and the newest of those times."""
    return latest.feed_heads(FactStore.load(spark, tables_dir))


def latest_price_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest known staking price of every symbol over all history, ignoring case."""
    return latest.latest_price_per_symbol(FactStore.load(spark, tables_dir, tables=["staking_assets"]))


def latest_yield_per_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest yield row of every staking asset over all history."""
    return latest.latest_yield_per_asset(FactStore.load(spark, tables_dir, tables=["site_metrics"]))


def price_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current price per symbol: the latest price batch first, staking prices for the rest."""
    return latest.price_book(FactStore.load(spark, tables_dir, tables=["asset_prices", "staking_assets"]))


def site_with_staking_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site yields of the newest batch with both site and staking rows, with staking prices."""
    return latest.site_with_staking_price(
        FactStore.load(spark, tables_dir, tables=["site_metrics", "staking_assets"])
    )


def cross_protocol_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest staking-site yields matched with the latest farmed-asset yields of the same symbol."""
    return latest.cross_protocol_yields(FactStore.load(spark, tables_dir, tables=["site_metrics", "asset_yields"]))


def yield_spread_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the current APYs of one asset differ between chains, and where it pays most."""
    return monitoring.yield_spread_by_symbol(unified_yields(spark, tables_dir))


def stale_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets, symbols and pools that were in a table's previous batch but not its latest one."""
    return monitoring.stale_listings(FactStore.load(spark, tables_dir))


def price_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the latest swap-router quote of each symbol is from its newest staking price."""
    return monitoring.price_source_divergence(
        FactStore.load(spark, tables_dir, tables=["asset_prices", "staking_assets"])
    )
