"""Jobs over the full stored history, the ledger and the asset registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from yieldlake.operators import history, markets, quality, quotes, returns
from yieldlake.schemas import FACT_TABLES, TABLE_DDL
from yieldlake.session import prepare
from yieldlake.sources import registry
from yieldlake.sources.conform import conform
from yieldlake.sources.tables import FactStore, read_ledger, read_table, table_path


def unified_yield_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of the unified projection over every committed batch, without prices."""
    return history.unified_yield_history(
        FactStore.load(spark, tables_dir, tables=["site_metrics", "asset_yields", "pool_metrics"])
    )


def daily_yield_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chain, asset or pool and day: how often it was seen and its lowest, average and highest APY."""
    return history.daily_yield_summary(
        FactStore.load(spark, tables_dir, tables=["site_metrics", "asset_yields", "pool_metrics"])
    )


def hourly_price_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly open, high, low and close price per asset from the stored price batches."""
    return history.hourly_price_candles(FactStore.load(spark, tables_dir, tables=["asset_prices"]))


def yield_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each farmed asset's total APR moved from one stored batch to the next."""
    return history.yield_deltas(FactStore.load(spark, tables_dir, tables=["asset_yields"]))


def apy_quantiles_by_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and high percentiles of APY per chain over all history."""
    return history.apy_quantiles_by_chain(unified_yield_history(spark, tables_dir))


def parse_text_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site metrics stored as text (percentages with separators) read as decimals."""
    return history.parse_text_metrics(read_table(prepare(spark), tables_dir, "site_metrics"))


def fee_apr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fee APR of every stored farmed-asset row, recomputed from its TVL and 24-hour volume."""
    return history.stored_fee_apr(read_table(prepare(spark), tables_dir, "asset_yields"))


def normalize_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD prices per asset and batch from raw swap-router amounts."""
    return quotes.normalize_quotes(read_table(prepare(spark), tables_dir, "raw_quotes"))


def read_asset_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The asset registry as the collectors read it: one row per line, 'N/A' as a missing symbol."""
    return registry.read_asset_registry(registry.load_registry(prepare(spark), tables_dir))


def registry_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry ids listed twice and symbols shared by several ids, which make lookups ambiguous."""
    return registry.registry_conflicts(registry.load_registry(prepare(spark), tables_dir))


def last_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger feed, the hash of its highest batch: the seed for change detection."""
    return quality.last_fingerprint(read_ledger(prepare(spark), tables_dir))


def unchanged_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger batches whose hash equals the previous batch's: redundant writes in history."""
    return quality.unchanged_batches(read_ledger(prepare(spark), tables_dir))


def ledger_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose fact rows and ledger rows disagree (uncommitted facts, empty commits)."""
    prepare(spark)
    facts = {name: read_table(spark, tables_dir, name) for name in FACT_TABLES}
    return quality.ledger_mismatches(facts, read_ledger(spark, tables_dir))


def repeated_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a retried write stored twice, per fact table and batch."""
    prepare(spark)
    return quality.repeated_fact_rows({name: read_table(spark, tables_dir, name) for name in FACT_TABLES})


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pool rows, read as written (any schema version), in the current pool schema."""
    prepare(spark)
    rows = spark.read.parquet(table_path(tables_dir, "pool_metrics"))
    return conform(rows, T.StructType.fromDDL(TABLE_DDL["pool_metrics"]))


def deposit_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What 100 USD in each farmed asset became, from price change and accrued yield."""
    store = FactStore.load(spark, tables_dir, tables=["asset_yields", "asset_prices"])
    return returns.deposit_growth(store.committed("asset_yields"), store.committed("asset_prices"))


def price_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the stored prices of any two assets move together."""
    return markets.price_correlations(FactStore.load(spark, tables_dir, tables=["asset_prices"]).committed("asset_prices"))
