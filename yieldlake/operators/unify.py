"""Projection of every chain's yields into one unified layout.

Unified columns: source, chain, symbol (JSON text), farm_apy, pool_apy, apy,
tvl, volume, tx, price, batch_id, created_at.  Numbers are decimal(38,18),
converted from their shortest decimal text; a value out of range becomes NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlake.functions.numbers import effective_apy, to_decimal38
from yieldlake.functions.text import strict_json

NUMBER_COLUMNS = ["farm_apy", "pool_apy", "apy", "tvl", "volume"]
UNIFIED_COLUMNS = [
    "source", "chain", "symbol", "farm_apy", "pool_apy", "apy", "tvl", "volume", "tx",
    "price", "batch_id", "created_at",
]
HISTORY_COLUMNS = [c for c in UNIFIED_COLUMNS if c != "price"]


def _nothing(type_name: str):
    return F.lit(None).cast(type_name)


def unify_asset_yields(rows: DataFrame) -> DataFrame:
    """Farmed-asset rows (asset_yields) in the unified layout, with a price key."""
    symbol = F.col("symbol")
    return rows.select(
        F.lit("hydration_data").alias("source"),
        F.lit("hydration").alias("chain"),
        F.when(symbol.isNull(), _nothing("string")).otherwise(F.to_json(F.struct(symbol.alias("symbol")))).alias("symbol"),
        F.lower(symbol).alias("price_key"),
        F.col("farm_apr").alias("farm_apy"),
        F.col("pool_apr").alias("pool_apy"),
        F.col("total_apr").alias("apy"),
        F.col("tvl_usd").alias("tvl"),
        F.col("volume_usd").alias("volume"),
        _nothing("long").alias("tx"),
        "batch_id",
        "created_at",
    )


def unify_pools(rows: DataFrame) -> DataFrame:
    """Pool rows (pool_metrics) in the unified layout; pools are never priced."""
    return rows.select(
        F.lit("pool_data").alias("source"),
        F.lit("moonbeam").alias("chain"),
        strict_json(F.struct(F.col("token0_symbol").alias("symbol"), F.col("token1_symbol").alias("token1_symbol"))).alias("symbol"),
        _nothing("string").alias("price_key"),
        F.col("farming_apr").alias("farm_apy"),
        F.col("pools_apr").alias("pool_apy"),
        F.col("final_apr").alias("apy"),
        _nothing("double").alias("tvl"),
        F.col("volume_usd_24h").alias("volume"),
        F.col("tx_count").cast("long").alias("tx"),
        "batch_id",
        "created_at",
    )


def unify_site_yields(rows: DataFrame) -> DataFrame:
    """Site yield rows (site_metrics) in the unified layout, with a price key."""
    asset = F.col("Asset")
    return rows.select(
        F.lit("Bifrost_site_table").alias("source"),
        F.lit("bifrost").alias("chain"),
        F.when(asset.isNull() | (asset == ""), _nothing("string")).otherwise(F.to_json(F.struct(asset.alias("symbol")))).alias("symbol"),
        F.lower(asset).alias("price_key"),
        F.col("apyReward").alias("farm_apy"),
        F.col("apyBase").alias("pool_apy"),
        effective_apy(F.col("apy"), F.col("apyBase"), F.col("apyReward")).alias("apy"),
        F.col("tvl").alias("tvl"),
        _nothing("double").alias("volume"),
        _nothing("long").alias("tx"),
        "batch_id",
        "created_at",
    )


def _as_decimals(df: DataFrame) -> DataFrame:
    return df.select(
        *[to_decimal38(F.col(c)).alias(c) if c in NUMBER_COLUMNS else F.col(c) for c in df.columns]
    )


def union_sources(parts: list[DataFrame]) -> DataFrame:
    """Concatenate unified parts, keeping duplicates; an empty part adds nothing."""
    return reduce(DataFrame.unionByName, [_as_decimals(p) for p in parts])


def attach_prices(unified: DataFrame, prices: DataFrame) -> DataFrame:
    """Left lookup of the price book by lower-case symbol; a miss gives NULL.

    The price book has one row per symbol, so it is small; adaptive execution
    broadcasts it when its measured size allows.
    """
    book = prices.select(F.col("symbol_key").alias("price_key"), F.col("price").alias("book_price"))
    return unified.join(book, "price_key", "left").select(
        *[
            to_decimal38(F.col("book_price")).alias("price") if c == "price" else F.col(c)
            for c in UNIFIED_COLUMNS
        ]
    )
