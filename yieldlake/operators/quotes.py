"""Prices from swap-router quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUOTE_ASSET = "10"
USD_SCALE = 1_000_000.0


def normalize_quotes(raw_quotes: DataFrame, quote_asset: str = QUOTE_ASSET, scale: float = USD_SCALE) -> DataFrame:
    """USD prices per asset and batch from raw router amounts.

    The quote asset itself is pinned to 1.0 whatever its amount.  Other
    assets drop null, NaN, zero and negative amounts; price = amount / scale.
    The last kept row (by row_seq) of an asset in a batch wins.
    """
    amount = F.col("amount_out")
    is_quote = F.col("asset_id") == quote_asset
    kept = raw_quotes.filter(is_quote | (amount.isNotNull() & ~F.isnan(amount) & (amount > 0)))
    price = F.when(is_quote, F.lit(1.0)).otherwise(amount / F.lit(scale))
    return kept.groupBy("batch_id", "asset_id").agg(F.max_by(price, F.col("row_seq")).alias("price"))
