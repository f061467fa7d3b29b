"""Cross-chain and listing monitors built on the current views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlake.operators.latest import latest_price_per_symbol, yield_rows
from yieldlake.sources.tables import FactStore

# Fact table -> (column naming one listed item in it, whether it matches ignoring case).
LISTED_ITEMS = {
    "site_metrics": ("Asset", True),
    "staking_assets": ("symbol", True),
    "asset_yields": ("asset_id", False),
    "asset_prices": ("asset_id", False),
    "pool_metrics": ("pool_id", False),
}


def yield_spread_by_symbol(unified: DataFrame) -> DataFrame:
    """Per asset symbol, how far current APYs differ between the asset chains.

    Uses the asset rows (staking site and farmed assets; pools are pairs).
    Columns: symbol_key, chains, rows, min_apy, max_apy, spread, best_chain
    (the chain of the highest APY, ties to the chain name first in order).
    """
    rows = unified.filter(F.col("chain").isin("bifrost", "hydration") & F.col("apy").isNotNull())
    keyed = rows.withColumn("symbol_key", F.lower(F.get_json_object("symbol", "$.symbol"))).filter(
        F.col("symbol_key").isNotNull()
    )
    return keyed.groupBy("symbol_key").agg(
        F.countDistinct("chain").alias("chains"),
        F.count("*").alias("rows"),
        F.min("apy").alias("min_apy"),
        F.max("apy").alias("max_apy"),
        (F.max("apy") - F.min("apy")).alias("spread"),
        F.min_by("chain", F.struct((-F.col("apy")).alias("a"), F.col("chain").alias("c"))).alias("best_chain"),
    )


def _batches(store: FactStore, name: str) -> DataFrame:
    return store.committed(name).groupBy("batch_id").agg(F.max("created_at").alias("created_at"))


def stale_listings(store: FactStore) -> DataFrame:
    """Items of each fact table present in its previous committed batch but not in the latest.

    The batch order is by write time, ties to the greater batch id.  Columns:
    table_name, item, previous_batch_id, latest_batch_id.
    """
    parts = []
    for name, (column, fold_case) in LISTED_ITEMS.items():
        item = F.lower(column) if fold_case else F.col(column)
        batches = _batches(store, name)
        latest = batches.agg(F.max(F.struct("created_at", "batch_id")).alias("w")).select(
            F.col("w.batch_id").alias("latest_batch_id"), F.col("w").alias("latest_key")
        )
        previous = (
            batches.crossJoin(F.broadcast(latest))
            .filter(F.struct("created_at", "batch_id") < F.col("latest_key"))
            .agg(F.max(F.struct("created_at", "batch_id")).alias("p"), F.first("latest_batch_id").alias("latest_batch_id"))
            .select(F.col("p.batch_id").alias("previous_batch_id"), "latest_batch_id")
            .filter(F.col("previous_batch_id").isNotNull())
        )
        rows = store.committed(name)
        if name == "site_metrics":
            rows = yield_rows(rows)
        items = rows.select("batch_id", item.alias("item")).filter(F.col("item").isNotNull()).distinct()
        before = items.join(F.broadcast(previous), items["batch_id"] == previous["previous_batch_id"], "left_semi")
        now = items.join(F.broadcast(latest.select("latest_batch_id")), items["batch_id"] == F.col("latest_batch_id"), "left_semi")
        gone = before.select("item").join(now.select("item"), "item", "left_anti")
        parts.append(
            gone.crossJoin(F.broadcast(previous)).select(
                F.lit(name).alias("table_name"), "item", "previous_batch_id", "latest_batch_id"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def price_source_divergence(store: FactStore) -> DataFrame:
    """Per symbol priced by both sources: latest quote price vs newest staking price.

    The quote side is the latest committed price batch (last row per symbol);
    the staking side is the newest non-null staking price per symbol.  Both
    sides hold one row per symbol.  Columns: symbol_key, quote_price,
    staking_price, abs_diff, rel_diff (relative to the staking price, NULL
    when it is 0), quote_batch_id, staking_batch_id.
    """
    quotes = store.latest_rows("asset_prices").filter(
        F.col("price_usdt").isNotNull() & F.col("symbol").isNotNull() & (F.col("symbol") != "")
    )
    quote_side = quotes.groupBy(F.lower("symbol").alias("symbol_key")).agg(
        F.max_by("price_usdt", "row_seq").alias("quote_price"), F.max("batch_id").alias("quote_batch_id")
    )
    staking_side = latest_price_per_symbol(store).select(
        "symbol_key", F.col("price").cast("double").alias("staking_price"), F.col("batch_id").alias("staking_batch_id")
    )
    both = quote_side.join(staking_side, "symbol_key")
    diff = F.abs(F.col("quote_price") - F.col("staking_price"))
    return both.select(
        "symbol_key", "quote_price", "staking_price", diff.alias("abs_diff"),
        F.when(F.col("staking_price") != 0, diff / F.abs(F.col("staking_price"))).alias("rel_diff"),
        "quote_batch_id", "staking_batch_id",
    )
