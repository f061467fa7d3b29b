"""'Latest' views over the fact tables.

"Latest" has three meanings here, all by write time (``created_at``) with
ties going to the greater ``batch_id`` -- never simply the highest batch id,
since collector clocks skew:

* per table: the latest committed batch of a fact table;
* per key: the newest row of every symbol or asset over all history;
* common: the newest batch present in two tables at once.

Per-key winners are computed with a grouped max over a struct instead of a
window, so a hot key is reduced map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlake.schemas import FACT_TABLES, SITE_WIDE_NAMES, SNAPSHOT_FEEDS
from yieldlake.sources.tables import FactStore


def latest_batch(store: FactStore, tables=FACT_TABLES) -> DataFrame:
    """One row per fact table with committed rows: table_name, batch_id, created_at."""
    parts = [
        store.latest_batch(name).select(F.lit(name).alias("table_name"), "batch_id", "created_at")
        for name in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_heads(store: FactStore) -> DataFrame:
    """Latest batch and time of the four snapshot feeds, and the newest of those times.

    Columns: feed, batch_id, created_at, combined_created_at.  A feed with no
    committed rows keeps its row with NULLs.
    """
    spark = store.ledger.sparkSession
    feeds = spark.createDataFrame(
        [(feed, table) for feed, table in SNAPSHOT_FEEDS], "feed string, table_name string"
    )
    heads = feeds.join(
        F.broadcast(latest_batch(store, [t for _, t in SNAPSHOT_FEEDS])), "table_name", "left"
    )
    combined = heads.agg(F.max("created_at").alias("combined_created_at"))
    return heads.crossJoin(F.broadcast(combined)).select(
        "feed", "batch_id", "created_at", "combined_created_at"
    )


def latest_price_per_symbol(store: FactStore) -> DataFrame:
    """Newest non-null staking price of every symbol over all history.

    Symbols match case-insensitively.  Winner: greatest created_at, then
    batch_id, then the smallest row_seq.  Columns: symbol_key, symbol, price,
    batch_id, created_at.
    """
    rows = store.committed("staking_assets").filter(
        F.col("price").isNotNull() & F.col("symbol").isNotNull() & (F.col("symbol") != "")
    )
    best = rows.groupBy(F.lower("symbol").alias("symbol_key")).agg(
        F.max(
            F.struct(
                "created_at", "batch_id", (-F.col("row_seq")).alias("neg_seq"), "symbol", "price"
            )
        ).alias("w")
    )
    return best.select(
        "symbol_key",
        F.col("w.symbol").alias("symbol"),
        F.col("w.price").alias("price"),
        F.col("w.batch_id").alias("batch_id"),
        F.col("w.created_at").alias("created_at"),
    )


def yield_rows(site: DataFrame) -> DataFrame:
    """Site rows that describe an asset's yield.

    The asset is named, is not one of the site-wide names, and has at least
    one of the three APYs.
    """
    return site.filter(
        F.col("Asset").isNotNull()
        & ~F.lower(F.col("Asset")).isin(SITE_WIDE_NAMES)
        & F.coalesce("apy", "apyBase", "apyReward").isNotNull()
    )


def latest_yield_per_asset(store: FactStore) -> DataFrame:
    """Newest yield row of every staking asset over all history.

    Per lower(Asset), every row with the greatest (created_at, batch_id) is
    kept, so true ties survive; exact repeated rows count once.  The newest
    moment per asset is a small aggregate that is joined back to the rows.
    """
    rows = yield_rows(store.committed("site_metrics")).withColumn("asset_key", F.lower("Asset"))
    newest = rows.groupBy("asset_key").agg(F.max(F.struct("created_at", "batch_id")).alias("w")).select(
        "asset_key", F.col("w.created_at").alias("created_at"), F.col("w.batch_id").alias("batch_id")
    )
    winners = rows.join(newest, ["asset_key", "created_at", "batch_id"], "left_semi")
    return winners.select(
        "batch_id", "row_seq", "Asset", "tvl", "apy", "apyBase", "apyReward", "created_at"
    ).distinct()


def price_book(store: FactStore) -> DataFrame:
    """Current price per lower-case symbol.

    Primary: the latest price batch (last row per symbol wins).  Fallback:
    the newest staking price for symbols the price batch lacks, a price of 0
    included.  Columns: symbol_key, price (double), origin.
    """
    primary_rows = store.latest_rows("asset_prices").filter(
        F.col("price_usdt").isNotNull() & F.col("symbol").isNotNull() & (F.col("symbol") != "")
    )
    primary = primary_rows.groupBy(F.lower("symbol").alias("symbol_key")).agg(
        F.max_by("price_usdt", "row_seq").alias("price")
    ).select("symbol_key", "price", F.lit("primary").alias("origin"))
    fallback = (
        latest_price_per_symbol(store)
        .join(primary.select("symbol_key"), "symbol_key", "left_anti")
        .select("symbol_key", F.col("price").cast("double").alias("price"), F.lit("fallback").alias("origin"))
    )
    return primary.unionByName(fallback)


def site_with_staking_price(store: FactStore) -> DataFrame:
    """Site rows of the newest batch present in both site and staking tables,
    each with the staking price of its asset.

    Columns: batch_id, row_seq, Asset, tvl, apy, apyBase, apyReward, price.
    """
    site = store.committed("site_metrics")
    staking = store.committed("staking_assets")
    both = site.join(staking.select("batch_id"), "batch_id", "left_semi")
    chosen = both.agg(F.max(F.struct("created_at", "batch_id")).alias("w")).select(
        F.col("w.batch_id").alias("batch_id")
    ).filter(F.col("batch_id").isNotNull())
    site_rows = site.join(F.broadcast(chosen), "batch_id", "left_semi")
    stake_rows = staking.join(F.broadcast(chosen), "batch_id", "left_semi").select(
        F.col("batch_id").alias("s_batch_id"), F.lower("symbol").alias("s_key"), F.col("price")
    )
    joined = site_rows.join(
        stake_rows,
        (site_rows["batch_id"] == stake_rows["s_batch_id"]) & (F.lower(site_rows["Asset"]) == stake_rows["s_key"]),
        "left",
    )
    return joined.select("batch_id", "row_seq", "Asset", "tvl", "apy", "apyBase", "apyReward", "price")


def cross_protocol_yields(store: FactStore) -> DataFrame:
    """Latest site yields matched with the latest farmed-asset yields of the same symbol.

    Each side uses its own latest batch; inner join on symbol ignoring case,
    so repeats on either side multiply.
    """
    site = store.latest_rows("site_metrics").select(
        "Asset",
        F.lower("Asset").alias("k"),
        *[F.col(c).alias(f"Bifrost_{c}") for c in ["tvl", "apy", "apyBase", "apyReward"]],
    )
    farm = store.latest_rows("asset_yields").select(
        F.lower("symbol").alias("k"),
        *[
            F.col(c).alias(f"Hydration_{c}")
            for c in ["asset_id", "symbol", "farm_apr", "pool_apr", "total_apr", "tvl_usd", "volume_usd"]
        ],
    )
    return site.join(farm, "k", "inner").drop("k")

