"""Views over the full history of the fact tables: trends, summaries, candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.numbers import effective_apy, fee_apr, text_to_decimal38
from yieldlake.operators import unify
from yieldlake.operators.latest import yield_rows
from yieldlake.sources.tables import FactStore


def unified_yield_history(store: FactStore) -> DataFrame:
    """Every committed row of the three chains in the unified layout, without prices."""
    parts = [
        unify.unify_asset_yields(store.committed("asset_yields")),
        unify.unify_pools(store.committed("pool_metrics")),
        unify.unify_site_yields(yield_rows(store.committed("site_metrics"))),
    ]
    return unify.union_sources(parts).select(*unify.HISTORY_COLUMNS)


def daily_yield_summary(store: FactStore) -> DataFrame:
    """Per chain, item and UTC day: samples and the lowest, average and highest APY.

    Committed rows, exact repeats once.  Stored rows that share
    (batch_id, row_seq) are copies of one write, so removing repeats from the
    few columns used (a hash aggregate) equals removing them from whole rows.
    Days without a non-null APY give no row.
    """
    keys = ["batch_id", "row_seq"]
    farm = store.committed("asset_yields").select(
        *keys, F.lit("hydration").alias("chain"), F.col("asset_id").alias("item"),
        F.col("total_apr").alias("apy"), "created_at",
    ).distinct()
    pools = store.committed("pool_metrics").select(
        *keys, F.lit("moonbeam").alias("chain"), F.col("pool_id").alias("item"),
        F.col("final_apr").alias("apy"), "created_at",
    ).distinct()
    site = yield_rows(store.committed("site_metrics")).select(
        *keys, F.lit("bifrost").alias("chain"), F.lower("Asset").alias("item"),
        effective_apy(F.col("apy"), F.col("apyBase"), F.col("apyReward")).cast("double").alias("apy"),
        "created_at",
    ).distinct()
    rows = farm.unionByName(pools).unionByName(site).filter(F.col("apy").isNotNull())
    return rows.groupBy("chain", "item", F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("samples"),
        F.min("apy").alias("min_apy"),
        F.avg("apy").alias("avg_apy"),
        F.max("apy").alias("max_apy"),
    )


def hourly_price_candles(store: FactStore) -> DataFrame:
    """Hourly open, high, low and close price per asset from the stored price batches.

    The hour is the batch id (epoch seconds of collection) truncated to the
    hour.  Within a batch the last row of an asset gives its price.
    """
    rows = store.committed("asset_prices").filter(F.col("price_usdt").isNotNull())
    per_batch = rows.groupBy("asset_id", "batch_id").agg(F.max_by("price_usdt", "row_seq").alias("price"))
    hour = F.timestamp_seconds(F.col("batch_id") - F.pmod(F.col("batch_id"), F.lit(3600)))
    return per_batch.groupBy("asset_id", hour.alias("hour_start")).agg(
        F.min_by("price", "batch_id").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "batch_id").alias("close"),
        F.count("*").alias("samples"),
    ).select("asset_id", "hour_start", "open", "high", "low", "close", "samples")


def yield_deltas(store: FactStore) -> DataFrame:
    """How each farmed asset's total APR moved from one stored batch to the next.

    The window is partitioned by asset, so each asset's series is ordered
    within one task; an asset's history is one row per batch, small next to
    the whole table.
    """
    rows = store.committed("asset_yields")
    per_batch = rows.groupBy("asset_id", "batch_id").agg(F.max_by("total_apr", "row_seq").alias("total_apr"))
    order = Window.partitionBy("asset_id").orderBy("batch_id")
    with_prev = per_batch.select(
        "asset_id", "batch_id", "total_apr",
        F.lag("batch_id").over(order).alias("prev_batch_id"),
        F.lag("total_apr").over(order).alias("prev_total_apr"),
    )
    return with_prev.filter(F.col("prev_batch_id").isNotNull()).select(
        "asset_id", "batch_id", "prev_batch_id", "total_apr",
        (F.col("total_apr") - F.col("prev_total_apr")).alias("delta_total_apr"),
    )


def apy_quantiles_by_chain(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 0.5, 0.9, 0.99 quantiles of APY per chain.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so
    a chain of any size is summarized without sorting it; relative rank error
    is at most 1/accuracy.
    """
    rows = history.filter(F.col("apy").isNotNull()).select("chain", F.col("apy").cast("double").alias("apy"))
    q = F.percentile_approx("apy", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("chain").agg(F.count("*").alias("n"), q.alias("q")).select(
        "chain", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def parse_text_metrics(site: DataFrame) -> DataFrame:
    """Site metrics stored as text (percentages with separators) as decimals."""
    return site.select("batch_id", "row_seq", "mev_7day_apy", "gasFeeApy").distinct().select(
        "batch_id", "row_seq",
        text_to_decimal38(F.col("mev_7day_apy")).alias("mev_7day_apy"),
        text_to_decimal38(F.col("gasFeeApy")).alias("gas_fee_apy"),
    )


def stored_fee_apr(asset_yields: DataFrame, fee_rate: float = 0.0025) -> DataFrame:
    """The fee APR of every stored farmed-asset row, unrounded."""
    rows = asset_yields.select("batch_id", "row_seq", "asset_id", "tvl_usd", "volume_usd").distinct()
    return rows.select(
        "batch_id", "row_seq", "asset_id",
        fee_apr(F.col("tvl_usd"), F.col("volume_usd"), fee_rate).alias("fee_apr"),
    )
