"""Jobs over liquidity positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldlake.operators import ingest, markets, pools, returns
from yieldlake.session import prepare
from yieldlake.sources.tables import FactStore, read_table


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "pool_positions")


def position_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token amounts of every active position at its pool's current price."""
    return pools.position_amounts_table(_positions(spark, tables_dir))


def pool_reserves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token reserves of every pool in every batch, summed over all active positions."""
    return pools.pool_reserves(_positions(spark, tables_dir))


def position_range_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pool and batch, active positions below, inside and above the current price."""
    return pools.position_range_status(_positions(spark, tables_dir))


def approx_distinct_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct positions each pool has ever had."""
    return pools.approx_distinct_positions(_positions(spark, tables_dir))


def pool_reserve_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One closing reserve per pool and day, from the day's last batch that saw the pool."""
    return pools.pool_reserve_daily(pool_reserves(spark, tables_dir))


def impermanent_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the providers of each pool lost to price moves, against holding their tokens."""
    return returns.impermanent_loss(_positions(spark, tables_dir))


def liquidity_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens added to and withdrawn from every pool between one run and the next."""
    return returns.liquidity_flows(_positions(spark, tables_dir))


def pool_fee_apr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee APR of every stored pool row from its 24-hour fees and its reserves in USD."""
    metrics, prices = (read_table(prepare(spark), tables_dir, name) for name in ("pool_metrics", "token_prices"))
    return returns.pool_fee_apr(metrics, prices)


def pool_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What can be bought from every pool before its price moves by 1, 2, 5 or 10 percent either way."""
    return pools.pool_depth(_positions(spark, tables_dir))


def lp_net_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pool, whether the yield paid to providers made up for what they lost to price moves."""
    positions = _positions(spark, tables_dir)
    rows = ingest.pool_rows(read_table(spark, tables_dir, "payloads"), positions)
    return returns.lp_net_return(positions, rows.withColumnRenamed("final_apr", "apr"))


def stored_24h_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pool's 24-hour volume, fees and trades from the stored totals, and how far the reported volume is off."""
    return markets.stored_24h_changes(FactStore.load(spark, tables_dir, tables=["pool_metrics"]).committed("pool_metrics"))


def fill_token_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD prices of pool tokens in every run, through pools where there is no quote."""
    return markets.fill_token_prices(*[read_table(prepare(spark), tables_dir, name) for name in ("pool_metrics", "token_prices")])
