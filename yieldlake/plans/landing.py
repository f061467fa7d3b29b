"""Jobs over the landing table of raw replies: reply selection, decoding and quality checks.

Each takes the folder of stored tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldlake.operators import decode, landing
from yieldlake.session import prepare
from yieldlake.sources.tables import read_table


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "payloads")


def current_replies(spark, tables_dir):
    """The reply that counts per feed, key and batch, with the number of copies landed."""
    return landing.current_replies(_payloads(spark, tables_dir))


def read_payloads(spark, tables_dir):
    """Every landed reply with the kind of JSON its body holds (object, array, scalar, empty, bad)."""
    return landing.read_payloads(_payloads(spark, tables_dir))


def feed_freshness(spark, tables_dir, as_of=None, max_age_seconds: int = 7200):
    """Per landing feed: last good fetch, its age at ``as_of`` and whether it is recent enough."""
    return landing.feed_freshness(_payloads(spark, tables_dir), as_of, max_age_seconds)


def landing_lag_quantiles(spark, tables_dir):
    """Per feed: how late replies land (count, max and approximate quantiles), to size stream waits."""
    return landing.landing_lag_quantiles(_payloads(spark, tables_dir))


def flatten_site(spark, tables_dir):
    """Site replies spread into long (batch, asset, metric, value) rows."""
    return decode.flatten_site(_payloads(spark, tables_dir))


def null_non_finite(spark, tables_dir):
    """Site values with non-finite numbers and their textual tokens turned into NULL before storage."""
    return decode.null_non_finite(_payloads(spark, tables_dir))


def infer_numeric_columns(spark, tables_dir):
    """Per site batch and metric: whether every value reads as a plain decimal number."""
    return decode.infer_numeric_columns(decode.null_non_finite(_payloads(spark, tables_dir)))


def explode_staking(spark, tables_dir):
    """One typed row per staking asset of each reply; absent keys defaulted, JSON nulls kept."""
    return decode.explode_staking(_payloads(spark, tables_dir))


def decode_pool_aprs(spark, tables_dir):
    """Pool APRs of each successful pool APR reply."""
    return decode.decode_pool_aprs(_payloads(spark, tables_dir))


def decode_farming_aprs(spark, tables_dir):
    """Farming APRs and reward tokens of each pool, from replies with code 200."""
    return decode.decode_farming_aprs(_payloads(spark, tables_dir))


def flatten_pools(spark, tables_dir):
    """One typed row per pool of each pools reply, with the number of hour buckets."""
    return decode.flatten_pools(_payloads(spark, tables_dir))


def lookback_24h(spark, tables_dir):
    """Per pool and batch, the hour bucket between 25 and 23 hours back."""
    return decode.lookback_24h(decode.last_item_per_pool(decode.pool_items(_payloads(spark, tables_dir))))


def pool_24h_deltas(spark, tables_dir):
    """Per pool and batch, 24-hour volume and fees as current totals minus the lookback bucket."""
    return decode.pool_24h_deltas(decode.last_item_per_pool(decode.pool_items(_payloads(spark, tables_dir))))


def decode_farm_aprs(spark, tables_dir):
    """Farm APR entries per asset, with the calculator's error when it reported one."""
    return decode.decode_farm_aprs(_payloads(spark, tables_dir))


def farm_apr_quarantine(spark, tables_dir):
    """Farm APR entries the collector cannot use, with the reason, set aside instead of failing the batch."""
    return decode.farm_apr_quarantine(_payloads(spark, tables_dir))


def decode_tvl(spark, tables_dir):
    """TVL of each farmed asset per batch from its keyed reply, 0 when missing."""
    return decode.decode_tvl(_payloads(spark, tables_dir))


def decode_latest_volume(spark, tables_dir):
    """Latest volume of each farmed asset per batch (last list item), 0 when missing."""
    return decode.decode_latest_volume(_payloads(spark, tables_dir))


def decode_price_quotes(spark, tables_dir):
    """One row per quoted asset of each price reply, keeping the raw price text for validation."""
    return decode.decode_price_quotes(_payloads(spark, tables_dir))


def validate_required_keys(spark, tables_dir):
    """Per price batch: whether the quote list is a list of objects holding assetId and price."""
    return decode.validate_required_keys(_payloads(spark, tables_dir))


def validate_non_negative(spark, tables_dir):
    """Per price batch: the number of negative or unreadable prices; one fails the batch."""
    return decode.validate_non_negative(_payloads(spark, tables_dir))


def top_pools_by_fees(spark, tables_dir, n: int = 10):
    """Per moonbeam batch, the ``n`` pools that earned the most fees over the last 24 hours."""
    return decode.top_pools_by_fees(
        decode.pool_24h_deltas(decode.last_item_per_pool(decode.pool_items(_payloads(spark, tables_dir)))), n
    )


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outage of every feed: its first run, how many it cost, and the run that ended it."""
    return landing.feed_outages(_payloads(spark, tables_dir))
