"""Names shared by the jobs: fact tables, collectors, feeds and chains."""

from __future__ import annotations

from pyspark.sql import types as T

# Fact table -> ledger feed of the collector that writes it.
FACT_FEED = {
    "site_metrics": "bifrost",
    "staking_assets": "bifrost",
    "asset_yields": "hydration",
    "asset_prices": "hydration_price",
    "pool_metrics": "moonbeam",
}
FACT_TABLES = list(FACT_FEED)

# Ledger feed -> chain it describes.
FEED_CHAIN = {
    "bifrost": "bifrost",
    "hydration": "hydration",
    "hydration_price": "hydration",
    "moonbeam": "moonbeam",
}

# Snapshot feeds and the fact table that stands for each.
SNAPSHOT_FEEDS = [
    ("bifrost", "site_metrics"),
    ("moonbeam", "pool_metrics"),
    ("hydration", "asset_yields"),
    ("hydration_price", "asset_prices"),
]

# The nine landing feeds, grouped by collector.
COLLECTOR_FEEDS = {
    "bifrost": ["site", "staking"],
    "hydration": ["farm_apr", "tvl", "volume"],
    "hydration_price": ["quotes"],
    "moonbeam": ["pool_apr", "farming_apr", "pools"],
}
LANDING_FEEDS = [f for feeds in COLLECTOR_FEEDS.values() for f in feeds]

# Site-wide names of the site reply that are not assets.
SITE_WIDE_NAMES = ["tvl", "addresses", "revenue", "bncprice"]

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Replies to paged requests, which name the page beside the key.
PAGED_LANDING_SCHEMA = T.StructType([*LANDING_SCHEMA[:2], T.StructField("page", T.IntegerType()), *LANDING_SCHEMA[2:]])

SITE_INT_COLUMNS = [
    "holders", "exited_node", "exited_not_transferred_node", "exiting_online_node",
    "online_node", "slash_num", "total_node",
]
SITE_DECIMAL_COLUMNS = [
    "tvl", "tvm", "apy", "apyBase", "apyReward", "totalIssuance", "annualized_income",
    "bifrost_staking_7day_apy", "daily_reward", "liq", "gas_fee_income", "mev_apy",
    "mev_income", "slash_balance", "staking_apy", "staking_income", "total_apy",
    "total_balance", "total_effective_balance", "total_reward", "total_withdrawals",
    "stakingApy", "stakingIncome", "mevApy", "mevIncome", "gasFeeIncome", "totalApy",
    "totalIncome", "baseApy", "farmingAPY", "veth2TVS", "apyMev", "apyGas",
]
SITE_STRING_COLUMNS = ["holdersList", "id", "mev_7day_apy", "gasFeeApy"]

STAKING_TEXT_KEYS = ["contractAddress", "symbol", "slug", "baseSlug"]
STAKING_INT_KEYS = ["unstakingTime", "users"]
STAKING_NUMBER_KEYS = ["apr", "fee", "price", "exchangeRatio", "supply"]
# Defaults the staking collector writes for an absent key.
STAKING_DEFAULTS = {"fee": 10.0, "exchangeRatio": 1.0}


def _ddl(*parts: str) -> str:
    return ", ".join(parts)


_FACT_HEAD = "batch_id BIGINT, row_seq INT, created_at TIMESTAMP"

# Column types of every stored table, as the collectors and writers produce them.
TABLE_DDL = {
    "asset_registry": "asset_id BIGINT, symbol STRING, line_no INT",
    "payloads": "feed STRING, key STRING, batch_id BIGINT, fetched_at TIMESTAMP, landed_at TIMESTAMP, status INT, body STRING",
    "pool_positions": _ddl(
        "batch_id BIGINT, pool_id STRING, position_id STRING, tick_lower INT, tick_upper INT",
        "liquidity STRING, pool_tick INT, pool_sqrt_price STRING, token0_decimals INT, token1_decimals INT",
        "fetched_at TIMESTAMP",
    ),
    "raw_quotes": "batch_id BIGINT, asset_id STRING, amount_out DOUBLE, row_seq INT",
    "site_metrics": _ddl(
        _FACT_HEAD,
        "Asset STRING, Value DECIMAL(20,3), holdersList STRING, id STRING, mev_7day_apy STRING",
        "gasFeeApy STRING, created TIMESTAMP",
        *[f"{c} INT" for c in SITE_INT_COLUMNS],
        *[f"{c} DECIMAL(20,6)" for c in SITE_DECIMAL_COLUMNS],
        "extras STRING, batch_date DATE",
    ),
    "staking_assets": _ddl(
        _FACT_HEAD,
        "contractAddress STRING, symbol STRING, slug STRING, baseSlug STRING, unstakingTime INT, users INT",
        *[f"{c} DECIMAL(20,6)" for c in STAKING_NUMBER_KEYS],
        "batch_date DATE",
    ),
    "asset_yields": _ddl(
        _FACT_HEAD,
        "asset_id STRING, symbol STRING, farm_apr DOUBLE, pool_apr DOUBLE, total_apr DOUBLE",
        "tvl_usd DOUBLE, volume_usd DOUBLE, timestamp TIMESTAMP, batch_date DATE",
    ),
    "asset_prices": _ddl(_FACT_HEAD, "asset_id STRING, symbol STRING, price_usdt DOUBLE, batch_date DATE"),
    "pool_metrics": _ddl(
        _FACT_HEAD,
        "pool_id STRING, token0_id STRING, token0_symbol STRING, token0_name STRING, token0_decimals INT",
        "token1_id STRING, token1_symbol STRING, token1_name STRING, token1_decimals INT",
        "liquidity DOUBLE, sqrt_price DOUBLE, tick INT, volume_usd_current DOUBLE, volume_usd_24h_ago DOUBLE",
        "volume_usd_24h DOUBLE, fees_usd_current DOUBLE, fees_usd_24h_ago DOUBLE, fees_usd_24h DOUBLE",
        "tx_count BIGINT, amount_token0 DOUBLE, amount_token1 DOUBLE, pools_apr DOUBLE, farming_apr DOUBLE",
        "final_apr DOUBLE, token_rewards STRING, timestamp TIMESTAMP, batch_date DATE",
    ),
    "paged_payloads": (
        "feed STRING, key STRING, page INT, batch_id BIGINT, fetched_at TIMESTAMP, landed_at TIMESTAMP, status INT, body STRING"
    ),
    "token_prices": "batch_id BIGINT, row_seq INT, token_id STRING, price_usd DOUBLE",
    "batch_prints": "table_name STRING, batch_id BIGINT, rows BIGINT, sum1 DECIMAL(38,0), sum2 DECIMAL(38,0), recorded_at TIMESTAMP",
    "batch_ledger": "feed STRING, batch_id BIGINT, chain STRING, status STRING, data_hash STRING, created_at TIMESTAMP",
}
