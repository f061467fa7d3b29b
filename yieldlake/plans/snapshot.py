"""The market snapshot: one nested JSON document of the latest data of every feed.

The document holds only the latest batch of each feed, so its size is bounded
by one batch per feed, not by history.  Its five sections are also available
as ordinary DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from yieldlake.functions.cleaning import json_safe
from yieldlake.functions.text import iso_timestamp, strict_json, utc_timestamp
from yieldlake.operators import latest
from yieldlake.schemas import SNAPSHOT_FEEDS
from yieldlake.sources.tables import FactStore

SECTION_FIELDS = {
    "moonbeam_data": ("pool_metrics", [
        "token0_symbol", "amount_token0", "token1_symbol", "amount_token1", "volume_usd_current",
        "volume_usd_24h", "pools_apr", "farming_apr", "final_apr",
    ]),
    "hydration_data": ("asset_yields", ["asset_id", "symbol", "farm_apr", "pool_apr", "total_apr", "tvl_usd", "volume_usd"]),
    "hydration_price_data": ("asset_prices", ["asset_id", "symbol", "price_usdt"]),
}


def snapshot_sections(store: FactStore) -> dict[str, DataFrame]:
    """The five record sets of the snapshot, as ordinary DataFrames."""
    sections = {
        "bifrost_data": latest.site_with_staking_price(store).select(
            "Asset", "tvl", "apy", "apyBase", "apyReward", "price"
        )
    }
    for name, (table, fields) in SECTION_FIELDS.items():
        sections[name] = store.latest_rows(table).select(*fields)
    sections["bifrost_hydration_data"] = latest.cross_protocol_yields(store)
    return sections


def _as_array(df: DataFrame, name: str) -> DataFrame:
    """All rows of a section as one sorted array of JSON-safe records ([] when empty)."""
    record = F.struct(*df.columns)
    record_type = df.select(record.alias("r")).schema["r"].dataType
    return df.agg(F.sort_array(F.collect_list(json_safe(record, record_type))).alias(name))


def market_snapshot_document(store: FactStore) -> DataFrame:
    """One row, one column ``payload``: the 14-key JSON document."""
    heads = latest.feed_heads(store)
    header = heads.agg(
        *[
            c
            for feed, _ in SNAPSHOT_FEEDS
            for c in (
                F.max(F.when(F.col("feed") == feed, F.col("batch_id"))).alias(f"batch_id_{feed}"),
                F.max(F.when(F.col("feed") == feed, F.col("created_at"))).alias(f"created_at_{feed}"),
            )
        ],
        F.max("combined_created_at").alias("combined_created_at"),
    )
    doc = header
    for name, df in snapshot_sections(store).items():
        doc = doc.crossJoin(_as_array(df, name))
    keys = []
    for feed, _ in SNAPSHOT_FEEDS:
        keys += [F.col(f"batch_id_{feed}"), iso_timestamp(F.col(f"created_at_{feed}")).alias(f"created_at_{feed}")]
    keys.append(iso_timestamp(F.col("combined_created_at")).alias("combined_created_at"))
    keys += [F.col(n) for n in ["bifrost_data", "moonbeam_data", "hydration_data", "hydration_price_data", "bifrost_hydration_data"]]
    return doc.select(strict_json(F.struct(*keys)).alias("payload"))


def market_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest data of all four feeds and the cross-chain match as one JSON document."""
    return market_snapshot_document(FactStore.load(spark, tables_dir))


def append_snapshot(snapshot: DataFrame, snapshots_path: str, created_at=None) -> bool:
    """Append the snapshot with its hash unless it equals the last stored one.

    Returns True when a row was written.  The comparison reads one row of
    each side; the document itself never passes through the driver.
    """
    spark = snapshot.sparkSession
    created = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    new = snapshot.select("payload", F.sha2("payload", 256).alias("data_hash"), utc_timestamp(created).alias("created_at"))
    try:
        stored = spark.read.parquet(snapshots_path)
    except AnalysisException:
        stored = None
    last_hash = []
    if stored is not None:
        last = stored.orderBy(F.col("created_at").desc()).select("data_hash").limit(1)
        last_hash = [r.data_hash for r in last.collect()]
    new_hash = new.select("data_hash").first().data_hash
    if last_hash and last_hash[0] == new_hash:
        return False
    new.write.mode("append").parquet(snapshots_path)
    return True
