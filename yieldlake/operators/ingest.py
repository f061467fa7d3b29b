"""Collector jobs: counting replies of one batch to the rows a fact table stores.

Each job takes the landing table (and lookup inputs) and returns, per
batch, what it decided and the rows it would store; the writers in
``yieldlake.sources.sinks`` persist them.  All batches in the input are
handled in one plan, so a backfill and a single hourly run are the same job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlake.functions.numbers import NON_FINITE_TOKENS, fee_apr, parse_number, round2
from yieldlake.functions.text import as_array, as_map, is_json_null, is_nonfinite_number, is_object, vget, vtext
from yieldlake.operators import decode, pools
from yieldlake.operators.fingerprint import canonical_body, digest, flag_changes
from yieldlake.operators.landing import counting_replies
from yieldlake.schemas import (
    SITE_DECIMAL_COLUMNS,
    SITE_INT_COLUMNS,
    SITE_STRING_COLUMNS,
)
from yieldlake.sources.registry import registry_by_id

UNKNOWN_ASSET = "N/A"


def _changes(valid: DataFrame, committed: DataFrame | None) -> DataFrame:
    """(batch_id, changed) of valid batches among each other and those committed earlier."""
    hashes = valid.select("batch_id", "data_hash")
    every = hashes if committed is None else hashes.unionByName(committed.select("batch_id", "data_hash"))
    return flag_changes(every).select("batch_id", "changed")


# --- hydration: farmed-asset yields ----------------------------------------

def asset_yield_rows(payloads: DataFrame, registry: DataFrame, fee_rate: float = 0.0025) -> DataFrame:
    """One yield row per farmed asset and batch with a usable farm APR.

    Columns: batch_id, asset_id, symbol, farm_apr, pool_apr, total_apr,
    tvl_usd, volume_usd.  The registry is a fixed list of a few hundred ids
    and is broadcast.
    """
    farm = decode.decode_farm_aprs_with_kind(payloads, last_usable=False).filter(F.col("farm_apr").isNotNull())
    tvl = decode.decode_tvl(payloads)
    volume = decode.decode_latest_volume(payloads)
    names = F.broadcast(registry_by_id(registry).select("asset_id", "symbol", F.lit(True).alias("known")))
    rows = (
        farm.join(tvl, ["batch_id", "asset_id"], "left")
        .join(volume, ["batch_id", "asset_id"], "left")
        .join(names, "asset_id", "left")
    )
    tvl_usd = F.coalesce("tvl_usd", F.lit(0.0))
    volume_usd = F.coalesce("volume_usd", F.lit(0.0))
    pool_apr = fee_apr(tvl_usd, volume_usd, fee_rate)
    symbol = F.when(F.col("known").isNull(), F.lit(UNKNOWN_ASSET)).otherwise(F.col("symbol"))
    return rows.select(
        "batch_id", "asset_id", symbol.alias("symbol"),
        round2(F.col("farm_apr")).alias("farm_apr"),
        round2(pool_apr).alias("pool_apr"),
        round2(F.col("farm_apr") + pool_apr).alias("total_apr"),
        round2(tvl_usd).alias("tvl_usd"),
        round2(volume_usd).alias("volume_usd"),
    )


# --- hydration_price: validated prices --------------------------------------

def judged_prices(payloads: DataFrame, registry: DataFrame, max_id: int = 30) -> tuple[DataFrame, DataFrame]:
    """Judge every landed price batch by itself, and build its rows.

    Returns ``(judged, rows)``.  judged: batch_id, base ('failed', 'rejected',
    'empty', 'valid'), valid, kept_rows, bad_rows, data_hash.  rows: batch_id,
    asset_id, symbol, price_usdt, line_no, price_ok, bad_price, no_price_key.
    """
    batches = payloads.filter(F.col("feed") == "quotes").select("batch_id").distinct()
    chosen = decode.quote_replies(payloads, arrays_only=True)  # a later error does not undo a good list
    replies = chosen.filter(F.col("items").isNotNull()).select("batch_id")
    items = decode.quote_items(chosen)
    item = F.col("item")
    quoted = items.select(
        "batch_id", "item_no", vtext(item, "$.assetId").alias("asset_id"),
        vget(item, "$.price", "variant").alias("price_v"),
    ).filter(F.col("asset_id").isNotNull())
    last = quoted.groupBy("batch_id", "asset_id").agg(F.max_by("price_v", "item_no").alias("price_v"))
    ids = F.broadcast(registry_by_id(registry, max_id=max_id))
    price_v = F.col("price_v")
    price = parse_number(vtext(price_v))
    joined = last.join(ids, "asset_id").select(
        "batch_id", "asset_id", "symbol", "line_no",
        F.when(price_v.isNull() | is_json_null(price_v), F.lit(None).cast("double")).otherwise(price).alias("price_usdt"),
        (price_v.isNotNull() & decode.is_bad_price(price_v)).alias("bad_price"),
        price_v.isNull().alias("no_price_key"),
    )
    kept = joined.filter(~F.coalesce(F.col("price_usdt") == 0, F.lit(False)))
    kept = kept.withColumn("price_ok", ~(F.col("bad_price") | F.col("no_price_key")))
    content = F.sort_array(
        F.collect_list(F.struct("line_no", "asset_id", "symbol", "price_usdt"))
    )
    per_batch = kept.groupBy("batch_id").agg(
        F.count("*").alias("kept_rows"),
        F.count(F.when(~F.col("price_ok"), 1)).alias("bad_rows"),
        F.sha2(F.to_json(content), 256).alias("data_hash"),
    )
    judged = batches.join(replies.withColumn("parsed", F.lit(True)), "batch_id", "left").join(per_batch, "batch_id", "left")
    base = (
        F.when(F.col("parsed").isNull(), F.lit("failed"))
        .when(F.coalesce(F.col("bad_rows"), F.lit(0)) > 0, F.lit("rejected"))
        .when(F.coalesce(F.col("kept_rows"), F.lit(0)) == 0, F.lit("empty"))
        .otherwise(F.lit("valid"))
    )
    parsed = F.col("parsed").isNotNull()
    judged = judged.withColumn("base", base).select(
        "batch_id", "base", (F.col("base") == "valid").alias("valid"),
        F.when(parsed, F.coalesce("kept_rows", F.lit(0))).otherwise(0).cast("long").alias("kept_rows"),
        F.when(parsed, F.coalesce("bad_rows", F.lit(0))).otherwise(0).cast("long").alias("bad_rows"),
        "data_hash",
    )
    rows = kept.join(replies, "batch_id", "left_semi").select(
        "batch_id", "asset_id", "symbol", "price_usdt", "line_no", "price_ok", "bad_price", "no_price_key"
    )
    return judged, rows


def price_batches(
    payloads: DataFrame, registry: DataFrame, committed: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The outcome of every landed price batch, and the rows of all of them.

    Adds ``outcome`` ('failed', 'rejected', 'empty', 'unchanged', 'stored') to
    what ``judged_prices`` returns.  ``committed`` (batch_id, data_hash) names
    batches stored earlier, to compare the new ones with.
    """
    judged, rows = judged_prices(payloads, registry)
    changes = _changes(judged.filter("valid"), committed)
    outcome = F.when(~F.col("valid"), F.col("base")).when(F.col("changed"), "stored").otherwise("unchanged")
    return judged.join(changes, "batch_id", "left").withColumn("outcome", outcome).drop("base", "changed"), rows


# --- moonbeam: pools ----------------------------------------------------------

def pool_rows(payloads: DataFrame, positions: DataFrame) -> DataFrame:
    """One pool row per moonbeam batch and pool, with APRs, 24-hour deltas and reserves."""
    items = decode.last_item_per_pool(decode.pool_items(payloads)).select("*", *decode.delta_columns())
    apr = decode.decode_pool_aprs(payloads).select(
        "batch_id", "pool_id", F.col("apr").alias("pa"), F.lit(True).alias("pa_listed")
    )
    farming = decode.decode_farming_aprs(payloads).select(
        "batch_id", "pool_id", F.col("apr").alias("fa"), F.col("token_rewards").alias("tr"), F.lit(True).alias("fa_listed")
    )
    reserves = pools.pool_reserves(positions).select(
        "batch_id", F.col("pool_id").alias("pool_key"), "amount_token0", "amount_token1"
    )
    rows = (
        items.join(apr, ["batch_id", "pool_id"], "left")
        .join(farming, ["batch_id", "pool_id"], "left")
        .withColumn("pool_key", F.lower("pool_id"))
        .join(reserves, ["batch_id", "pool_key"], "left")
    )
    # A pool missing from an APR reply (or a failed reply) gets 0; a listed but
    # unreadable value stays NULL.
    pools_apr = F.when(F.col("pa_listed").isNull(), F.lit(0.0)).otherwise(F.col("pa"))
    farming_apr = F.when(F.col("fa_listed").isNull(), F.lit(0.0)).otherwise(F.col("fa"))
    return rows.select(
        "batch_id", "pool_id",
        "token0_id", "token0_symbol", "token0_name", "token0_decimals",
        "token1_id", "token1_symbol", "token1_name", "token1_decimals",
        "liquidity", "sqrt_price", "tick", "tx_count",
        "volume_usd_current", "volume_usd_24h_ago", "volume_usd_24h",
        "fees_usd_current", "fees_usd_24h_ago", "fees_usd_24h",
        F.coalesce("amount_token0", F.lit(0.0)).alias("amount_token0"),
        F.coalesce("amount_token1", F.lit(0.0)).alias("amount_token1"),
        pools_apr.alias("pools_apr"),
        farming_apr.alias("farming_apr"),
        (pools_apr + farming_apr).alias("final_apr"),
        F.coalesce("tr", F.lit("{}")).alias("token_rewards"),
    )


def pool_order(payloads: DataFrame) -> DataFrame:
    """(batch_id, pool_key, item_no): order of pools in each batch's counting pools reply."""
    return decode.pool_items(payloads).select("batch_id", F.lower("pool_id").alias("pool_key"), "item_no")


# --- bifrost: site and staking ------------------------------------------------

def judged_staking(payloads: DataFrame) -> DataFrame:
    """Judge every landed bifrost batch by itself: batch_id, valid, site_rows, staking_rows, data_hash."""
    batches = payloads.filter(F.col("feed").isin("site", "staking")).select("batch_id").distinct()
    replies = counting_replies(payloads, ["site", "staking"])
    v = F.col("v")
    per_feed = replies.select(
        "batch_id", "feed", canonical_body(F.col("body")).alias("canon"),
        F.when(F.col("feed") == "site", F.when(is_object(v), F.size(as_map(v))))
        .otherwise(F.when(is_object(v), F.size(as_array(v, "$.supportedAssets")))).alias("n"),
    )
    pivoted = per_feed.groupBy("batch_id").agg(
        F.max(F.when(F.col("feed") == "site", F.col("canon"))).alias("site_canon"),
        F.max(F.when(F.col("feed") == "staking", F.col("canon"))).alias("staking_canon"),
        F.max(F.when(F.col("feed") == "site", F.col("n"))).alias("site_n"),
        F.max(F.when(F.col("feed") == "staking", F.col("n"))).alias("staking_n"),
    )
    judged = batches.join(pivoted, "batch_id", "left")
    ok = F.col("site_n").isNotNull() & F.col("staking_n").isNotNull()
    judged = judged.withColumn("ok", F.coalesce(ok, F.lit(False))).withColumn(
        "data_hash", F.when(F.col("ok"), digest(F.col("site_canon"), F.col("staking_canon")))
    )
    return judged.select(
        "batch_id", F.col("ok").alias("valid"),
        F.when(F.col("ok"), F.col("site_n")).otherwise(0).cast("int").alias("site_rows"),
        F.when(F.col("ok"), F.col("staking_n")).otherwise(0).cast("int").alias("staking_rows"),
        "data_hash",
    )


def staking_batches(payloads: DataFrame, committed: DataFrame | None = None) -> DataFrame:
    """The ``outcome`` of every landed bifrost batch: 'failed', 'unchanged' or 'stored'.

    ``committed`` (batch_id, data_hash) names batches stored earlier, to
    compare the new ones with.
    """
    judged = judged_staking(payloads)
    changes = _changes(judged.filter("valid"), committed)
    outcome = F.when(~F.col("valid"), "failed").when(F.col("changed"), "stored").otherwise("unchanged")
    return judged.join(changes, "batch_id", "left").withColumn("outcome", outcome).drop("changed")


def _site_metric(value: Column, type_name: str) -> Column:
    text = vtext(value)
    nulled = is_nonfinite_number(value) | text.isin(NON_FINITE_TOKENS) | is_json_null(value)
    if type_name == "string":
        return F.when(~nulled, text)
    number = parse_number(text)
    return F.when(~nulled, number).try_cast(type_name)


def site_rows(payloads: DataFrame) -> DataFrame:
    """site_metrics rows of every counting site reply: one per top-level name.

    Known metric keys become typed columns; non-finite values and their
    textual tokens become NULL; unknown keys are kept as JSON in ``extras``.
    """
    site = counting_replies(payloads, "site")
    names = site.select("batch_id", F.posexplode(as_map(F.col("v"))).alias("row_seq", "Asset", "val"))
    val = F.col("val")
    # The explode of one item keeps the map of metrics; otherwise each column below would build it again.
    once = F.explode(F.array(F.struct(is_object(val).alias("obj"), as_map(val).alias("metrics")))).alias("once")
    names = names.select("*", once)
    obj = F.col("once.obj")
    metrics = F.col("once.metrics")
    known = SITE_INT_COLUMNS + SITE_DECIMAL_COLUMNS + SITE_STRING_COLUMNS + ["created"]
    columns = {}
    for c in SITE_INT_COLUMNS:
        columns[c] = _site_metric(F.element_at(metrics, F.lit(c)), "int")
    for c in SITE_DECIMAL_COLUMNS:
        columns[c] = _site_metric(F.element_at(metrics, F.lit(c)), "decimal(20,6)")
    for c in SITE_STRING_COLUMNS:
        field = F.element_at(metrics, F.lit(c))
        columns[c] = F.when(F.call_function("schema_of_variant", field).startswith("ARRAY") | is_object(field), F.to_json(field)).otherwise(_site_metric(field, "string"))
    columns["created"] = vget(F.element_at(metrics, F.lit("created")), "$", "timestamp")
    unknown = F.map_filter(metrics, lambda k, _: ~k.isin(known))
    extras = F.when(F.size(unknown) > 0, F.to_json(unknown))
    return names.select(
        "batch_id", F.col("row_seq").cast("int"), "Asset",
        F.when(~obj, _site_metric(val, "decimal(20,3)")).alias("Value"),
        *[F.when(obj, expr).alias(name) for name, expr in columns.items()],
        F.when(obj, extras).alias("extras"),
    )


def staking_rows(payloads: DataFrame) -> DataFrame:
    """staking_assets rows of every counting staking reply: one per supportedAssets item."""
    rows = decode.explode_staking(payloads)
    typed = {k: F.col(k).try_cast("decimal(20,6)") for k in ["apr", "fee", "price", "exchangeRatio", "supply"]}
    return rows.withColumnRenamed("item_no", "row_seq").withColumns(typed)
