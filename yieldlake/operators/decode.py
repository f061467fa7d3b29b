"""Decoders: one counting reply of the landing table to many typed rows.

Bodies are parsed once to VARIANT.  Bare NaN and Infinity parse as numbers
(DOUBLE), quoted text stays a string, an absent key is SQL NULL and a JSON
null is a variant null, so every distinction the collectors make survives.
Explosions of objects and lists run inside the row's task; no decoder
shuffles more than the one aggregate that picks the counting reply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.numbers import NON_FINITE_TOKENS, is_decimal_text, parse_number
from yieldlake.functions.text import (
    as_array,
    as_map,
    is_json_null,
    is_nonfinite_number,
    is_object,
    parse_body,
    variant_type,
    vget,
    vtext,
)
from yieldlake.operators.landing import counting_replies, current_replies
from yieldlake.schemas import STAKING_DEFAULTS, STAKING_INT_KEYS, STAKING_NUMBER_KEYS, STAKING_TEXT_KEYS


def _is_number_type(v: Column) -> Column:
    t = variant_type(v)
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def number_of(v: Column, path: str = "$") -> Column:
    """A JSON number or numeric text as a finite double; anything else NULL."""
    return parse_number(vtext(v, path))


def integer_of(v: Column, path: str, type_name: str = "int") -> Column:
    """A JSON number or numeric text as an integer type (fraction dropped); else NULL."""
    text = vtext(v, path)
    exact = F.when(is_decimal_text(text), F.trim(text).try_cast("decimal(38,0)"))
    return F.coalesce(exact, parse_number(text).try_cast("decimal(38,0)")).try_cast(type_name)


# --- site -------------------------------------------------------------------

def flatten_site_values(payloads: DataFrame) -> DataFrame:
    """Long rows (batch_id, asset, metric, value) of each counting site reply; value is a VARIANT."""
    site = counting_replies(payloads, "site", usable=is_object)
    names = site.select("batch_id", F.explode(as_map(F.col("v"))).alias("asset", "val"))
    metrics = F.when(is_object(F.col("val")), as_map(F.col("val"))).otherwise(
        F.create_map(F.lit("Value"), F.col("val"))
    )
    return names.select("batch_id", "asset", F.explode(metrics).alias("metric", "value"))


def flatten_site(payloads: DataFrame) -> DataFrame:
    """One row per (batch_id, asset, metric): scalars under 'Value', text unquoted."""
    rows = flatten_site_values(payloads)
    return rows.select("batch_id", "asset", "metric", vtext(F.col("value")).alias("value_text"))


def null_non_finite(payloads: DataFrame) -> DataFrame:
    """Site values with non-finite numbers and their textual tokens turned into NULL."""
    rows = flatten_site_values(payloads)
    text = vtext(F.col("value"))
    nulled = is_nonfinite_number(F.col("value")) | text.isin(NON_FINITE_TOKENS)
    return rows.select(
        "batch_id", "asset", "metric",
        F.when(nulled, F.lit(None)).otherwise(text).alias("value_text"),
        (text.isNotNull() & nulled).alias("was_nulled"),
    )


def infer_numeric_columns(cleaned_site: DataFrame) -> DataFrame:
    """Per (batch_id, metric): numeric when every non-null value is a decimal number."""
    value = F.col("value_text")
    return cleaned_site.groupBy("batch_id", "metric").agg(
        F.coalesce(F.bool_and(is_decimal_text(value)), F.lit(True)).alias("numeric"),
        F.count(value).alias("values"),
    )


# --- staking ----------------------------------------------------------------

def has_asset_list(v: Column) -> Column:
    return is_object(v) & as_array(v, "$.supportedAssets").isNotNull()


def staking_replies(payloads: DataFrame) -> DataFrame:
    """The last landed staking reply per batch that holds a supportedAssets list (column ``assets``)."""
    replies = counting_replies(payloads, "staking", usable=has_asset_list)
    return replies.withColumn("assets", as_array(F.col("v"), "$.supportedAssets"))


def _staking_field(item: Column, key: str) -> Column:
    raw = vget(item, f"$.{key}", "variant")
    if key in STAKING_TEXT_KEYS:
        value, default = vtext(item, f"$.{key}"), F.lit("")
    elif key in STAKING_INT_KEYS:
        value, default = integer_of(item, f"$.{key}", "int"), F.lit(0)
    else:
        value, default = number_of(item, f"$.{key}"), F.lit(STAKING_DEFAULTS.get(key, 0.0))
    return F.when(raw.isNull(), default).when(is_json_null(raw), F.lit(None)).otherwise(value)


def explode_staking(payloads: DataFrame) -> DataFrame:
    """One typed row per supportedAssets item, absent keys defaulted, JSON nulls kept."""
    items = staking_replies(payloads).select("batch_id", F.posexplode("assets").alias("item_no", "item"))
    keys = STAKING_TEXT_KEYS + STAKING_INT_KEYS + STAKING_NUMBER_KEYS
    casts = {k: ("string" if k in STAKING_TEXT_KEYS else "int" if k in STAKING_INT_KEYS else "double") for k in keys}
    return items.select(
        "batch_id", F.col("item_no").cast("int"),
        *[_staking_field(F.col("item"), k).cast(casts[k]).alias(k) for k in keys],
    )


# --- moonbeam ---------------------------------------------------------------

def decode_pool_aprs(payloads: DataFrame) -> DataFrame:
    """(batch_id, pool_id, apr) from pool APR replies whose isSuccess is true."""
    v = F.col("v")
    success = vget(v, "$.isSuccess", "variant")
    ok = (variant_type(success) == "BOOLEAN") & vget(v, "$.isSuccess", "boolean")
    # explode of NULL yields no rows, so a failed envelope needs no separate filter
    # (a filter would make the optimizer parse the body once more).
    replies = counting_replies(payloads, "pool_apr")
    rows = replies.select("batch_id", F.explode(F.when(ok, as_map(v, "$.result"))).alias("pool_id", "val"))
    return rows.select("batch_id", "pool_id", number_of(F.col("val")).alias("apr"))


def decode_farming_aprs(payloads: DataFrame) -> DataFrame:
    """(batch_id, pool_id, apr, token_rewards) from farming APR replies whose code is 200."""
    v = F.col("v")
    code = vget(v, "$.code", "variant")
    ok = _is_number_type(code) & (vget(v, "$.code", "double") == 200)
    replies = counting_replies(payloads, "farming_apr")
    rows = replies.select("batch_id", F.explode(F.when(ok, as_map(v, "$.result.pools"))).alias("pool_id", "val"))
    rewards = vget(F.col("val"), "$.tokenRewards", "variant")
    return rows.select(
        "batch_id", "pool_id",
        number_of(F.col("val"), "$.apr").alias("apr"),
        F.when(rewards.isNull() | is_json_null(rewards), F.lit("{}")).otherwise(F.to_json(rewards)).alias("token_rewards"),
    )


def lookback_bucket(hours: Column, batch_id: Column, earliest: int = 90000, latest: int = 82800) -> Column:
    """The hour bucket about 24 h back: the largest start in [batch-earliest, batch-latest].

    A repeated start goes to the later list entry.  Evaluated on the row's
    own array, so no join is needed.  Returns struct(start, pos, volume, fees) or NULL.
    """
    entries = F.transform(
        hours,
        lambda h, i: F.struct(
            integer_of(h, "$.periodStartUnix", "bigint").alias("start"),
            i.alias("pos"),
            number_of(h, "$.volumeUSD").alias("volume"),
            number_of(h, "$.feesUSD").alias("fees"),
        ),
    )
    lo, hi = batch_id - F.lit(earliest), batch_id - F.lit(latest)
    candidates = F.filter(entries, lambda e: (e["start"] >= lo) & (e["start"] <= hi))
    return F.array_max(candidates)


def pool_items(payloads: DataFrame) -> DataFrame:
    """Every item of data.pools of each counting pools reply, typed, with its lookback bucket.

    Columns: batch_id, item_no, pool_id and the token, amount and bucket fields.
    """
    replies = counting_replies(payloads, "pools")
    items = replies.select("batch_id", F.posexplode(as_array(F.col("v"), "$.data.pools")).alias("item_no", "item"))
    item = F.col("item")
    hours = as_array(item, "$.poolHourData")
    fields = [
        vtext(item, "$.id").alias("pool_id"),
        vtext(item, "$.token0.id").alias("token0_id"),
        vtext(item, "$.token0.symbol").alias("token0_symbol"),
        vtext(item, "$.token0.name").alias("token0_name"),
        integer_of(item, "$.token0.decimals", "int").alias("token0_decimals"),
        vtext(item, "$.token1.id").alias("token1_id"),
        vtext(item, "$.token1.symbol").alias("token1_symbol"),
        vtext(item, "$.token1.name").alias("token1_name"),
        integer_of(item, "$.token1.decimals", "int").alias("token1_decimals"),
        number_of(item, "$.liquidity").alias("liquidity"),
        number_of(item, "$.sqrtPrice").alias("sqrt_price"),
        integer_of(item, "$.tick", "int").alias("tick"),
        number_of(item, "$.volumeUSD").alias("volume_usd"),
        integer_of(item, "$.txCount", "bigint").alias("tx_count"),
        number_of(item, "$.feesUSD").alias("fees_usd"),
        F.coalesce(F.size(hours), F.lit(0)).cast("int").alias("hour_buckets"),
        lookback_bucket(hours, F.col("batch_id")).alias("bucket"),
    ]
    return items.select("batch_id", F.col("item_no").cast("int"), *fields)


def last_item_per_pool(items: DataFrame) -> DataFrame:
    """When a reply lists a pool twice, the later item wins."""
    cols = [c for c in items.columns if c not in ("batch_id", "pool_id")]
    best = items.groupBy("batch_id", "pool_id").agg(F.max_by(F.struct(*cols), "item_no").alias("w"))
    return best.select("batch_id", "pool_id", *[F.col(f"w.{c}").alias(c) for c in cols])


FLAT_POOL_COLUMNS = [
    "batch_id", "pool_id", "token0_id", "token0_symbol", "token0_name", "token0_decimals",
    "token1_id", "token1_symbol", "token1_name", "token1_decimals", "liquidity", "sqrt_price",
    "tick", "volume_usd", "tx_count", "fees_usd", "hour_buckets",
]


def flatten_pools(payloads: DataFrame) -> DataFrame:
    """One typed row per pool of each counting pools reply."""
    return last_item_per_pool(pool_items(payloads)).select(*FLAT_POOL_COLUMNS)


def lookback_24h(pools: DataFrame) -> DataFrame:
    """Per pool and batch, the hour bucket about 24 h back (all NULL without one)."""
    b = F.col("bucket")
    return pools.select(
        "batch_id", "pool_id",
        b["start"].alias("bucket_start"), b["volume"].alias("bucket_volume_usd"), b["fees"].alias("bucket_fees_usd"),
    )


def delta_columns() -> list:
    """Current volume and fees, the lookback bucket's, and their differences (NULL without a bucket)."""
    b = F.col("bucket")
    return [
        F.col("volume_usd").alias("volume_usd_current"),
        b["volume"].alias("volume_usd_24h_ago"),
        F.when(b.isNotNull(), F.col("volume_usd") - b["volume"]).alias("volume_usd_24h"),
        F.col("fees_usd").alias("fees_usd_current"),
        b["fees"].alias("fees_usd_24h_ago"),
        F.when(b.isNotNull(), F.col("fees_usd") - b["fees"]).alias("fees_usd_24h"),
    ]


def pool_24h_deltas(pools: DataFrame) -> DataFrame:
    """Current volume and fees minus those of the lookback bucket; NULL without a bucket."""
    return pools.select("batch_id", "pool_id", *delta_columns())


def top_pools_by_fees(deltas: DataFrame, n: int = 10) -> DataFrame:
    """Per batch, pools ranked by 24-hour fees (desc, then pool id); the first ``n``."""
    order = Window.partitionBy("batch_id").orderBy(F.col("fees_usd_24h").desc(), F.col("pool_id").asc())
    ranked = deltas.filter(F.col("fees_usd_24h").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= n).select("batch_id", "rank", "pool_id", "fees_usd_24h")


# --- hydration --------------------------------------------------------------

def decode_farm_aprs_with_kind(payloads: DataFrame, last_usable: bool = True) -> DataFrame:
    """Farm APR entries with an ``is_error_object`` flag for quarantine.

    By default the last landed reply that is an object counts; with
    ``last_usable=False`` the last landed reply counts and must be an object.
    """
    if last_usable:
        replies = counting_replies(payloads, "farm_apr", usable=is_object)
    else:
        replies = counting_replies(payloads, "farm_apr")
    rows = replies.select("batch_id", F.explode(as_map(F.col("v"))).alias("asset_id", "val"))
    val = F.col("val")
    obj = is_object(val)
    return rows.select(
        "batch_id", "asset_id",
        F.when(obj, F.lit(None).cast("double")).otherwise(number_of(val)).alias("farm_apr"),
        F.when(obj, vtext(val, "$.error")).alias("error"),
        obj.alias("is_error_object"),
    )


def decode_farm_aprs(payloads: DataFrame) -> DataFrame:
    """(batch_id, asset_id, farm_apr, error) per key of each counting farm APR reply."""
    return decode_farm_aprs_with_kind(payloads).drop("is_error_object")


def farm_apr_quarantine(payloads: DataFrame) -> DataFrame:
    """Farm APR entries the collector cannot use, with the reason."""
    rows = decode_farm_aprs_with_kind(payloads).filter(F.col("farm_apr").isNull())
    return rows.select(
        "batch_id", "asset_id",
        F.when(F.col("is_error_object"), F.lit("error")).otherwise(F.lit("not_a_number")).alias("reason"),
        F.when(F.col("is_error_object"), F.col("error")).alias("error"),
    )


def _keyed_first_or_last(payloads: DataFrame, feed: str, member: str, index: int, out: str) -> DataFrame:
    chosen = current_replies(payloads.filter(F.col("feed") == feed))
    items = F.when(F.col("status") == 200, as_array(parse_body(F.col("body"))))
    value = number_of(F.try_element_at(items, F.lit(index)), f"$.{member}")
    return chosen.select("batch_id", F.col("key").alias("asset_id"), F.coalesce(value, F.lit(0.0)).alias(out))


def decode_tvl(payloads: DataFrame) -> DataFrame:
    """TVL of each farmed asset per batch: tvl_usd of the first item of its reply, else 0."""
    return _keyed_first_or_last(payloads, "tvl", "tvl_usd", 1, "tvl_usd")


def decode_latest_volume(payloads: DataFrame) -> DataFrame:
    """Volume of each farmed asset per batch: volume_usd of the last item by position, else 0."""
    return _keyed_first_or_last(payloads, "volume", "volume_usd", -1, "volume_usd")


# --- prices -----------------------------------------------------------------

def quote_replies(payloads: DataFrame, arrays_only: bool = False) -> DataFrame:
    """Counting quotes replies, with ``items`` set when the body is a JSON array.

    With ``arrays_only`` the last landed reply among those that are arrays
    counts; otherwise the last landed reply is judged as it is.
    """
    usable = (lambda v: as_array(v).isNotNull()) if arrays_only else None
    return counting_replies(payloads, "quotes", usable=usable).withColumn("items", as_array(F.col("v")))


def quote_items(replies: DataFrame) -> DataFrame:
    """Every item of the array replies: batch_id, item_no, item."""
    return replies.select("batch_id", F.posexplode("items").alias("item_no", "item"))


def decode_price_quotes(payloads: DataFrame) -> DataFrame:
    """One row per distinct asset id quoted in each batch (the last item wins)."""
    items = quote_items(quote_replies(payloads))
    item = F.col("item")
    rows = items.select(
        "batch_id", "item_no",
        vtext(item, "$.assetId").alias("asset_id"),
        vtext(item, "$.price").alias("price_text"),
    ).filter(F.col("asset_id").isNotNull())
    best = rows.groupBy("batch_id", "asset_id").agg(F.max_by("price_text", "item_no").alias("price_text"))
    return best.select("batch_id", "asset_id", "price_text", parse_number(F.col("price_text")).alias("price"))


def _has_required_keys(item: Column, keys: list[str]) -> Column:
    present = [vget(item, f"$.{k}", "variant").isNotNull() for k in keys]
    ok = is_object(item)
    for p in present:
        ok = ok & p
    return ok


def validate_required_keys(payloads: DataFrame, keys=("assetId", "price")) -> DataFrame:
    """Per price batch: passes when the reply is a list of objects all holding the keys."""
    replies = quote_replies(payloads)
    bad = F.filter(F.col("items"), lambda x: ~_has_required_keys(x, list(keys)))
    missing = F.coalesce(F.size(bad), F.lit(0)).cast("long")
    return replies.select(
        "batch_id", (F.col("items").isNotNull() & (missing == 0)).alias("passes"), missing.alias("missing")
    )


def is_bad_price(price: Column) -> Column:
    """A price that fails a batch: negative, unreadable text, boolean, object or list.

    Zero, positive, NULL, absent and NaN prices are fine; numeric text counts
    as its number.
    """
    t = variant_type(price)
    text = vtext(price)
    as_number = F.when(_is_number_type(price), F.coalesce(vget(price, "$", "double"), F.lit(0.0)))
    from_text = F.when(t == "STRING", parse_number(text))
    return (
        F.when(price.isNull() | is_json_null(price), F.lit(False))
        .when(_is_number_type(price), as_number < 0)
        .when(t == "STRING", from_text.isNull() | (from_text < 0))
        .otherwise(F.lit(True))
    )


def validate_non_negative(payloads: DataFrame) -> DataFrame:
    """Per price batch with an array reply: the count of bad prices; passes when none."""
    replies = quote_replies(payloads).filter(F.col("items").isNotNull())
    bad = F.size(F.filter(F.col("items"), lambda x: is_bad_price(vget(x, "$.price", "variant")))).cast("long")
    return replies.select("batch_id", (bad == 0).alias("passes"), bad.alias("bad"))
