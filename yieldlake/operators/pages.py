"""Paged replies: liquidity positions, complete per pool, and the requests still to send.

A collector run asks for the pool list and each pool's positions page by page.
Replies fail, arrive late or never; what is missing follows from what landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlake.functions.text import as_array, as_map, is_object, parse_body, vget, vtext
from yieldlake.operators.decode import integer_of

#: Items that a full page lists; a page with fewer is the last one.
PAGE_SIZES = {"pools": 55, "positions": 1000}

#: What identifies a request; positions are asked for by pool id, in lower case.
REQUEST_KEYS = ["batch_id", "feed", "key", "page"]

POSITION_COLUMNS = [
    "batch_id", "pool_id", "position_id", "tick_lower", "tick_upper", "liquidity", "pool_tick",
    "pool_sqrt_price", "token0_decimals", "token1_decimals", "fetched_at",
]


# --- positions ----------------------------------------------------------------

def _position(item: Column) -> Column:
    return F.struct(
        vtext(item, "$.id").alias("position_id"),
        integer_of(item, "$.tickLower.tickIdx").alias("tick_lower"),
        integer_of(item, "$.tickUpper.tickIdx").alias("tick_upper"),
        vtext(item, "$.liquidity").alias("liquidity"),
        integer_of(item, "$.pool.tick").alias("pool_tick"),
        vtext(item, "$.pool.sqrtPrice").alias("pool_sqrt_price"),
        integer_of(item, "$.pool.token0.decimals").alias("token0_decimals"),
        integer_of(item, "$.pool.token1.decimals").alias("token1_decimals"),
    )


def position_pages(replies: DataFrame) -> DataFrame:
    """The counting reply of each page: batch_id, pool_id, page, fetched_at and its typed positions.

    The last landed one counts among those with status 200 and a list of
    positions.  Bodies are parsed before the shuffle, once each.
    """
    good = replies.filter((F.col("feed") == "positions") & F.col("key").isNotNull() & (F.col("status") == 200)).select(
        "batch_id", F.lower("key").alias("pool_id"), "page", "landed_at", "fetched_at",
        F.transform(as_array(parse_body(F.col("body")), "$.data.positions"), _position).alias("positions"),
    )
    best = good.filter(F.col("positions").isNotNull()).groupBy("batch_id", "pool_id", "page").agg(
        F.max(F.struct("landed_at", "fetched_at", "positions")).alias("w")
    )
    return best.select("batch_id", "pool_id", "page", "w.fetched_at", "w.positions")


def page_completeness(pages: DataFrame) -> DataFrame:
    """Per (batch_id, pool_id): its ``last_page`` and ``missing_page``, one of which is NULL.

    A pool is complete if every page up to the first one that is not full is
    there; otherwise ``missing_page`` is the first absent page.  Only page
    numbers are gathered, one for each thousand positions.
    """
    short = F.size("positions") < PAGE_SIZES["positions"]
    seen = pages.groupBy("batch_id", "pool_id").agg(
        F.min(F.when(short, F.col("page"))).alias("last_page"), F.collect_set("page").alias("pages")
    )
    missing = F.array_min(F.array_except(F.sequence(F.lit(0), F.size("pages")), "pages"))
    complete = F.coalesce(F.col("last_page") < missing, F.lit(False))
    return seen.select(
        "batch_id", "pool_id", F.when(complete, F.col("last_page")).alias("last_page"),
        F.when(~complete, missing).alias("missing_page"),
    )


def position_rows(replies: DataFrame) -> DataFrame:
    """One row per position of each complete pool, as ``pool_positions`` stores them.

    A position listed twice keeps the item on the highest page, then the later one.
    """
    pages = position_pages(replies)
    complete = page_completeness(pages).filter(F.col("last_page").isNotNull()).drop("missing_page")
    items = pages.join(complete, ["batch_id", "pool_id"]).filter(F.col("page") <= F.col("last_page")).select(
        "batch_id", "pool_id", "page", "fetched_at", F.posexplode("positions").alias("item_no", "item")
    )
    best = items.filter(F.col("item.position_id").isNotNull()).groupBy(
        "batch_id", "pool_id", F.col("item.position_id").alias("position_id")
    ).agg(F.max_by(F.struct("item", "fetched_at"), F.struct("page", "item_no")).alias("w"))
    return best.select("batch_id", "pool_id", "w.item.*", "w.fetched_at").select(*POSITION_COLUMNS)


def incomplete_pools(replies: DataFrame) -> DataFrame:
    """(batch_id, pool_id, missing_page) of the pools whose positions cannot be stored yet."""
    return page_completeness(position_pages(replies)).filter(F.col("missing_page").isNotNull()).drop("last_page")


# --- fetching page after page -------------------------------------------------

def listed_pages(replies: DataFrame) -> DataFrame:
    """Every paged reply with its request, ``listed`` (its number of items, NULL for a failure) and ``pools`` (their ids)."""
    v = F.col("v")
    pools = as_array(v, "$.data.pools")
    parsed = replies.withColumn("v", F.when(F.col("status") == 200, parse_body(F.col("body"))))
    listed = F.when(F.col("feed") == "pools", F.size(pools)).otherwise(F.size(as_array(v, "$.data.positions")))
    return parsed.select(
        "batch_id", "feed", F.when(F.col("feed") == "positions", F.lower("key")).alias("key"), "page", "landed_at",
        listed.alias("listed"), F.when(F.col("feed") == "pools", F.transform(pools, lambda p: F.lower(vtext(p, "$.id")))).alias("pools"),
    )


def further_requests(pages: DataFrame) -> DataFrame:
    """(batch_id, feed, key, page) that listed pages lead to: positions of their pools, and the page after a full one."""
    named = pages.select("batch_id", F.lit("positions").alias("feed"), F.explode("pools").alias("key"), F.lit(0).alias("page"))
    full = F.lit(False)
    for feed, size in PAGE_SIZES.items():
        full = full | ((F.col("feed") == feed) & (F.col("listed") >= size))
    after = pages.filter(full).select("batch_id", "feed", "key", (F.col("page") + 1).alias("page"))
    return named.filter(F.col("key").isNotNull()).unionByName(after).distinct()


def without(requests: DataFrame, sent: DataFrame) -> DataFrame:
    """The requests that are not among those sent; a missing key equals a missing key."""
    same = [requests[name].eqNullSafe(sent[name]) for name in REQUEST_KEYS]
    return requests.join(sent, same[0] & same[1] & same[2] & same[3], "left_anti")


def reached_pools(pages: DataFrame) -> DataFrame:
    """(batch_id, pool_id) listed on the pool pages that full pages lead to, page 0 first."""
    best = pages.filter((F.col("feed") == "pools") & F.col("listed").isNotNull()).groupBy("batch_id", "page").agg(
        F.max(F.struct("landed_at", "listed", "pools")).alias("w"))
    full = F.collect_set(F.when(F.col("w.listed") >= PAGE_SIZES["pools"], F.col("page")))
    last = best.groupBy("batch_id").agg(full.alias("full")).select(
        "batch_id", F.array_min(F.array_except(F.sequence(F.lit(0), F.size("full")), "full")).alias("last"))
    return best.join(last, "batch_id").filter(F.col("page") <= F.col("last")).select(
        "batch_id", F.explode("w.pools").alias("pool_id")).filter(F.col("pool_id").isNotNull()).distinct()


def fetched_reserves(replies: DataFrame, reserves: DataFrame) -> DataFrame:
    """Per listed pool, how far its pages were fetched, and its reserves if all are there.

    ``missing_page`` is the page without a reply.  A complete pool without
    active positions has reserves of 0.
    """
    seen = page_completeness(position_pages(replies)).withColumn("asked", F.lit(True))
    keys = ["batch_id", "pool_id"]
    rows = reached_pools(listed_pages(replies)).join(seen, keys, "left").join(reserves, keys, "left")
    missing = F.when(F.col("asked").isNull(), F.lit(0)).otherwise(F.col("missing_page"))
    held = {name: F.when(missing.isNull(), F.coalesce(name, F.lit(0))) for name in ("positions", "amount_token0", "amount_token1")}
    return rows.select(*keys, F.coalesce(F.col("last_page") + 1, missing).cast("long").alias("pages"), missing.alias("missing_page"),
                       *[value.alias(name) for name, value in held.items()])


# --- requests -----------------------------------------------------------------

TOKEN_FIELDS = "id symbol name decimals"
#: GraphQL selections of the paged feeds: the fields that the decoders read.
SELECTIONS = {
    "pools": (
        f"id token0 {{ {TOKEN_FIELDS} }} token1 {{ {TOKEN_FIELDS} }} liquidity sqrtPrice tick volumeUSD txCount feesUSD "
        "poolHourData(where: {periodStartUnix_gte: %1$d, periodStartUnix_lte: %2$d}) { periodStartUnix feesUSD volumeUSD }"
    ),
    "positions": (
        "id tickLower { tickIdx } tickUpper { tickIdx } liquidity "
        "pool { tick sqrtPrice token0 { decimals } token1 { decimals } }"
    ),
}


def _judged(replies: DataFrame) -> DataFrame:
    """Every reply with its request, ``good``, and what it lists: farmed assets, pools or a count."""
    v = F.col("v")
    failed = is_object(v) & (vget(v, "$.error", "variant").isNotNull() | vget(v, "$.errors", "variant").isNotNull())
    pools = as_array(v, "$.data.pools")
    parsed = replies.withColumn("v", F.when(F.col("status") == 200, parse_body(F.col("body"))))
    return parsed.select(
        "batch_id", "feed", F.when(F.col("feed") == "positions", F.lower("key")).otherwise(F.col("key")).alias("key"),
        "page", "paged", "landed_at", (v.isNotNull() & ~F.coalesce(failed, F.lit(False))).alias("good"),
        F.when(F.col("feed") == "farm_apr", F.map_keys(as_map(v)))
        .when(F.col("paged") & (F.col("feed") == "pools"), F.transform(pools, lambda p: F.lower(vtext(p, "$.id")))).alias("names"),
        F.when(F.col("feed") == "pools", F.size(pools))
        .when(F.col("feed") == "positions", F.size(as_array(v, "$.data.positions"))).alias("listed"),
    )


def pending_requests(payloads: DataFrame, paged: DataFrame) -> DataFrame:
    """(batch_id, feed, key, page) of every request without a good reply.

    Requests are those that were sent, the TVL and volume of each farmed
    asset, the first page of positions of each listed pool, and the page after
    each full one.  Known requests and good replies meet in one aggregate.
    """
    replies = _judged(payloads.withColumns({"page": F.lit(0), "paged": F.lit(False)}).unionByName(
        paged.withColumn("paged", F.lit(True))))
    sent = replies.filter(F.col("key").isNotNull() | ~F.col("feed").isin("tvl", "volume", "positions"))
    last = replies.filter("good").groupBy(*REQUEST_KEYS, "paged").agg(
        F.max(F.struct("landed_at", "names", "listed")).alias("w")
    ).select(*REQUEST_KEYS, "paged", "w.names", "w.listed")
    full = F.lit(False)
    for feed, size in PAGE_SIZES.items():
        full = full | ((F.col("feed") == feed) & (F.col("listed") >= size))
    asks = F.when(F.col("feed") == "farm_apr", F.array(F.lit("tvl"), F.lit("volume"))).otherwise(F.array(F.lit("positions")))
    named = last.select("batch_id", F.explode(asks).alias("feed"), "names").select(
        "batch_id", "feed", F.explode("names").alias("key"), F.lit(0).alias("page")
    ).filter(F.col("key").isNotNull())
    further = last.filter(F.col("paged") & full).select("batch_id", "feed", "key", (F.col("page") + 1).alias("page"))
    wanted = named.unionByName(further).withColumn("good", F.lit(False))
    every = sent.select(*REQUEST_KEYS, "good").unionByName(wanted)
    return every.groupBy(*REQUEST_KEYS).agg(F.max("good").alias("good")).filter(~F.col("good")).drop("good")


def with_call(requests: DataFrame, gateway: str) -> DataFrame:
    """Requests with ``url`` and ``body`` added.

    ``gateway`` forwards each feed to its service and adds what credentials it
    needs, so that requests hold none.  Keyed feeds name the key in the path;
    the paged feeds are GraphQL queries for exactly one page.
    """
    day = F.col("batch_id") - F.lit(86_400)
    graph = {
        feed: F.to_json(F.struct(F.concat(
            F.lit(f"{{ {feed}(first: {size}, skip: "), (F.col("page") * size).cast("string"), F.lit(", orderBy: id"),
            F.when(F.lit(feed == "positions"), F.concat(F.lit(', where: {liquidity_gt: 0, pool: "'), "key", F.lit('"}'))).otherwise(""),
            F.lit(") { "), F.format_string(SELECTIONS[feed], day - 3600, day + 3600), F.lit(" } }"),
        ).alias("query")))
        for feed, size in PAGE_SIZES.items()
    }
    keyed = F.col("key").isNotNull() & (F.col("feed") != "positions")
    return requests.select(
        "*",
        F.concat(F.lit(gateway.rstrip("/") + "/"), "feed", F.when(keyed, F.concat(F.lit("/"), F.url_encode("key"))).otherwise("")).alias("url"),
        F.when(F.col("feed") == "pools", graph["pools"]).when(F.col("feed") == "positions", graph["positions"]).alias("body"),
    )
