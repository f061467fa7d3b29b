"""The landing table: one row per HTTP reply, as the collectors received it.

Columns: feed, key, batch_id, fetched_at, landed_at, status, body.  Replies
can be redelivered (exact copies) and land late.  The reply that counts for
a (feed, key, batch) is the last landed one with status 200; ties on landing
time go to the greater body text, then the greater status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.numbers import parse_number
from yieldlake.functions.text import is_array, is_blank, is_object, parse_body, vget, vtext
from yieldlake.schemas import COLLECTOR_FEEDS, LANDING_FEEDS

REPLY_KEYS = ["feed", "key", "batch_id"]
# Feeds requested once per asset; every other feed has one reply per batch.
KEYED_FEEDS = ["tvl", "volume"]


def _preference(ok_first: bool) -> list[Column]:
    order = [F.col("landed_at"), F.col("body").isNotNull(), F.col("body"), F.col("status")]
    return ([(F.col("status") == 200)] if ok_first else []) + order


def current_replies(payloads: DataFrame) -> DataFrame:
    """One row per (feed, key, batch_id): the reply that counts, or else the last one.

    ``copies`` counts the group's rows, redelivered copies included.  A
    grouped max over a struct: partial maxima are taken before the shuffle.
    """
    pref = _preference(ok_first=True)
    best = payloads.groupBy(*REPLY_KEYS).agg(
        F.max(F.struct(*[p.alias(f"p{i}") for i, p in enumerate(pref)], "fetched_at", "landed_at", "status", "body")).alias("w"),
        F.count("*").alias("copies"),
    )
    return best.select(
        *REPLY_KEYS, "w.status", "w.fetched_at", "w.landed_at", "w.body", "copies"
    )


def counting_replies(payloads: DataFrame, feeds: list[str] | str, usable=None) -> DataFrame:
    """The counting reply (status 200, last landed) per (feed, key, batch_id) of the given feeds.

    Only the keyed feeds (TVL and volume, one request per asset) keep their
    key; for the others the last landed reply of the batch counts, whatever
    key it carries.  With ``usable`` (a predicate on the parsed body), only
    replies it accepts compete, so an unusable late reply does not hide a
    usable earlier one; without it the last reply counts as it is.
    Adds ``v``, the body parsed to a VARIANT (NULL when it does not parse).
    """
    feeds = [feeds] if isinstance(feeds, str) else feeds
    key = F.when(F.col("feed").isin(KEYED_FEEDS), F.col("key"))
    ok = payloads.filter((F.col("status") == 200) & F.col("feed").isin(feeds)).withColumn("key", key)
    if usable is not None:
        ok = ok.filter(usable(parse_body(F.col("body"))))
    pref = _preference(ok_first=False)
    best = ok.groupBy(*REPLY_KEYS).agg(
        F.max(F.struct(*[p.alias(f"p{i}") for i, p in enumerate(pref)], "fetched_at", "landed_at", "body")).alias("w")
    )
    return best.select(*REPLY_KEYS, "w.landed_at", "w.fetched_at", "w.body").withColumn("v", parse_body(F.col("body")))


def body_kind(body: Column) -> Column:
    """'object', 'array', 'scalar', 'empty' (NULL or white space) or 'bad'."""
    v = parse_body(body)
    return (
        F.when(body.isNull() | is_blank(body), F.lit("empty"))
        .when(v.isNull(), F.lit("bad"))
        .when(is_object(v), F.lit("object"))
        .when(is_array(v), F.lit("array"))
        .otherwise(F.lit("scalar"))
    )


def read_payloads(payloads: DataFrame) -> DataFrame:
    """Every landing row with the kind of JSON its body holds, for decoding and quarantine."""
    return payloads.select("feed", "key", "batch_id", "status", "landed_at", body_kind(F.col("body")).alias("kind"))


def feed_freshness(payloads: DataFrame, as_of=None, max_age_seconds: int = 7200, feeds=LANDING_FEEDS) -> DataFrame:
    """When each landing feed last delivered a good reply, and whether that is recent.

    ``as_of`` defaults to the greatest ``landed_at``.  A feed never seen is
    not fresh.  Columns: feed, last_fetched_at, age_seconds, fresh.
    """
    spark = payloads.sparkSession
    if as_of is None:
        moment = payloads.agg(F.max("landed_at").alias("as_of"))
    else:
        moment = spark.range(1).select(F.lit(as_of).cast("timestamp").alias("as_of"))
    moment = F.broadcast(moment)
    good = (
        payloads.filter(F.col("status") == 200)
        .crossJoin(moment)
        .filter(F.col("landed_at") <= F.col("as_of"))
        .groupBy("feed")
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    names = spark.createDataFrame([(f,) for f in feeds], "feed string")
    return freshness_report(names.join(good, "feed", "left").crossJoin(moment), max_age_seconds)


def freshness_report(rows: DataFrame, max_age_seconds: int) -> DataFrame:
    """(feed, last_fetched_at, as_of) to the freshness columns."""
    age = F.col("as_of").cast("long") - F.col("last_fetched_at").cast("long")
    return rows.select(
        "feed",
        "last_fetched_at",
        age.alias("age_seconds"),
        F.coalesce(age < max_age_seconds, F.lit(False)).alias("fresh"),
    )


def landing_lag_quantiles(payloads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feed: exact count and maximum, approximate 0.5/0.95/0.99 quantiles of landing lag (s)."""
    lag = (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("fetched_at"))) / F.lit(1e6)
    rows = payloads.select("feed", lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("feed").agg(F.count("*").alias("n"), q.alias("q"), F.max("lag").alias("max_lag")).select(
        "feed", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"), "max_lag"
    )


def delivers(status: Column, v: Column) -> Column:
    """Whether a reply (its status and parsed body) brings data rather than word of a failure."""
    given = {name: vget(v, f"$.{name}", "variant") for name in ("error", "errors", "code")}
    refused = is_object(v) & (
        given["error"].isNotNull() | given["errors"].isNotNull() | F.coalesce(~vget(v, "$.isSuccess", "boolean"), F.lit(False))
        | (given["code"].isNotNull() & ~F.coalesce(parse_number(vtext(v, "$.code")) == 200, F.lit(False))))
    return F.coalesce((status == 200) & v.isNotNull() & ~refused, F.lit(False))


def feed_outages(payloads: DataFrame) -> DataFrame:
    """Every series of successive runs that a feed missed: its first run, their number, and the run that ended it.

    The runs of a feed are those of its collector, so a feed that sent nothing
    missed the run. Replies are reduced to one row per feed and run before
    anything is put in order.
    """
    collector = F.create_map(*[F.lit(x) for name, feeds in COLLECTOR_FEEDS.items() for feed in feeds for x in (feed, name)])
    judged = payloads.select("feed", "batch_id", delivers(F.col("status"), parse_body(F.col("body"))).alias("up"))
    seen = judged.groupBy("feed", "batch_id").agg(F.max("up").alias("up"))
    feeds = F.create_map(*[x for name, own in COLLECTOR_FEEDS.items() for x in (F.lit(name), F.array(*map(F.lit, own)))])
    runs = seen.select(collector[F.col("feed")].alias("collector"), "batch_id").filter("collector IS NOT NULL").distinct()
    states = runs.select("batch_id", F.explode(feeds[F.col("collector")]).alias("feed")).join(seen, ["feed", "batch_id"], "left")
    ahead = Window.partitionBy("feed").orderBy(F.desc("batch_id"))
    recovered = F.min(F.when(F.col("up"), F.col("batch_id"))).over(ahead)  # runs of one outage share the run after it
    return states.withColumn("recovered_batch_id", recovered).filter(~F.coalesce("up", F.lit(False))).groupBy(
        "feed", "recovered_batch_id").agg(F.min("batch_id").alias("first_batch_id"), F.count("*").alias("missed_runs")).select(
        "feed", "first_batch_id", "missed_runs", "recovered_batch_id")
