"""Prices and pool totals over time: changes within a day, prices through pools, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.numbers import Q96
from yieldlake.session import scratch_path

#: A row about a day earlier is this many seconds older.
YOUNGEST, OLDEST = 82_800, 90_000


def stored_24h_changes(metrics: DataFrame) -> DataFrame:
    """Each stored pool row against the newest one of its pool that is 23 to 25 hours older.

    An as-of join on time buckets as long as the range of ages: every row is
    found from the two buckets whose rows can look back at it, and a row looks
    in its own bucket only. Buckets hold the runs of two hours, so a pool with
    many rows is spread over as many tasks as it has buckets.
    """
    width = OLDEST - YOUNGEST
    values = F.struct("batch_id", "row_seq", "volume_usd_current", "fees_usd_current", "tx_count")
    runs = metrics.groupBy("batch_id", F.lower("pool_id").alias("pool_key")).agg(F.max(values).alias("earlier"))
    bucket_of = [F.floor((F.col("batch_id") + age) / width) for age in (YOUNGEST, OLDEST)]
    earlier = runs.select("pool_key", "earlier", F.explode(F.array_distinct(F.array(*bucket_of))).alias("bucket")).groupBy(
        "pool_key", "bucket").agg(F.collect_list("earlier").alias("candidates"))
    rows = metrics.withColumns({"pool_key": F.lower("pool_id"), "bucket": F.floor(F.col("batch_id") / width)})
    age = F.col("batch_id")
    fitting = F.filter("candidates", lambda e: (age - e["batch_id"]).between(YOUNGEST, OLDEST))
    found = rows.join(earlier, ["pool_key", "bucket"], "left").withColumn("e", F.array_max(fitting))
    volume = F.col("volume_usd_current") - F.col("e.volume_usd_current")
    return found.select(
        "batch_id", "row_seq", "pool_id", F.col("e.batch_id").alias("earlier_batch_id"), volume.alias("volume_24h"),
        (F.col("fees_usd_current") - F.col("e.fees_usd_current")).alias("fees_24h"), (F.col("tx_count") - F.col("e.tx_count")).alias("tx_24h"),
        (volume - F.col("volume_usd_24h")).alias("volume_difference"))


def price_correlations(prices: DataFrame) -> DataFrame:
    """How closely the prices of any two assets move together: the correlation of their changes from run to run.

    A run quotes a bounded list of assets, so its pairs are bounded too. Assets
    with fewer than two common changes have no row; if either asset's changes
    are all equal the correlation is NULL.
    """
    order = Window.orderBy("batch_id")  # one row per run
    runs = prices.select("batch_id").distinct().withColumn("before", F.lag("batch_id").over(order))
    last = prices.groupBy("asset_id", "batch_id").agg(F.max_by(F.struct("price_usdt"), "row_seq")["price_usdt"].alias("price")).filter("price > 0")
    before = last.select("asset_id", F.col("batch_id").alias("before"), F.col("price").alias("price_before"))
    changes = last.join(runs, "batch_id").join(before, ["asset_id", "before"]).groupBy("batch_id").agg(
        F.sort_array(F.collect_list(F.struct("asset_id", F.log(F.col("price") / F.col("price_before")).alias("change")))).alias("own"))
    pairs = changes.select("own", F.posexplode("own").alias("at", "a")).select(
        "a", F.explode(F.slice("own", F.col("at") + 2, F.size("own"))).alias("b"))
    moving = (F.min("a.change") < F.max("a.change")) & (F.min("b.change") < F.max("b.change"))
    correlation = F.try_divide(F.covar_pop("a.change", "b.change"), F.stddev_pop("a.change") * F.stddev_pop("b.change"))
    return pairs.groupBy(F.col("a.asset_id").alias("asset_a"), F.col("b.asset_id").alias("asset_b")).agg(
        F.count("*").alias("samples"), F.when(moving, correlation).alias("correlation")).filter("samples >= 2")


def quoted_tokens(token_prices: DataFrame) -> DataFrame:
    """(batch_id, token_id, price_usd): the last quote of each token in a run, by lower-case id, even if it has no price."""
    return token_prices.groupBy("batch_id", F.lower("token_id").alias("token_id")).agg(
        F.max_by(F.struct("price_usd"), "row_seq")["price_usd"].alias("price_usd"))


def fill_token_prices(metrics: DataFrame, token_prices: DataFrame) -> DataFrame:
    """Prices of all pool tokens: quoted ones, and in rounds those that pools link to a token priced before.

    Of several links to a token, the one whose pool holds most of the priced
    token counts, ties to the smaller ``row_seq``. ``hops`` is the round, 0 for
    quoted tokens. All runs advance together; the rounds are as many as the
    longest chain of pools, and each is written before the next one reads it.
    """
    spark = metrics.sparkSession
    keys = ["batch_id", "token_id"]
    quoted = quoted_tokens(token_prices)
    rows = metrics.withColumns({f"t{side}": F.lower(f"token{side}_id") for side in "01"})
    every = quoted.select(*keys).union(rows.select("batch_id", F.explode(F.array("t0", "t1")))).filter("token_id IS NOT NULL").distinct()
    rate = F.pow(F.col("sqrt_price") / Q96, 2) * F.pow(F.lit(10.0), F.col("token0_decimals") - F.col("token1_decimals"))
    usable = rows.filter("t0 IS NOT NULL AND t1 IS NOT NULL AND sqrt_price > 0 AND token0_decimals IS NOT NULL AND token1_decimals IS NOT NULL")
    links = usable.select("batch_id", "row_seq", F.inline(F.array(
        F.struct(F.col("t0").alias("token_id"), F.col("t1").alias("other"), F.col("amount_token1").alias("amount"), rate.alias("worth")),
        F.struct(F.col("t1").alias("token_id"), F.col("t0").alias("other"), F.col("amount_token0").alias("amount"), (1 / rate).alias("worth")),
    )))
    folder, step = scratch_path(spark, "token_prices"), 0
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    fresh = quoted.filter("price_usd > 0").withColumn("hops", F.lit(0))
    while True:
        fresh.write.parquet(f"{folder}/priced/hop={step}")
        newest = spark.read.parquet(f"{folder}/priced/hop={step}")
        if newest.isEmpty():
            break
        priced = spark.read.parquet(f"{folder}/priced").drop("hop")
        step += 1
        other = newest.select("batch_id", F.col("token_id").alias("other"), F.col("price_usd").alias("known"))
        best = F.max_by(F.col("known") * F.col("worth"), F.struct(F.coalesce(F.col("amount") * F.col("known"), F.lit(0.0)), -F.col("row_seq")))
        fresh = links.join(other, ["batch_id", "other"]).join(priced.select(*keys), keys, "left_anti").groupBy(*keys).agg(
            best.alias("price_usd")).withColumn("hops", F.lit(step))
    return every.join(spark.read.parquet(f"{folder}/priced").drop("hop"), keys, "left")
