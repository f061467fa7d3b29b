"""What liquidity earns and loses: fee APRs, growth of a deposit, impermanent loss and flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.numbers import position_amounts
from yieldlake.operators.pools import usable_positions

YEAR_SECONDS = 31_536_000


def pool_fee_apr(metrics: DataFrame, token_prices: DataFrame) -> DataFrame:
    """Per stored pool row: its reserves in USD, the fee APR they give, and its distance to the reported APR.

    A token quoted twice in a batch keeps its last quote, even if that has no
    price.  APRs are in percent.
    """
    quoted = token_prices.groupBy("batch_id", F.lower("token_id").alias("token")).agg(
        F.max_by(F.struct("price_usd"), "row_seq")["price_usd"].alias("price")
    )
    rows = metrics
    for side in ("0", "1"):
        own = quoted.select("batch_id", F.col("token").alias(f"token{side}"), F.col("price").alias(f"price{side}"))
        rows = rows.withColumn(f"token{side}", F.lower(f"token{side}_id")).join(own, ["batch_id", f"token{side}"], "left")
    reserves, fees = F.col("reserves_usd"), F.col("fees_usd_24h")
    fee_apr = F.when(fees.isNotNull() & reserves.isNotNull(), F.when(reserves <= 0, 0.0).otherwise(fees * 365 / reserves * 100))
    return (
        rows.withColumn("reserves_usd", F.col("amount_token0") * F.col("price0") + F.col("amount_token1") * F.col("price1"))
        .select("batch_id", "row_seq", "pool_id", "reserves_usd", fee_apr.alias("fee_apr"), "pools_apr")
        .withColumn("apr_difference", F.col("fee_apr") - F.col("pools_apr"))
    )


def deposit_growth(yields: DataFrame, prices: DataFrame, deposit: float = 100.0) -> DataFrame:
    """Value over time of a deposit made into each farmed asset at its first priced batch.

    Yield and price rows of an asset are merged by time, so each yield row
    finds the newest price up to its batch.  Yield accrues on the deposit
    alone, for the time until the asset's next batch.
    """
    def last_row(rows: DataFrame, value: str) -> DataFrame:
        return rows.groupBy("asset_id", "batch_id").agg(F.max_by(value, "row_seq").alias(value))

    merged = last_row(yields, "total_apr").withColumn("is_yield", F.lit(True)).unionByName(
        last_row(prices.filter(F.col("price_usdt") > 0), "price_usdt").withColumn("is_yield", F.lit(False)),
        allowMissingColumns=True,
    )
    series = Window.partitionBy("asset_id")
    priced = merged.withColumn("price_usdt", F.last("price_usdt", ignorenulls=True).over(
        series.orderBy("batch_id", "is_yield").rowsBetween(Window.unboundedPreceding, 0)))
    rows = priced.filter(F.col("is_yield") & F.col("price_usdt").isNotNull())
    by_time = series.orderBy("batch_id")
    earned = F.col("total_apr") / 100 * (F.lead("batch_id").over(by_time) - F.col("batch_id")) / YEAR_SECONDS
    return (
        rows.withColumn("earned", earned)
        .withColumn("accrued", F.coalesce(F.sum("earned").over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("start", F.first("price_usdt").over(by_time))
        .select("asset_id", "batch_id", "price_usdt", "accrued",
                (deposit * F.col("price_usdt") / F.col("start") * (1 + F.col("accrued"))).alias("value_usd"))
    )


def position_spans(positions: DataFrame) -> DataFrame:
    """Every position seen active in two runs or more, from its first to its last: what it holds and is worth then.

    Columns: pool_id, position_id, first_batch, last_batch, and in token1 at the
    last price ``hold_value`` (the tokens it began with) and ``pool_value``.
    Positions are reduced to two rows before anything is shuffled as a whole;
    copies change neither.
    """
    spans = usable_positions(positions).groupBy("pool_key", "position_id").agg(
        F.min_by(F.struct("cur", "L", "tick_lower", "tick_upper", "token1_decimals"), "batch_id").alias("entry"),
        F.max_by("cur", "batch_id").alias("exit"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
    ).filter(F.col("first_batch") < F.col("last_batch"))

    def value(price: str):
        amount0, amount1, _, _ = position_amounts(
            F.col("entry.L"), F.col(price), F.col("entry.tick_lower"), F.col("entry.tick_upper"))
        return (amount0 * F.col("exit") * F.col("exit") + amount1) / F.pow(F.lit(10.0), F.col("entry.token1_decimals"))

    return spans.select(F.col("pool_key").alias("pool_id"), "position_id", "first_batch", "last_batch",
                        value("entry.cur").alias("hold_value"), value("exit").alias("pool_value"))


def impermanent_loss(positions: DataFrame) -> DataFrame:
    """Per pool, what its positions are worth now against the tokens they began with, in token1."""
    return position_spans(positions).groupBy("pool_id").agg(
        F.count("*").alias("positions"), F.sum("hold_value").alias("hold_value"), F.sum("pool_value").alias("pool_value"),
    ).withColumn("value_ratio", F.when(F.col("hold_value") != 0, F.col("pool_value") / F.col("hold_value")))


def lp_net_return(positions: DataFrame, aprs: DataFrame) -> DataFrame:
    """Impermanent loss and earned yield of every pool's positions together.

    ``aprs`` has (batch_id, pool_id, apr) in percent; a missing one is 0. A
    position's value enters its pool at its first run and leaves it at its
    last, so what a pool earns in a run is its APR on the value that is in then:
    one running sum per pool, over a row for each of its runs.
    """
    spans = position_spans(positions)
    order = Window.orderBy("batch_id")  # one row per run
    runs = positions.select("batch_id").distinct().withColumn("seconds", F.lead("batch_id").over(order) - F.col("batch_id"))
    rates = aprs.join(runs, "batch_id").groupBy("batch_id", F.lower("pool_id").alias("pool_id")).agg(
        F.max(F.col("apr") / 100 * F.col("seconds") / YEAR_SECONDS).alias("rate"))
    moves = spans.select("pool_id", F.explode(F.array(
        F.struct(F.col("first_batch").alias("batch_id"), F.col("pool_value").alias("change")),
        F.struct(F.col("last_batch").alias("batch_id"), (-F.col("pool_value")).alias("change")),
    )).alias("m")).select("pool_id", "m.*").groupBy("batch_id", "pool_id").agg(F.sum("change").alias("change"))
    invested = F.sum("change").over(Window.partitionBy("pool_id").orderBy("batch_id"))
    earned = moves.join(rates, ["batch_id", "pool_id"], "full_outer").withColumn("invested", F.coalesce(invested, F.lit(0.0)))
    earned = earned.groupBy("pool_id").agg(F.coalesce(F.sum(F.col("rate") * F.col("invested")), F.lit(0.0)).alias("earned"))
    totals = spans.groupBy("pool_id").agg(
        F.count("*").alias("positions"), F.sum("hold_value").alias("hold_value"), F.sum("pool_value").alias("pool_value"))
    return totals.join(earned, "pool_id").withColumn(
        "net_ratio", F.when(F.col("hold_value") != 0, (F.col("pool_value") + F.col("earned")) / F.col("hold_value")))


def liquidity_flows(positions: DataFrame) -> DataFrame:
    """Per pool and run, the tokens that providers added and withdrew since the run before.

    Each active position counts for its own run and for the one after it, so
    both states of a position meet in one aggregate.
    """
    runs = positions.select("batch_id").distinct()
    order = Window.orderBy("batch_id")  # one row per run
    runs = runs.select("batch_id", F.lag("batch_id").over(order).alias("before"), F.lead("batch_id").over(order).alias("after"))
    row = F.struct("L", "cur", "tick_lower", "tick_upper", "token0_decimals", "token1_decimals")
    states = usable_positions(positions).join(runs, "batch_id").select(
        "pool_key", "position_id",
        F.explode(F.array(
            F.struct(F.when(F.col("before").isNotNull(), F.col("batch_id")).alias("run"), F.lit(True).alias("now")),
            F.struct(F.col("after").alias("run"), F.lit(False).alias("now")),
        )).alias("s"), row.alias("p"),
    ).filter(F.col("s.run").isNotNull())
    pairs = states.groupBy(F.col("s.run").alias("batch_id"), "pool_key", "position_id").agg(
        F.max(F.when(F.col("s.now"), F.col("p"))).alias("now"), F.max(F.when(~F.col("s.now"), F.col("p"))).alias("then"),
    ).withColumn("p", F.coalesce("now", "then"))
    change = F.coalesce("now.L", F.lit(0.0)) - F.coalesce("then.L", F.lit(0.0))
    amounts = position_amounts(F.abs(change), F.col("p.cur"), F.col("p.tick_lower"), F.col("p.tick_upper"))[:2]
    sums = []
    for name, counts in (("added", change > 0), ("removed", change < 0)):
        for side, amount in enumerate(amounts):
            tokens = amount / F.pow(F.lit(10.0), F.col(f"p.token{side}_decimals"))
            sums.append(F.sum(F.when(counts, tokens).otherwise(0.0)).alias(f"{name}{side}"))
    return pairs.groupBy("batch_id", F.col("pool_key").alias("pool_id")).agg(
        F.count_if(F.col("then").isNull()).alias("opened"), F.count_if(F.col("now").isNull()).alias("closed"), *sums)
