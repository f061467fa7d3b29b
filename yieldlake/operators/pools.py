"""Concentrated-liquidity positions and pool reserves.

``pool_positions`` is the largest table and one pool can hold a large share
of it, so every per-pool result is built from map-side partial aggregates:
no step collects a pool's positions into one task.  The only full shuffle of
positions is the removal of redelivered copies, keyed by
``(batch_id, position_id)``, which spreads a hot pool over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.numbers import decode_sqrt_price, parse_number, position_amounts


def parsed_positions(positions: DataFrame) -> DataFrame:
    """Positions with derived numbers, copies and inactive rows kept.

    Columns: batch_id, position_id, pool_key (lower-case pool id), tick_lower,
    tick_upper, L (liquidity as a double; NULL when it does not read as a
    number), cur (decoded square-root price), token0_decimals, token1_decimals.
    """
    rows = positions.select(
        "batch_id",
        "position_id",
        F.lower("pool_id").alias("pool_key"),
        "tick_lower",
        "tick_upper",
        parse_number(F.col("liquidity")).alias("L"),
        decode_sqrt_price(F.col("pool_sqrt_price")).alias("cur"),
        "token0_decimals",
        "token1_decimals",
    )
    return rows.filter(F.col("batch_id").isNotNull() & F.col("pool_key").isNotNull())


def by_position(rows: DataFrame) -> DataFrame:
    """Bring the copies of each position together before they are removed.

    Nearly all positions are distinct, so a table of them kept while a task
    reads its share of the files would save nothing and grow with the files.
    """
    return rows.repartition("batch_id", "position_id")


def is_active() -> Column:
    """A position counts when its liquidity reads as a number above 0."""
    return F.coalesce(F.col("L") > 0, F.lit(False))


def usable_positions(positions: DataFrame) -> DataFrame:
    """Active positions with derived numbers, copies kept."""
    return parsed_positions(positions).filter(is_active())


def active_positions(positions: DataFrame) -> DataFrame:
    """Distinct positions whose liquidity reads as a number above 0.

    Copies are removed by a hash aggregate keyed on the whole position (which
    spreads a hot pool over all tasks).  The liquidity is carried as an
    aggregate (copies hold the same value), so the activity filter stays above
    the aggregate and each row's liquidity text is parsed once.
    """
    rows = by_position(parsed_positions(positions))
    keys = [c for c in rows.columns if c != "L"]
    return rows.groupBy(*keys).agg(F.max("L").alias("L")).filter(is_active())


def with_amounts(active: DataFrame, cur_col: str = "cur") -> DataFrame:
    amount0, amount1, lo, hi = position_amounts(
        F.col("L"), F.col(cur_col), F.col("tick_lower"), F.col("tick_upper")
    )
    return active.withColumns({"amount0": amount0, "amount1": amount1, "lo": lo, "hi": hi})


def position_amounts_table(positions: DataFrame) -> DataFrame:
    """Token amounts (raw units) of every active position at its own row's price."""
    rows = with_amounts(active_positions(positions))
    return rows.select(
        "batch_id", "position_id", F.col("pool_key").alias("pool_id"), "amount0", "amount1"
    )


def _position_rank(position_id):
    """Numeric order of position ids as a long; ids that are not integers sort last."""
    return F.coalesce(position_id.try_cast("long"), F.lit(2**63 - 1))


def reference_prices(rows: DataFrame, active: Column | None = None) -> DataFrame:
    """Per (batch_id, pool_key): price and decimals of the smallest active position id.

    A minimum is unaffected by redelivered copies, so this reads the rows
    directly (a hash aggregate with map-side partials) and does not wait for
    the copies to be removed; adaptive execution then sees how small it is
    before the positions are shuffled for the join.  With ``active``, rows
    where it is false are ignored (``min_by`` skips NULL orderings).
    """
    rank = _position_rank(F.col("position_id"))
    if active is not None:
        rank = F.when(active, rank)
    return rows.groupBy("batch_id", "pool_key").agg(
        F.min_by("cur", rank).alias("ref_cur"),
        F.min_by("token0_decimals", rank).alias("dec0"),
        F.min_by("token1_decimals", rank).alias("dec1"),
    )


def reserves_of(active: DataFrame, reference: DataFrame | None = None, only: Column | None = None) -> DataFrame:
    """Sum the reserves of each (batch_id, pool_key) over the given positions.

    Every position of a group is valued at the price and decimals of the
    group's smallest position id.  The reference is a one-row-per-pool
    summary joined back (broadcast when adaptive execution measures it small
    enough, else a shuffle join with skew splitting), and the sums are
    partial aggregates.  With ``only``, rows where it is false are left out
    of every aggregate and pools without such rows are dropped; this keeps
    the condition out of any row filter, where the optimizer would evaluate
    the liquidity parse a second time.
    """
    if reference is None:
        reference = reference_prices(active, only)
    valued = with_amounts(active.join(reference, ["batch_id", "pool_key"]), "ref_cur")
    keep = only if only is not None else F.lit(True)
    sums = valued.groupBy("batch_id", "pool_key", "dec0", "dec1").agg(
        F.count(F.when(keep, 1)).alias("positions"),
        F.sum(F.when(keep, F.col("amount0"))).alias("a0"),
        F.sum(F.when(keep, F.col("amount1"))).alias("a1"),
    )
    return sums.filter(F.col("positions") > 0).select(
        "batch_id",
        F.col("pool_key").alias("pool_id"),
        "positions",
        (F.col("a0") / F.pow(F.lit(10.0), F.col("dec0"))).alias("amount_token0"),
        (F.col("a1") / F.pow(F.lit(10.0), F.col("dec1"))).alias("amount_token1"),
    )


def pool_reserves(positions: DataFrame) -> DataFrame:
    """Token reserves of every pool in every batch over all its active positions, in whole tokens.

    Positions are deduplicated with inactive rows kept, and the activity test
    is applied inside the aggregates, so each row's liquidity is parsed once.
    """
    rows = parsed_positions(positions)
    return reserves_of(by_position(rows).distinct(), reference_prices(rows, is_active()), is_active())


def capped_pool_reserves(positions: DataFrame, pool_order: DataFrame, max_pools: int = 55, max_positions: int = 1000) -> DataFrame:
    """Reserves with the original collector's limits.

    ``pool_order`` has (batch_id, pool_key, item_no): the order of pools in
    the batch's pool list.  Only the first ``max_pools`` distinct pools and,
    per pool, the ``max_positions`` active positions with the smallest ids
    (as text) count.  ``row_number() <= n`` is planned with a group limit
    before the shuffle, so a hot pool ships at most ``n`` rows per task.
    """
    first_seen = pool_order.groupBy("batch_id", "pool_key").agg(F.min("item_no").alias("item_no"))
    rank = F.row_number().over(Window.partitionBy("batch_id").orderBy("item_no"))
    pools = first_seen.withColumn("pool_rank", rank).filter(F.col("pool_rank") <= max_pools).select("batch_id", "pool_key")
    active = active_positions(positions).join(pools, ["batch_id", "pool_key"], "left_semi")
    by_id = Window.partitionBy("batch_id", "pool_key").orderBy("position_id")
    used = active.withColumn("pos_rank", F.row_number().over(by_id)).filter(F.col("pos_rank") <= max_positions)
    return reserves_of(used.drop("pos_rank"))


def position_range_status(positions: DataFrame) -> DataFrame:
    """Per pool and batch, how many active positions lie below, inside or above the price.

    The activity test sits inside the counts (one liquidity parse per row);
    groups without an active position are dropped after aggregation.
    """
    rows = with_amounts(by_position(parsed_positions(positions)).distinct())
    active = is_active()
    below = F.col("cur") <= F.col("lo")
    above = F.col("cur") >= F.col("hi")
    counts = rows.groupBy("batch_id", F.col("pool_key").alias("pool_id")).agg(
        F.count(F.when(active & below, 1)).alias("below"),
        F.count(F.when(active & ~below & ~above, 1)).alias("in_range"),
        F.count(F.when(active & ~below & above, 1)).alias("above"),
        F.count(F.when(active, 1)).alias("active"),
    )
    return counts.filter(F.col("active") > 0).drop("active")


def approx_distinct_positions(positions: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct position ids per pool over all history (HyperLogLog++).

    A relative standard error of 0.5% keeps a 5% bound about ten deviations
    away for every pool, at roughly 50 KB of sketch per pool and task.
    """
    return positions.groupBy(F.lower("pool_id").alias("pool_id")).agg(
        F.approx_count_distinct("position_id", rsd).cast("double").alias("distinct_positions")
    )


def pool_reserve_daily(reserves: DataFrame) -> DataFrame:
    """One closing reserve per pool and UTC day: the day's last batch that saw the pool."""
    day = F.to_date(F.timestamp_seconds("batch_id"))
    return reserves.groupBy("pool_id", day.alias("day")).agg(
        F.max(F.struct("batch_id", "positions", "amount_token0", "amount_token1")).alias("w"),
        F.count("*").alias("batches"),
    ).select(
        "pool_id", "day", F.col("w.batch_id").alias("batch_id"), "batches",
        F.col("w.positions").alias("positions"),
        F.col("w.amount_token0").alias("amount_token0"),
        F.col("w.amount_token1").alias("amount_token1"),
    )


#: Price moves, in percent, for which the depth of a pool is given.
PRICE_MOVES = (-10, -5, -2, -1, 1, 2, 5, 10)


def pool_depth(positions: DataFrame, moves: tuple[int, ...] = PRICE_MOVES) -> DataFrame:
    """What can be bought from every pool before its price has moved by each of ``moves`` percent, in whole tokens.

    A rising price means that token0 leaves the pool, a falling one token1. All
    moves are summed in one aggregate over the positions, whose rows only then
    become one for each move.
    """
    rows = parsed_positions(positions)
    active = is_active()
    near = with_amounts(by_position(rows).distinct().join(reference_prices(rows, active), ["batch_id", "pool_key"]), "ref_cur")
    sums = []
    for i, move in enumerate(moves):
        target = F.col("ref_cur") * F.sqrt(F.lit(1 + move / 100))
        a = F.greatest("lo", F.least("ref_cur", target))
        b = F.least("hi", F.greatest("ref_cur", target))
        paid = F.col("L") * (1 / a - 1 / b if move > 0 else b - a)
        sums.append(F.sum(F.when(active, F.when(a < b, paid).otherwise(0.0))).alias(f"m{i}"))
    totals = near.groupBy("batch_id", "pool_key", "dec0", "dec1").agg(F.count_if(active).alias("active"), *sums)
    depths = F.array(*[
        F.struct(F.lit(move).alias("move"), (F.col(f"m{i}") / F.pow(F.lit(10.0), F.col("dec0" if move > 0 else "dec1"))).alias("amount"))
        for i, move in enumerate(moves)])
    return totals.filter("active > 0").select("batch_id", F.col("pool_key").alias("pool_id"), F.inline(depths))
