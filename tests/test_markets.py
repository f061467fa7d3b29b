"""Token prices through pools, net returns and outages against plain Python."""

from __future__ import annotations

import json
from itertools import groupby

import pytest

from tests.compare import assert_same
from yieldlake.operators import landing as landing_operators
from yieldlake.operators import markets
from yieldlake.plans import ingest, landing, liquidity
from yieldlake.schemas import COLLECTOR_FEEDS, TABLE_DDL
from yieldlake.sources.tables import read_table


def plain_prices(metrics, quotes):
    prices, found = {}, set()
    for q in sorted(quotes, key=lambda q: q.row_seq):
        prices[q.batch_id, q.token_id.lower()] = q.price_usd
        found.add((q.batch_id, q.token_id.lower()))
    prices = {key: (price, 0) for key, price in prices.items() if price and price > 0}
    links = []
    for m in metrics:
        sides = [t and t.lower() for t in (m.token0_id, m.token1_id)]
        found |= {(m.batch_id, t) for t in sides if t}
        if None not in (*sides, m.token0_decimals, m.token1_decimals, m.sqrt_price) and m.sqrt_price > 0:
            rate = (m.sqrt_price / 2**96) ** 2 * 10.0 ** (m.token0_decimals - m.token1_decimals)
            links += [(m.batch_id, sides[0], sides[1], m.amount_token1, rate, m.row_seq), (m.batch_id, sides[1], sides[0], m.amount_token0, 1 / rate, m.row_seq)]
    hop = 0
    while True:
        hop, options = hop + 1, {}
        for batch, token, other, amount, worth, seq in links:
            if (batch, token) not in prices and (batch, other) in prices:
                known = prices[batch, other][0]
                options.setdefault((batch, token), []).append(((amount or 0) * known, -seq, known * worth))
        if not options:
            return [(*key, *prices.get(key, (None, None))) for key in found]
        prices |= {key: (max(own)[2], hop) for key, own in options.items()}


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_token_prices_match_plain_rounds(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = plain_prices(*[read_table(spark, tables, name).collect() for name in ("pool_metrics", "token_prices")])
    got = liquidity.fill_token_prices(spark, tables).collect()
    assert max(r.hops or 0 for r in got) > 0
    assert_same(got, want)


def test_prices_pass_through_several_pools(spark):
    """Made-up chain of pools a-b-c-d, one with an unknown amount, and an island without prices."""
    pools = [("A", "b", 2.0, 10.0, 5.0), ("B", "c", 3.0, 1.0, None), ("b", "C", 4.0, 9.0, 9.0), ("c", "d", 0.5, 1.0, 1.0), ("x", "y", 1.0, 1.0, 1.0)]
    rows = [{"batch_id": 1, "row_seq": i, "token0_id": a, "token1_id": b, "token0_decimals": 6, "token1_decimals": 6,
             "sqrt_price": root * 2.0**96, "amount_token0": x, "amount_token1": y} for i, (a, b, root, x, y) in enumerate(pools)]
    metrics = spark.createDataFrame(rows, "batch_id long, row_seq int, token0_id string, token1_id string, token0_decimals int, "
                                          "token1_decimals int, sqrt_price double, amount_token0 double, amount_token1 double")
    quotes = spark.createDataFrame([(1, 0, "a", 8.0)], TABLE_DDL["token_prices"])
    got = {r.token_id: (r.price_usd, r.hops) for r in markets.fill_token_prices(metrics, quotes).collect()}
    assert got == {"a": (8.0, 0), "b": (2.0, 1), "c": (0.125, 2), "d": (0.5, 3), "x": (None, None), "y": (None, None)}


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_net_returns_match_plain_sums(spark, request, folder):
    from yieldlake.operators.returns import YEAR_SECONDS, position_spans

    tables = request.getfixturevalue(folder)
    positions = read_table(spark, tables, "pool_positions")
    runs = sorted(r.batch_id for r in positions.select("batch_id").distinct().collect())
    aprs = {(r.batch_id, r.pool_id.lower()): r.final_apr or 0.0 for r in ingest.ingest_pools(spark, tables).collect() if r.pool_id}
    totals = {}
    for p in position_spans(positions).collect():
        accrued = sum(aprs.get((run, p.pool_id), 0) / 100 * (after - run) / YEAR_SECONDS
                      for run, after in zip(runs, runs[1:]) if p.first_batch <= run < p.last_batch)
        own = totals.setdefault(p.pool_id, [0, 0.0, 0.0, 0.0])
        for i, value in enumerate((1, p.hold_value, p.pool_value, p.pool_value * accrued)):
            own[i] += value
    want = [(pool, n, held, value, earned, (value + earned) / held if held else None) for pool, (n, held, value, earned) in totals.items()]
    assert want
    assert_same(liquidity.lp_net_return(spark, tables).collect(), want, rel=1e-6)


def brings_data(row):
    try:
        value = json.loads(row.body) if row.status == 200 and row.body is not None else ...
    except ValueError:
        return False
    if isinstance(value, dict):
        return not (value.keys() & {"error", "errors"} or value.get("isSuccess") is False or value.get("code", 200) != 200)
    return value is not ...


def plain_outages(rows):
    runs, up = {}, set()
    for r in rows:
        collector = next(name for name, feeds in COLLECTOR_FEEDS.items() if r.feed in feeds)
        runs.setdefault(collector, set()).add(r.batch_id)
        if brings_data(r):
            up.add((r.feed, r.batch_id))
    found = []
    for collector, batches in runs.items():
        for feed in COLLECTOR_FEEDS[collector]:
            series = [(good, list(own)) for good, own in groupby(sorted(batches), key=lambda b: (feed, b) in up)]
            for i, (good, own) in enumerate(series):
                if not good:
                    found.append((feed, own[0], len(own), series[i + 1][1][0] if i + 1 < len(series) else None))
    return found


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir", "odd_dir"])
def test_outages_match_plain_series(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = plain_outages(read_table(spark, tables, "payloads").collect())
    assert want
    assert_same(landing.feed_outages(spark, tables).collect(), want)


def test_outages_of_made_up_runs(spark):
    from tests.landing_rows import landing as landed
    from tests.landing_rows import reply

    bodies = ["[]", '{"error": null}', '{"isSuccess": false}', None, '{"code": 500}', '{"code": 200}', '{"code": 200} {', "NaN"]
    rows = [reply("quotes", 1_748_736_000 + 3600 * i, body) for i, body in enumerate(bodies)] + [reply("site", 1_748_736_000, "{}")]
    got = {tuple(r) for r in landing_operators.feed_outages(landed(spark, rows)).collect()}
    at = [1_748_736_000 + 3600 * i for i in range(8)]
    assert got == {("quotes", at[1], 4, at[5]), ("quotes", at[6], 1, at[7]), ("staking", at[0], 1, None)}
