"""Validators, numeric inference, quarantine, change detection and sketches against plain Python."""

from __future__ import annotations

import math
import re

import pytest

from tests import brute
from tests.compare import assert_same
from yieldlake.plans import history, ingest, landing, liquidity

FOLDERS = ["small_dir", "odd_dir"]


def _payloads(request, folder):
    tables = request.getfixturevalue(folder)
    return tables, brute.load(tables, "payloads")


@pytest.mark.parametrize("folder", FOLDERS)
def test_validators(spark, request, folder):
    tables, payloads = _payloads(request, folder)
    assert_same(landing.validate_required_keys(spark, tables).collect(), brute.validate_required_keys(payloads))
    assert_same(landing.validate_non_negative(spark, tables).collect(), brute.validate_non_negative(payloads))


@pytest.mark.parametrize("folder", FOLDERS)
def test_infer_numeric_columns(spark, request, folder):
    tables, payloads = _payloads(request, folder)
    tokens = {"NaN", "nan", "NAN", "Inf", "INF", "-Inf", "-INF"}
    groups = {}
    for batch, _, metric, value in brute.flatten_site(payloads):
        if value is None or (isinstance(value, float) and not math.isfinite(value)) or (isinstance(value, str) and value in tokens):
            groups.setdefault((batch, metric), [])
            continue
        groups.setdefault((batch, metric), []).append(brute.text(value))
    want = [(b, m, all(brute.DECIMAL_TEXT.match(v) for v in vals), len(vals)) for (b, m), vals in groups.items()]
    assert_same(landing.infer_numeric_columns(spark, tables).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_farm_apr_quarantine(spark, request, folder):
    tables, payloads = _payloads(request, folder)
    want = [
        (b, a, "error" if isinstance(v, dict) else "not_a_number", (brute.text(v.get("error")) if isinstance(v, dict) else None))
        for b, a, v in _farm_values(payloads)
        if isinstance(v, dict) or brute.number(v) is None
    ]
    assert_same(landing.farm_apr_quarantine(spark, tables).collect(), want)


def _farm_values(payloads):
    for (_, batch), body in brute.counting(payloads, "farm_apr").items():
        value, ok = brute.parse(body)
        if ok and isinstance(value, dict):
            for k, v in value.items():
                yield batch, k, v


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_staking_outcomes(spark, request, folder):
    tables, payloads = _payloads(request, folder)
    want = [(b,) + o for b, o in brute.staking_outcomes(payloads).items()]
    assert_same(ingest.ingest_staking(spark, tables).collect(), want)


def test_batch_fingerprint_equal_exactly_when_content_equal(spark, small_dir):
    payloads = brute.load(small_dir, "payloads")
    got = {(r.collector, r.batch_id): r.data_hash for r in ingest.batch_fingerprint(spark, small_dir).collect()}
    site, staking, quotes = (brute.counting(payloads, f) for f in ("site", "staking", "quotes"))
    content = {}
    for collector, b in got:
        if collector == "bifrost":
            content[(collector, b)] = (brute.canonical(site.get((None, b))), brute.canonical(staking.get((None, b))))
        else:
            content[(collector, b)] = brute.canonical(quotes.get((None, b)))
    keys = sorted(got)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if a[0] == b[0]:
                assert (got[a] == got[b]) == (content[a] == content[b])


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_apy_quantiles_within_rank_error(spark, small_dir):
    history_rows = history.unified_yield_history(spark, small_dir).collect()
    for row in history.apy_quantiles_by_chain(spark, small_dir).collect():
        apys = [float(r.apy) for r in history_rows if r.chain == row.chain and r.apy is not None]
        assert row.n == len(apys)
        for q, est in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert _rank_ok(apys, est, q)


def test_landing_lag_quantiles_within_rank_error(spark, small_dir):
    payloads = brute.load(small_dir, "payloads")
    lags = {}
    for r in payloads.itertuples():
        lags.setdefault(r.feed, []).append((r.landed_at - r.fetched_at).total_seconds())
    for row in landing.landing_lag_quantiles(spark, small_dir).collect():
        values = lags[row.feed]
        assert row.n == len(values) and row.max_lag == max(values)
        for q, est in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            assert _rank_ok(values, est, q)


def test_approx_distinct_positions_within_5_percent(spark, small_dir):
    positions = brute.load(small_dir, "pool_positions")
    exact = positions.assign(p=positions.pool_id.str.lower()).groupby("p").position_id.nunique().to_dict()
    for row in liquidity.approx_distinct_positions(spark, small_dir).collect():
        assert abs(row.distinct_positions - exact[row.pool_id]) <= 0.05 * exact[row.pool_id]


def test_capped_reserves_use_at_most_the_caps(spark, small_dir):
    rows = ingest.capped_pool_reserves(spark, small_dir).collect()
    per_batch = {}
    for r in rows:
        per_batch[r.batch_id] = per_batch.get(r.batch_id, 0) + 1
        assert 0 < r.positions <= 1000
    assert max(per_batch.values()) <= 55
    full = {(r.batch_id, r.pool_id): r for r in liquidity.pool_reserves(spark, small_dir).collect()}
    for r in rows:
        if r.positions < 1000:
            f = full[(r.batch_id, r.pool_id)]
            assert f.positions == r.positions and math.isclose(f.amount_token0, r.amount_token0, rel_tol=1e-9)


def test_top_pools_by_fees_order(spark, small_dir):
    deltas = landing.pool_24h_deltas(spark, small_dir).collect()
    top = landing.top_pools_by_fees(spark, small_dir).collect()
    by_batch = {}
    for r in deltas:
        if r.fees_usd_24h is not None:
            by_batch.setdefault(r.batch_id, []).append((-r.fees_usd_24h, r.pool_id))
    want = [(b, i + 1, p, -f) for b, items in by_batch.items() for i, (f, p) in enumerate(sorted(items)[:10])]
    assert_same(top, want)


def test_pool_apr_decoders(spark, small_dir):
    payloads = brute.load(small_dir, "payloads")
    want_pool, want_farm = [], []
    for (_, b), body in brute.counting(payloads, "pool_apr").items():
        v, ok = brute.parse(body)
        if ok and isinstance(v, dict) and v.get("isSuccess") is True and isinstance(v.get("result"), dict):
            want_pool += [(b, k, brute.number(x)) for k, x in v["result"].items()]
    for (_, b), body in brute.counting(payloads, "farming_apr").items():
        v, ok = brute.parse(body)
        res = v.get("result") if ok and isinstance(v, dict) else None
        if v and v.get("code") == 200 and isinstance(res, dict) and isinstance(res.get("pools"), dict):
            for k, x in res["pools"].items():
                rewards = x.get("tokenRewards") if isinstance(x, dict) else None
                want_farm.append((b, k, brute.number(x.get("apr")) if isinstance(x, dict) else None, brute.text(rewards) if rewards is not None else "{}"))
    assert_same(landing.decode_pool_aprs(spark, small_dir).collect(), want_pool)
    assert_same(landing.decode_farming_aprs(spark, small_dir).collect(), want_farm, json_cols=(3,))


def test_feed_freshness_at_an_earlier_moment(spark, small_dir):
    import datetime as dt

    payloads = brute.load(small_dir, "payloads")
    as_of = dt.datetime(2025, 6, 10, 12, 0, 0)
    stamp = as_of.replace(tzinfo=dt.timezone.utc)
    want = []
    for feed in ["site", "staking", "farm_apr", "tvl", "volume", "quotes", "pool_apr", "farming_apr", "pools"]:
        rows = payloads[(payloads.feed == feed) & (payloads.status == 200) & (payloads.landed_at <= stamp)]
        if rows.empty:
            want.append((feed, None, None, False))
            continue
        last = rows.fetched_at.max().to_pydatetime()
        age = int((stamp - last).total_seconds())
        want.append((feed, last, age, age < 3600))
    got = landing.feed_freshness(spark, small_dir, as_of=as_of, max_age_seconds=3600).collect()
    assert_same(got, want)
