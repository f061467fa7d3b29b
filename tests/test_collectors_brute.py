"""Collector jobs and pool reserves against plain-Python versions of the same rules."""

from __future__ import annotations

import math

import pytest

from tests import brute
from tests.compare import assert_same
from yieldlake.plans import ingest, landing

FOLDERS = ["small_dir", "odd_dir"]


def _tables(request, folder):
    tables = request.getfixturevalue(folder)
    return tables, brute.load(tables, "payloads")


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_asset_yields(spark, request, folder):
    tables, payloads = _tables(request, folder)
    want = brute.asset_yields(payloads, brute.load(tables, "asset_registry"))
    assert_same(ingest.ingest_asset_yields(spark, tables).collect(), want, rel=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_batch_outcomes(spark, request, folder):
    tables, payloads = _tables(request, folder)
    want = brute.price_outcomes(payloads, brute.load(tables, "asset_registry"))
    assert_same(ingest.price_batch_outcomes(spark, tables).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_prices_rows(spark, request, folder):
    tables, payloads = _tables(request, folder)
    rows = []
    brute.price_outcomes(payloads, brute.load(tables, "asset_registry"), stored_rows=rows)
    assert_same(ingest.ingest_prices(spark, tables).collect(), rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_pools(spark, request, folder):
    tables, payloads = _tables(request, folder)
    reserves = brute.reserves(brute.load(tables, "pool_positions"))
    pools = brute.pools(payloads)

    def apr_map(feed, accept, get):
        out = {}
        for (_, b), body in brute.counting(payloads, feed).items():
            v, ok = brute.parse(body)
            if ok and isinstance(v, dict) and accept(v) and isinstance(get(v), dict):
                out.update({(b, k): x for k, x in get(v).items()})
        return out

    pool_apr = apr_map("pool_apr", lambda v: v.get("isSuccess") is True, lambda v: v.get("result"))
    farming = apr_map(
        "farming_apr", lambda v: v.get("code") == 200, lambda v: (v.get("result") or {}).get("pools") if isinstance(v.get("result"), dict) else None
    )
    want = []
    for (b, pid), (item, _, bucket) in pools.items():
        pa = brute.number(pool_apr[(b, pid)]) if (b, pid) in pool_apr else 0.0
        f = farming.get((b, pid))
        fa = (brute.number(f.get("apr")) if isinstance(f, dict) else None) if (b, pid) in farming else 0.0
        _, a0, a1 = reserves.get((b, (pid or "").lower()), (0, 0.0, 0.0))
        vol, fee = brute.number(item.get("volumeUSD")), brute.number(item.get("feesUSD"))
        v24 = None if bucket is None or vol is None or bucket[2] is None else vol - bucket[2]
        f24 = None if bucket is None or fee is None or bucket[3] is None else fee - bucket[3]
        tx = brute.number(item.get("txCount"))
        want.append((
            b, pid, brute.text((item.get("token0") or {}).get("symbol")), brute.text((item.get("token1") or {}).get("symbol")),
            None if tx is None else int(tx), vol, v24, fee, f24, a0, a1, pa, fa,
            None if pa is None or fa is None else pa + fa,
        ))
    assert_same(ingest.ingest_pools(spark, tables).collect(), want, rel=1e-9)


def test_flatten_pools_and_lookback(spark, small_dir):
    payloads = brute.load(small_dir, "payloads")
    want_flat, want_look = [], []
    for (b, pid), (item, n_hours, bucket) in brute.pools(payloads).items():
        t0, t1 = item.get("token0") or {}, item.get("token1") or {}

        def whole(x):
            n = brute.number(x)
            return None if n is None else int(n)

        want_flat.append((
            b, pid, brute.text(t0.get("id")), brute.text(t0.get("symbol")), brute.text(t0.get("name")), whole(t0.get("decimals")),
            brute.text(t1.get("id")), brute.text(t1.get("symbol")), brute.text(t1.get("name")), whole(t1.get("decimals")),
            brute.number(item.get("liquidity")), brute.number(item.get("sqrtPrice")), whole(item.get("tick")),
            brute.number(item.get("volumeUSD")), whole(item.get("txCount")), brute.number(item.get("feesUSD")), n_hours,
        ))
        want_look.append((b, pid) + ((None, None, None) if bucket is None else (int(bucket[0]), bucket[2], bucket[3])))
    assert_same(landing.flatten_pools(spark, small_dir).collect(), want_flat, rel=1e-12)
    assert_same(landing.lookback_24h(spark, small_dir).collect(), want_look, rel=1e-12)


def test_capped_pool_reserves(spark, small_dir):
    payloads = brute.load(small_dir, "payloads")
    capped = brute.reserves(brute.load(small_dir, "pool_positions"), brute.first_pools(payloads), 1000)
    got = {(r.batch_id, r.pool_id): (r.positions, r.amount_token0, r.amount_token1) for r in ingest.capped_pool_reserves(spark, small_dir).collect()}
    assert set(got) == set(capped)
    for key, (n, a0, a1) in capped.items():
        assert got[key][0] == n
        assert math.isclose(got[key][1], a0, rel_tol=1e-9, abs_tol=1e-300)
        assert math.isclose(got[key][2], a1, rel_tol=1e-9, abs_tol=1e-300)
