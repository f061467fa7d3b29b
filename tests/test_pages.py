"""Paged replies against plain Python: complete pools, their positions and the requests still to send."""

from __future__ import annotations

import json

import pytest

from tests.compare import assert_same
from yieldlake.operators import pages
from yieldlake.plans import ingest, liquidity
from yieldlake.sources.tables import read_table


def parsed(row):
    """The JSON value of a status-200 reply, or Ellipsis."""
    try:
        return json.loads(row.body) if row.status == 200 and row.body is not None else ...
    except ValueError:
        return ...


def listed(value, name):
    data = value.get("data") if isinstance(value, dict) else None
    found = data.get(name) if isinstance(data, dict) else None
    return found if isinstance(found, list) else None


def plain_positions(rows):
    """{(batch, pool, position): row} and {(batch, pool): first missing page}."""
    replies = {}
    for r in sorted((r for r in rows if r.feed == "positions" and r.key is not None), key=lambda r: r.landed_at):
        if (items := listed(parsed(r), "positions")) is not None:
            replies.setdefault((r.batch_id, r.key.lower()), {})[r.page] = r.fetched_at, items
    found, missing = {}, {}
    for (batch, pool), own in replies.items():
        page = 0
        while page in own and len(own[page][1]) >= 1000:
            page += 1
        if page not in own:
            missing[batch, pool] = page
            continue
        for at in range(page + 1):
            fetched, items = own[at]
            for i in items:
                p = i["pool"]
                found[batch, pool, i["id"]] = (
                    batch, pool, i["id"], int(i["tickLower"]["tickIdx"]), int(i["tickUpper"]["tickIdx"]), i["liquidity"],
                    int(p["tick"]), p["sqrtPrice"], int(p["token0"]["decimals"]), int(p["token1"]["decimals"]), fetched)
    return found, missing


def plain_requests(payloads, paged):
    wanted, good, last = set(), set(), {}
    for is_paged, rows in ((False, payloads), (True, paged)):
        for r in sorted(rows, key=lambda r: r.landed_at):
            key = r.key.lower() if r.feed == "positions" and r.key else r.key
            request = r.batch_id, r.feed, key, r.page if is_paged else 0
            value = parsed(r)
            if value is not ... and not (isinstance(value, dict) and value.keys() & {"error", "errors"}):
                good.add(request)
                last[is_paged, request] = value
            if key is not None or r.feed not in ("tvl", "volume", "positions"):
                wanted.add(request)
    for (is_paged, (batch, feed, key, page)), value in last.items():
        if feed == "farm_apr" and isinstance(value, dict):
            wanted |= {(batch, f, name, 0) for f in ("tvl", "volume") for name in value}
        items = listed(value, feed) if is_paged else None
        if items is not None:
            if feed == "pools":
                wanted |= {(batch, "positions", p["id"].lower(), 0) for p in items}
            if len(items) >= {"pools": 55, "positions": 1000}[feed]:
                wanted.add((batch, feed, key, page + 1))
    return wanted - good


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_positions_match_plain_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = ingest.ingest_positions(spark, tables)
    replies = read_table(spark, tables, "paged_payloads")
    found, missing = plain_positions(replies.collect())
    assert found and missing
    assert_same(rows.collect(), list(found.values()))
    assert {(r.batch_id, r.pool_id): r.missing_page for r in pages.incomplete_pools(replies).collect()} == missing


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_requests_match_plain_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = ingest.collector_requests(spark, tables).collect()
    want = plain_requests(*[read_table(spark, tables, t).collect() for t in ("payloads", "paged_payloads")])
    assert sorted(map(str, want)) == sorted(str(tuple(r[:4])) for r in rows)
    for r in rows:
        assert r.url.startswith("https://") and (r.body is None) == (r.feed not in ("pools", "positions"))
        if r.body:
            query = json.loads(r.body)["query"]
            assert f"skip: {r.page * (55 if r.feed == 'pools' else 1000)}" in query and query.count("{") == query.count("}")
            assert r.feed == "pools" or f'"{r.key}"' in query


def test_fetched_positions_refresh_reserves(spark, tiny_dir, scratch_dir):
    for _ in range(2):  # a rerun adds nothing
        ingest.store_positions(spark, tiny_dir, scratch_dir)
    stored = read_table(spark, scratch_dir, "pool_positions")
    assert_same(stored.select(*pages.POSITION_COLUMNS).collect(), ingest.ingest_positions(spark, tiny_dir).collect())
    assert liquidity.pool_reserves(spark, scratch_dir).count() > 0
