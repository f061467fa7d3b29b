"""Fetching page after page from a made-up service, with failures, restarts and repairs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from yieldlake.operators import pages, pools
from yieldlake.plans import fetching, ingest
from yieldlake.sources.fetch import HttpTransport, fetch_payloads
from yieldlake.sources.tables import read_table

RUN = 1_751_328_146
#: Position counts of the pools that have any; the other pools have none.
HELD = {"0xa0": 2300, "0xa1": 1500, "0xa2": 1000, "0xa3": 3}
POOLS = [f"0xA{i}" for i in range(60)]


def position(pool, number):
    return {
        "id": f"{pool}-{number}", "tickLower": {"tickIdx": "-100"}, "tickUpper": {"tickIdx": str(100 + number)}, "liquidity": str(10**9 + number),
        "pool": {"tick": "0", "sqrtPrice": str(2**96), "token0": {"decimals": "6"}, "token1": {"decimals": "6"}},
    }


class Service:
    """Made-up service: the second page of one pool is down, another pool fails at first, and a list is cut off."""

    def __init__(self, down=True):
        self.down = down

    def __call__(self, request, timeout):
        assert json.loads(request["body"])["query"]
        at = request["page"]
        if request["feed"] == "pools":
            return 200, json.dumps({"data": {"pools": [{"id": pool} for pool in POOLS[55 * at:55 * at + 55]]}})
        pool = request["key"]
        if self.down and (pool, at) == ("0xa1", 1):
            return 502, "bad gateway"
        if pool == "0xa3" and request["tries"] == 1:
            return 200, '{"data": {"positions": [{"id"'
        if pool == "0xa2" and request["tries"] < 3:
            return 200, '{"errors": [{"message": "timeout"}]}'
        return 200, json.dumps({"data": {"positions": [position(pool, i) for i in range(HELD.get(pool, 0))][1000 * at:1000 * at + 1000]}})


def sender(service):
    return lambda requests: fetch_payloads(requests, service, retries=0, backoff=0.0, partitions=2)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("fetched"))
    runs = spark.createDataFrame([(RUN,)], "batch_id long")
    first = fetching.refresh_pool_reserves(spark, runs, out, sender(Service())).collect()
    return out, runs, {r.pool_id: r for r in first}


def expected(spark, pool):
    rows = [(RUN, pool, f"{pool}-{i}", -100, 100 + i, str(10**9 + i), 0, str(2**96), 6, 6, None) for i in range(HELD[pool])]
    frame = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(pages.POSITION_COLUMNS, (
        "long", "string", "string", "int", "int", "string", "int", "string", "int", "int", "timestamp"))))
    row = pools.pool_reserves(frame).first()
    return row.positions, pytest.approx(row.amount_token0), pytest.approx(row.amount_token1)


def test_every_pool_is_fetched_or_set_aside(spark, refreshed):
    out, _, found = refreshed
    assert len(found) == 60
    assert {pool: r.pages for pool, r in found.items() if pool in HELD} == {"0xa0": 3, "0xa1": 1, "0xa2": 2, "0xa3": 1}
    for pool in ("0xa0", "0xa2", "0xa3"):
        assert found[pool].missing_page is None and tuple(found[pool])[4:] == expected(spark, pool)
    assert tuple(found["0xa1"])[3:] == (1, None, None, None)
    assert tuple(found["0xa9"])[2:] == (1, None, 0, 0.0, 0.0)
    assert [tuple(r) for r in ingest.incomplete_pools(spark, out).collect()] == [(RUN, "0xa1", 1)]


def test_a_later_run_asks_only_for_what_is_missing(spark, refreshed):
    out, runs, _ = refreshed
    before = read_table(spark, out, "paged_payloads").count()
    again = fetching.refresh_pool_reserves(spark, runs, out, sender(Service(down=False)))
    assert tuple(again.filter("pool_id = '0xa1'").first())[2:4] == (2, None)
    assert tuple(again.filter("pool_id = '0xa1'").first())[4:] == expected(spark, "0xa1")
    assert read_table(spark, out, "paged_payloads").count() == before + 1
    assert ingest.incomplete_pools(spark, out).count() == 0
    assert fetching.fetch_pages(spark, runs, out, sender(Service())) == 0


def test_http_calls_carry_the_query(spark):
    asked = spark.createDataFrame([(RUN, "positions", "0xa0", 2), (RUN, "tvl", "5", 0)], "batch_id long, feed string, key string, page int")
    posted, got = (HttpTransport.call(r.asDict()) for r in pages.with_call(asked, "https://gateway.example/").orderBy("feed").collect())
    assert posted.get_method() == "POST" and "skip: 2000" in json.loads(posted.data)["query"]
    assert posted.get_header("Content-type") == "application/json"
    assert (got.get_method(), got.data, got.full_url) == ("GET", None, "https://gateway.example/tvl/5")


def test_pools_on_pages_after_a_gap_do_not_count(spark):
    full = json.dumps({"data": {"pools": [{"id": f"0xB{i}"} for i in range(55)]}})
    rows = [(RUN, "pools", None, page, 200, body) for page, body in ((0, full), (2, '{"data": {"pools": [{"id": "0xc"}]}}'))]
    replies = spark.createDataFrame(rows, "batch_id long, feed string, key string, page int, status int, body string")
    listed = pages.listed_pages(replies.withColumn("landed_at", F.current_timestamp()))
    assert pages.reached_pools(listed).count() == 55
