"""The fetcher with a fake transport: statuses land as data, retries back off."""

from __future__ import annotations

from yieldlake.sources.fetch import call_with_backoff, fetch_payloads


class FlakyTransport:
    """Made-up remote side: 503 twice for 'tvl', then a body; 404 for 'volume'; raises for 'pools'."""

    def __init__(self):
        self.calls = {}

    def __call__(self, request, timeout):
        n = self.calls.get(request["feed"], 0)
        self.calls[request["feed"]] = n + 1
        if request["feed"] == "tvl":
            return (503, None) if n < 2 else (200, '[{"tvl_usd": 1}]')
        if request["feed"] == "pools":
            raise TimeoutError("read timed out")
        return 404, "not found"


def test_backoff_then_success():
    waits = []
    status, body, _ = call_with_backoff(FlakyTransport(), {"feed": "tvl"}, 1.0, 3, 0.5, sleep=waits.append)
    assert (status, body) == (200, '[{"tvl_usd": 1}]') and waits == [0.5, 1.0]


def test_fetch_lands_every_request(spark):
    requests = spark.createDataFrame(
        [("tvl", "1", 10), ("volume", "1", 10), ("pools", None, 10)], "feed string, key string, batch_id long"
    )
    rows = {r.feed: r for r in fetch_payloads(requests, FlakyTransport(), retries=3, backoff=0.0, partitions=2).collect()}
    assert rows["tvl"].status == 200 and rows["volume"].status == 404
    assert rows["pools"].status == 599 and "TimeoutError" in rows["pools"].body
    assert all(r.landed_at >= r.fetched_at for r in rows.values())


class QuoteServer:
    """Made-up remote side answering TVL and volume requests for two assets."""

    def __call__(self, request, timeout):
        if request["feed"] == "tvl":
            return 200, f'[{{"tvl_usd": {100 * int(request["key"])}}}]'
        return 200, f'[{{"volume_usd": 1}}, {{"volume_usd": {int(request["key"])}}}]'


def test_fetched_replies_land_and_decode(spark, scratch_dir):
    from yieldlake.operators.decode import decode_latest_volume, decode_tvl
    from yieldlake.sources.sinks import append_landing
    from yieldlake.sources.tables import read_table

    requests = spark.createDataFrame(
        [(f, k, 7) for f in ("tvl", "volume") for k in ("1", "2")], "feed string, key string, batch_id long"
    )
    for _ in range(2):  # a retried fetch run replaces its replies
        append_landing(fetch_payloads(requests, QuoteServer(), partitions=2), scratch_dir)
    landed = read_table(spark, scratch_dir, "payloads")
    assert landed.count() == 4
    assert sorted((r.asset_id, r.tvl_usd) for r in decode_tvl(landed).collect()) == [("1", 100.0), ("2", 200.0)]
    assert sorted((r.asset_id, r.volume_usd) for r in decode_latest_volume(landed).collect()) == [("1", 1.0), ("2", 2.0)]


def test_timeouts_are_retried_with_backoff():
    from yieldlake.sources.fetch import call_with_backoff

    waits, calls = [], []

    def times_out_twice(request, timeout):
        calls.append(request)
        if len(calls) < 3:
            raise TimeoutError("made up for the test")
        return 200, "[]"

    status, body, _ = call_with_backoff(times_out_twice, {}, 1.0, retries=3, backoff=0.5, sleep=waits.append)
    assert (status, body, len(calls), waits) == (200, "[]", 3, [0.5, 1.0])


def test_large_replies_are_passed_on_before_all_are_there():
    from yieldlake.sources.fetch import HELD_TEXT, in_frames

    replies = [{"status": 200, "body": "x" * (HELD_TEXT // 2)} for _ in range(5)] + [{"status": 599, "body": None}]
    frames = list(in_frames(iter(replies), ["status", "body"]))
    assert [len(frame) for frame in frames] == [2, 2, 2]
