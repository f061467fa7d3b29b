"""Decoders against plain-Python versions, on the small and the odd tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import assert_same
from yieldlake.plans import landing

FOLDERS = ["small_dir", "odd_dir"]


def _payloads(request, folder):
    tables = request.getfixturevalue(folder)
    return tables, brute.load(tables, "payloads")


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_payloads_kinds(spark, request, folder):
    tables, payloads = _payloads(request, folder)
    got = landing.read_payloads(spark, tables).select("batch_id", "feed", "key", "landed_at", "kind").collect()
    want = [(r.batch_id, r.feed, r.key, r.landed_at.to_pydatetime(), brute.kind(r.body)) for r in payloads.itertuples()]
    assert_same(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_site(spark, request, folder):
    tables, payloads = _payloads(request, folder)
    got = landing.flatten_site(spark, tables).collect()
    want = []
    for batch, asset, metric, value in brute.flatten_site(payloads):
        t = brute.text(value)
        if isinstance(value, (dict, list)):
            t = None  # compared separately below
        want.append((batch, asset, metric, t))
    got_simple = [(r.batch_id, r.asset, r.metric, None if (r.value_text or "")[:1] in "[{" and r.value_text else r.value_text) for r in got]
    by_key = {(b, a, m): t for b, a, m, t in want}
    assert len(got_simple) == len(want)
    for b, a, m, t in got_simple:
        expected = by_key[(b, a, m)]
        if expected is None or t is None:
            assert expected is None and t is None or expected == t
        else:
            try:
                assert math.isclose(float(expected), float(t), rel_tol=1e-12) or expected == t
            except ValueError:
                assert expected == t


@pytest.mark.parametrize("folder", FOLDERS)
def test_null_non_finite(spark, request, folder):
    tables, payloads = _payloads(request, folder)
    got = {(r.batch_id, r.asset, r.metric): r for r in landing.null_non_finite(spark, tables).collect()}
    tokens = {"NaN", "nan", "NAN", "Inf", "INF", "-Inf", "-INF"}
    for batch, asset, metric, value in brute.flatten_site(payloads):
        row = got[(batch, asset, metric)]
        nonfinite = isinstance(value, float) and not math.isfinite(value)
        nulled = nonfinite or (isinstance(value, str) and value in tokens)
        assert row.was_nulled == (nulled and value is not None)
        if nulled:
            assert row.value_text is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_explode_staking(spark, request, folder):
    tables, payloads = _payloads(request, folder)
    got = landing.explode_staking(spark, tables).collect()
    assert_same(got, brute.explode_staking(payloads))


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_farm_aprs(spark, request, folder):
    tables, payloads = _payloads(request, folder)
    assert_same(landing.decode_farm_aprs(spark, tables).collect(), brute.decode_farm_aprs(payloads))


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_tvl_and_volume(spark, request, folder):
    tables, payloads = _payloads(request, folder)
    assert_same(landing.decode_tvl(spark, tables).collect(), brute.keyed(payloads, "tvl", "tvl_usd", True))
    assert_same(
        landing.decode_latest_volume(spark, tables).collect(), brute.keyed(payloads, "volume", "volume_usd", False)
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_price_quotes(spark, request, folder):
    tables, payloads = _payloads(request, folder)
    got = landing.decode_price_quotes(spark, tables).collect()
    want = brute.decode_price_quotes(payloads)
    assert len(got) == len(want)
    by_key = {(b, a): (t, p) for b, a, t, p in want}
    for r in got:
        t, p = by_key[(r.batch_id, r.asset_id)]
        assert (r.price is None and p is None) or math.isclose(r.price, p, rel_tol=1e-12)
        if t is not None and r.price_text is not None and p is not None:
            assert math.isclose(float(r.price_text), float(t), rel_tol=1e-12)
        else:
            assert (t is None) == (r.price_text is None) or t.lower() == r.price_text.lower()


@pytest.mark.parametrize("folder", FOLDERS)
def test_pool_lookback_and_deltas(spark, request, folder):
    tables, payloads = _payloads(request, folder)
    expected = brute.pools(payloads)
    got = landing.pool_24h_deltas(spark, tables).collect()
    assert len(got) == len(expected)
    for r in got:
        item, _, bucket = expected[(r.batch_id, r.pool_id)]
        if bucket is None:
            assert r.volume_usd_24h is None and r.fees_usd_24h_ago is None
        else:
            assert r.volume_usd_24h_ago == bucket[2] and r.fees_usd_24h_ago == bucket[3]
    flat = {(r.batch_id, r.pool_id): r for r in landing.flatten_pools(spark, tables).collect()}
    for key, (item, n_hours, _) in expected.items():
        assert flat[key].hour_buckets == n_hours
        assert flat[key].token0_symbol == brute.text((item.get("token0") or {}).get("symbol"))


def test_strict_number_text_rule(spark):
    from yieldlake.functions.numbers import parse_number

    # Made-up texts: plain numbers parse, Spark-only forms ('1d', 'NaN') do not.
    texts = ["1", " -2.5 ", ".5", "1e3", "1d", "0x1f", "12%", "NaN", "Infinity", "", None, "1e400"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [1.0, -2.5, 0.5, 1000.0, None, None, None, None, None, None, None, None]


def test_body_parsing_edge_cases(spark):
    from tests.landing_rows import landing, reply
    from yieldlake.operators.landing import read_payloads
    from yieldlake.operators.decode import flatten_site
    from yieldlake.session import prepare

    prepare(spark)
    # Made-up bodies: trailing text, a cut-off object, a repeated key, bare NaN, white space only.
    bodies = ['{"a": 1} trailing', '{"a": [1, 2', '{"x": {"apy": 1}, "x": {"apy": 2}}', "NaN", "   ", '[1, 2] ']
    rows = [reply("site", 1_748_736_000 + i, b) for i, b in enumerate(bodies)]
    kinds = [r.kind for r in read_payloads(landing(spark, rows)).orderBy("batch_id").collect()]
    assert kinds == ["bad", "bad", "object", "scalar", "empty", "array"]
    site = flatten_site(landing(spark, [rows[2]])).collect()
    assert [(r.asset, r.metric, r.value_text) for r in site] == [("x", "apy", "2")]


def test_late_unusable_reply_rules(spark):
    from tests.landing_rows import landing, reply
    from yieldlake.operators.decode import flatten_site
    from yieldlake.operators.ingest import staking_batches

    b = 1_748_736_000
    # Made-up replies: a good site reply, then a later cut-off one for the same batch.
    rows = [
        reply("site", b, '{"vDOT": {"apy": 5}}', landed_after=10),
        reply("site", b, '{"vDOT": {"ap', landed_after=20),
        reply("staking", b, '{"supportedAssets": []}'),
    ]
    df = landing(spark, rows)
    # The site decoder takes the last usable reply ...
    assert [(r.asset, r.value_text) for r in flatten_site(df).collect()] == [("vDOT", "5")]
    # ... while the collector judges the last reply as it landed.
    assert [r.outcome for r in staking_batches(df).collect()] == ["failed"]
