"""The unified table and the market snapshot: write steps and empty sources."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from yieldlake.plans import snapshot
from yieldlake.plans.current import unified_rows
from yieldlake.sources import sinks
from yieldlake.sources.tables import FactStore

FACTS = ["site_metrics", "staking_assets", "asset_yields", "asset_prices", "pool_metrics"]


def store_with_empty(spark, tables_dir, empty=None):
    store = FactStore.load(spark, tables_dir)
    if empty:
        store.facts[empty] = store.facts[empty].limit(0)
    return store


@pytest.mark.parametrize("empty", FACTS)
def test_unified_survives_an_empty_source(spark, tiny_dir, empty):
    rows = unified_rows(store_with_empty(spark, tiny_dir, empty)).collect()
    chains = {r.chain for r in rows}
    lost = {"site_metrics": "bifrost", "asset_yields": "hydration", "pool_metrics": "moonbeam"}.get(empty)
    assert chains == {"bifrost", "hydration", "moonbeam"} - ({lost} if lost else set())


def test_append_unified_replay_adds_nothing(spark, tiny_dir, scratch_dir):
    rows = unified_rows(FactStore.load(spark, tiny_dir))
    n = rows.count()
    for _ in range(2):
        sinks.append_unified(rows, scratch_dir, "2025-07-01 01:00:00")
    sinks.append_unified(rows, scratch_dir, "2025-07-01 02:00:00")
    stored = spark.read.parquet(f"{scratch_dir}/unified_yields.parquet")
    assert stored.count() == 2 * n
    assert stored.select("inserted_at").distinct().count() == 2


def test_snapshot_document_shape(spark, tiny_dir):
    payload = json.loads(snapshot.market_snapshot(spark, tiny_dir).first().payload)
    assert len(payload) == 14
    assert payload["combined_created_at"] == max(payload[f"created_at_{f}"] for f in ["bifrost", "moonbeam", "hydration", "hydration_price"])
    assert set(payload["hydration_price_data"][0]) == {"asset_id", "symbol", "price_usdt"}
    assert all(len(rec) == 6 for rec in payload["bifrost_data"])


@pytest.mark.parametrize("empty", FACTS)
def test_snapshot_empty_source_gives_empty_array(spark, tiny_dir, empty):
    doc = snapshot.market_snapshot_document(store_with_empty(spark, tiny_dir, empty))
    payload = json.loads(doc.first().payload)
    section = {"asset_yields": "hydration_data", "asset_prices": "hydration_price_data", "pool_metrics": "moonbeam_data"}.get(empty)
    if section:
        assert payload[section] == []
    assert len(payload) == 14


def test_snapshot_stored_only_when_changed(spark, tiny_dir, scratch_dir):
    doc = snapshot.market_snapshot(spark, tiny_dir)
    path = f"{scratch_dir}/snapshots"
    assert snapshot.append_snapshot(doc, path, "2025-07-01 01:00:00") is True
    assert snapshot.append_snapshot(doc, path, "2025-07-01 02:00:00") is False
    assert spark.read.parquet(path).count() == 1


def _section_sql(table, feed, fields):
    cols = ", ".join(fields)
    return f"""
        WITH c AS (SELECT * FROM {table}
                   WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = '{feed}'))
        SELECT {cols} FROM c
        WHERE batch_id = (SELECT batch_id FROM c ORDER BY created_at DESC, batch_id DESC LIMIT 1)"""


def _records(rows, fields):
    out = []
    for row in rows:
        rec = {}
        for f, v in zip(fields, row):
            if v is not None and not isinstance(v, str):
                v = float(v)
                if math.isnan(v) or math.isinf(v) or abs(v) > 1e308:
                    v = None
            rec[f] = v
        out.append(rec)
    return out


def _same_multiset(got, want):
    def key(rec):
        return json.dumps({k: (round(v, 9) if isinstance(v, float) else v) for k, v in rec.items()}, sort_keys=True)

    assert sorted(map(key, got)) == sorted(map(key, want))


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_snapshot_equals_sections_from_sql(spark, request, folder):
    from tests.compare import duck
    from yieldlake.plans.sql import reference_sql

    tables = request.getfixturevalue(folder)
    payload = json.loads(snapshot.market_snapshot(spark, tables).first().payload)
    sections = {
        "moonbeam_data": ("pool_metrics", "moonbeam", snapshot.SECTION_FIELDS["moonbeam_data"][1]),
        "hydration_data": ("asset_yields", "hydration", snapshot.SECTION_FIELDS["hydration_data"][1]),
        "hydration_price_data": ("asset_prices", "hydration_price", snapshot.SECTION_FIELDS["hydration_price_data"][1]),
    }
    for name, (table, feed, fields) in sections.items():
        _same_multiset(payload[name], _records(duck(tables, _section_sql(table, feed, fields)), fields))
    bifrost = ["Asset", "tvl", "apy", "apyBase", "apyReward", "price"]
    rows = duck(tables, f"SELECT {', '.join(bifrost)} FROM ({reference_sql('site_with_staking_price')})")
    _same_multiset(payload["bifrost_data"], _records(rows, bifrost))
    cross = [
        "Asset", "Bifrost_tvl", "Bifrost_apy", "Bifrost_apyBase", "Bifrost_apyReward", "Hydration_asset_id",
        "Hydration_symbol", "Hydration_farm_apr", "Hydration_pool_apr", "Hydration_total_apr",
        "Hydration_tvl_usd", "Hydration_volume_usd",
    ]
    _same_multiset(payload["bifrost_hydration_data"], _records(duck(tables, reference_sql("cross_protocol_yields")), cross))
    heads = {r[0]: r for r in duck(tables, reference_sql("feed_heads"))}
    for feed, (_, batch_id, created_at, combined) in heads.items():
        assert payload[f"batch_id_{feed}"] == batch_id
        stamp = None if created_at is None else created_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
        assert payload[f"created_at_{feed}"] == stamp
        assert payload["combined_created_at"] == combined.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
