"""The report of collector runs against plain counts and the rows that the store jobs write."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.compare import assert_same
from yieldlake.plans import ingest, landing, runs
from yieldlake.schemas import COLLECTOR_FEEDS
from yieldlake.sources.tables import read_table


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_report_agrees_with_what_the_jobs_return(spark, request, folder):
    tables = request.getfixturevalue(folder)
    collector = {feed: name for name, feeds in COLLECTOR_FEEDS.items() for feed in feeds}
    replies = {tuple(r) for r in read_table(spark, tables, "payloads").collect()}
    count = Counter((collector[r[0]], r[2]) for r in replies)
    failed = Counter((collector[r[0]], r[2]) for r in replies if r[5] != 200)
    staking = {r.batch_id: r.site_rows + r.staking_rows for r in ingest.ingest_staking(spark, tables).collect() if r.outcome == "stored"}
    stored = Counter({("bifrost", batch): n for batch, n in staking.items()})
    for name, job in (("hydration", ingest.ingest_asset_yields), ("hydration_price", ingest.ingest_prices), ("moonbeam", ingest.ingest_pools)):
        stored.update((name, r.batch_id) for r in job(spark, tables).select("batch_id").collect())
    aside = Counter(("hydration", r.batch_id) for r in landing.farm_apr_quarantine(spark, tables).collect())
    aside.update({("hydration_price", r.batch_id): r.kept_rows for r in ingest.price_batch_outcomes(spark, tables).collect() if r.outcome == "rejected"})
    nulled = Counter(("bifrost", r.batch_id) for r in landing.null_non_finite(spark, tables).filter("was_nulled").collect() if r.batch_id in staking)
    want = [(*run, n, failed[run], stored[run], aside[run], nulled[run]) for run, n in count.items()]
    assert sum(aside.values()) and sum(nulled.values())
    assert_same(runs.collector_run_report(spark, tables).collect(), want)


def test_a_rerun_replaces_its_figures(spark, tiny_dir, scratch_dir):
    for _ in range(2):
        runs.store_run_report(spark, tiny_dir, scratch_dir)
    kept = spark.read.parquet(f"{scratch_dir}/run_report.parquet")
    assert kept.count() == runs.collector_run_report(spark, tiny_dir).count()
