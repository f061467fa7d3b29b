"""The command-line runner lists the jobs and runs one over a folder."""

from __future__ import annotations

from yieldlake.__main__ import jobs, main


def test_lists_every_job_that_needs_only_a_folder():
    names = set(jobs())
    assert {"unified_yields", "pool_reserves", "market_snapshot", "stream_ingest"} <= names
    assert not any(n.startswith("store_") for n in names)


def test_runs_a_job_to_parquet(spark, tiny_dir, scratch_dir):
    assert main(["latest_batch", tiny_dir, "--out", f"{scratch_dir}/out"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 5
