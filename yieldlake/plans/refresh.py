"""The collectors' whole cycle: fetch, land, store, and rebuild the unified yields on top of the history."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.plans import ingest
from yieldlake.plans.current import unified_rows
from yieldlake.plans.runs import store_run_report
from yieldlake.schemas import FACT_TABLES
from yieldlake.session import prepare
from yieldlake.sources import sinks
from yieldlake.sources.fetch import HttpTransport, fetch_payloads
from yieldlake.sources.tables import WITHDRAWN, FactStore

log = logging.getLogger(__name__)

COLLECTORS = {
    "bifrost": ingest.store_staking,
    "hydration": ingest.store_asset_yields,
    "hydration_price": ingest.store_prices,
    "moonbeam": ingest.store_pools,
}


def combined_store(spark: SparkSession, *roots: str) -> FactStore:
    """The facts and ledger rows of several roots as one store; a root may lack tables."""
    def every(name: str) -> DataFrame:
        first, *rest = [sinks.stored_table(spark, root, name) for root in roots]
        for table in rest:
            first = first.unionByName(table)
        return first

    return FactStore({name: every(name) for name in FACT_TABLES}, every("batch_ledger").filter(F.col("status") != WITHDRAWN))


def store_landed(spark: SparkSession, tables_dir: str, out_root: str, created_at) -> list[str]:
    """Let every collector store its landed batches; returns those that failed, which stop no others."""
    failed = []
    for name, store in COLLECTORS.items():
        try:
            store(spark, tables_dir, out_root, created_at, landing_dir=out_root)
        except Exception:  # whatever went wrong, the other collectors' data are still wanted
            log.exception("collector %s failed; its batches are taken up again by the next run", name)
            failed.append(name)
    return failed


def refresh_yields(
    spark: SparkSession, tables_dir: str, out_root: str, requests: DataFrame,
    send: Callable[[DataFrame], DataFrame] | None = None, created_at: Column | str | None = None,
) -> DataFrame:
    """Fetch ``requests``, store what they bring under ``out_root``, and return what every chain yields now.

    ``tables_dir`` holds the history, the registry and the positions; it is
    only read.  Replies are landed before anything decodes them, and facts are
    stored before their ledger rows, so a broken run is repeated without
    harm: batches that were committed are left alone.  New rows are stamped
    ``created_at``, by default the time of their batch, and the result is also
    appended to the stored ``unified_yields``.
    """
    prepare(spark)
    sinks.append_landing((send or (lambda asked: fetch_payloads(asked, HttpTransport())))(requests), out_root)
    store_landed(spark, tables_dir, out_root, F.timestamp_seconds("batch_id") if created_at is None else created_at)
    store_run_report(spark, tables_dir, out_root, landing_dir=out_root)
    store = combined_store(spark, tables_dir, out_root)
    newest = store.ledger.agg(F.date_format(F.max("created_at"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    unified = unified_rows(store)
    if newest:
        sinks.append_unified(unified, out_root, newest)
    return unified
