"""The four collector jobs run continuously over the landing stream.

Landing rows and position rows arrive as one stream (a union of the two
landed tables).  Each micro-batch

1. lands its rows in a folder of its own (a replay of the same micro-batch
   replaces its own files);
2. re-judges exactly the batch ids it touched, from everything landed for
   them so far, and writes their new per-batch state rows (validity, content
   hash, row count), which count from then on; collectors that store every
   batch with rows keep these rows, so that they are worked out once;
3. compares what the per-batch state says is stored with the ledger, writes
   the facts of the batches that are new or were touched, and then, last,
   their ledger rows; commits that no longer hold are withdrawn.

Change detection compares a batch with its predecessor by batch id, so a late
batch is judged in its place and the batch after it is re-judged too: the
decision is derived from the state table at the end, not carried as a
running value.  The result equals the batch jobs over the whole tables
whatever the micro-batch split, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.operators import ingest
from yieldlake.operators.fingerprint import flag_changes
from yieldlake.schemas import FEED_CHAIN, TABLE_DDL
from yieldlake.session import prepare, scratch_path
from yieldlake.sources import sinks
from yieldlake.sources.tables import WITHDRAWN, newest, read_table
from yieldlake.streaming.sources import (
    landed_rows,
    read_epochs,
    read_landed_stream,
    rows_of_batches,
    run_micro_batches,
    touched_batches,
    write_epoch,
)

HASHING = ("bifrost", "hydration_price")
ALL_COLLECTORS = ("bifrost", "hydration", "hydration_price", "moonbeam")

PAYLOAD_COLUMNS = ["feed", "key", "batch_id", "fetched_at", "landed_at", "status", "body"]
STATE_DDL = "collector string, batch_id long, known boolean, valid boolean, data_hash string, rows long, epoch long"
VERDICT_DDL = "collector string, batch_id long, status string, data_hash string, created_at timestamp, epoch long"


def _state_rows(touched: DataFrame, collector: str, judged: DataFrame) -> DataFrame:
    """One state row per touched batch id, so stale state is always replaced.

    ``known`` tells whether the collector has the batch at all; batch ids are
    unique per collector, not across collectors.
    """
    return touched.join(judged.withColumn("known", F.lit(True)), "batch_id", "left").select(
        F.lit(collector).alias("collector"), "batch_id",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("valid", F.lit(False)).alias("valid"),
        "data_hash",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def _counted(rows: DataFrame) -> DataFrame:
    """State of the batches of a collector that does not hash: valid if they have rows."""
    return rows.groupBy("batch_id").agg(F.count("*").alias("rows")).select(
        "batch_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("data_hash"), "rows"
    )


def plain_rows(collector: str, payloads: DataFrame, positions: DataFrame | None, registry: DataFrame) -> DataFrame:
    """Fact rows of a collector that does not hash, and so stores every batch it has rows for."""
    return ingest.asset_yield_rows(payloads, registry) if collector == "hydration" else ingest.pool_rows(payloads, positions)


def judge_batches(collector: str, payloads: DataFrame, positions: DataFrame | None, registry: DataFrame) -> DataFrame:
    """(batch_id, valid, data_hash, rows) of every batch that a collector finds in its inputs."""
    if collector == "bifrost":
        return ingest.judged_staking(payloads).select(
            "batch_id", "valid", "data_hash", (F.col("site_rows") + F.col("staking_rows")).alias("rows")
        )
    if collector == "hydration_price":
        judged, _ = ingest.judged_prices(payloads, registry)
        return judged.select("batch_id", "valid", "data_hash", F.col("kept_rows").alias("rows"))
    return _counted(plain_rows(collector, payloads, positions, registry))


def append_facts(collector: str, rows: DataFrame, registry: DataFrame, stored: DataFrame, facts_root: str) -> None:
    """Write the fact rows of the batches in ``stored`` (batch_id, created_at), and of no others.

    ``rows`` are the payloads of a hashing collector, and the fact rows of the others.
    """

    def append(rows: DataFrame, name: str, order: list | None = None) -> None:
        stamped = sinks.stamp_batch(rows.join(stored, "batch_id"), F.col("created_at"), order)
        sinks.append_batch(stamped.drop("line_no"), facts_root, name)

    if collector == "bifrost":
        append(ingest.site_rows(rows), "site_metrics")
        append(ingest.staking_rows(rows), "staking_assets")
    elif collector == "hydration_price":
        _, prices = ingest.judged_prices(rows, registry)
        append(prices.select("batch_id", "asset_id", "symbol", "price_usdt", "line_no"), "asset_prices", [F.col("line_no")])
    elif collector == "hydration":
        append(rows.withColumn("timestamp", F.current_timestamp()), "asset_yields", [F.col("asset_id")])
    else:
        append(rows.withColumn("timestamp", F.current_timestamp()), "pool_metrics", [F.col("pool_id")])


def ledger_changes(state: DataFrame, ledger: DataFrame, touched: DataFrame) -> DataFrame:
    """Ledger rows to write so that the ledger commits exactly the batches that hold now.

    A late batch can make its successor unchanged, or changed again, and a
    later reply can break a batch that was good.  Batches that no longer hold
    are withdrawn; those that still do keep their ``created_at``.  Besides the
    batches whose verdict changed, touched ones are written again, since
    their facts may have changed.  Batches of other writers are left alone.
    """
    held = ledger.select(
        F.col("feed").alias("collector"), "batch_id", "status", F.col("created_at").alias("first_created"),
    )
    stored = committed_batches(state).select("collector", "batch_id", F.lit(True).alias("stored"))
    fresh = touched.select("batch_id", F.lit(True).alias("fresh"))
    joined = (
        state.select("collector", "batch_id", "data_hash")
        .join(stored, ["collector", "batch_id"], "left")
        .join(held, ["collector", "batch_id"], "left")
        .join(fresh, "batch_id", "left")
    )
    committed = F.coalesce(F.col("status") == "F", F.lit(False))
    now_stored = F.col("stored").isNotNull()
    return joined.filter((now_stored & (~committed | F.col("fresh").isNotNull())) | (~now_stored & committed)).select(
        "collector", "batch_id",
        F.when(now_stored, F.lit("F")).otherwise(F.lit(WITHDRAWN)).alias("status"), "data_hash",
        F.when(committed, F.col("first_created")).otherwise(F.current_timestamp()).alias("created_at"),
    )


def collector_handler(spark: SparkSession, state_root: str, registry: DataFrame, collectors=ALL_COLLECTORS, facts_root: str | None = None):
    landed_payloads = f"{state_root}/landed_payloads"
    landed_positions = f"{state_root}/landed_positions"
    state_path = f"{state_root}/batch_state"
    verdict_path = f"{state_root}/verdicts"

    def position_part(batch: DataFrame) -> DataFrame:
        rows = batch.filter(F.col("_source") == "positions")
        return rows.drop("_source", *[c for c in PAYLOAD_COLUMNS if c not in ("batch_id", "fetched_at")])

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        write_epoch(batch.filter(F.col("_source") == "payloads").select(*PAYLOAD_COLUMNS), landed_payloads, epoch_id, ["batch_id"])
        if "moonbeam" in collectors:
            write_epoch(position_part(batch), landed_positions, epoch_id, ["batch_id"])
        touched = touched_batches(
            spark, [landed_payloads, *([landed_positions] if "moonbeam" in collectors else [])], state_root, epoch_id)
        payload_schema = batch.select(*PAYLOAD_COLUMNS).schema
        payloads = landed_rows(spark, landed_payloads, payload_schema, touched)
        positions = landed_rows(spark, landed_positions, position_part(batch).schema, touched) if "moonbeam" in collectors else None
        kept = {}
        parts = []
        for collector in collectors:
            if collector in HASHING:
                judged = judge_batches(collector, payloads, positions, registry)
            else:
                rows = plain_rows(collector, payloads, positions, registry)
                write_epoch(rows, f"{state_root}/{collector}_rows", epoch_id, [])
                kept[collector] = read_epochs(spark, f"{state_root}/{collector}_rows", rows.schema)
                judged = _counted(kept[collector].filter(F.col("epoch") == epoch_id))
            parts.append(_state_rows(touched, collector, judged))
        write_epoch(reduce(DataFrame.unionByName, parts), state_path, epoch_id, [])
        if not facts_root:
            return
        state = current_state(spark.read.schema(STATE_DDL).parquet(state_path))
        write_epoch(ledger_changes(state, stored_ledger(spark, facts_root), touched), verdict_path, epoch_id, [])
        verdicts = spark.read.schema(VERDICT_DDL).parquet(verdict_path).filter(F.col("epoch") == epoch_id)
        stored = verdicts.filter(F.col("status") == "F")
        again = stored.select("batch_id").distinct()
        payloads = landed_rows(spark, landed_payloads, payload_schema, again)
        for collector in collectors:
            own = stored.filter(F.col("collector") == collector).select("batch_id", "created_at")
            rows = newest(rows_of_batches(kept[collector], again), ["batch_id"], "epoch") if collector in kept else payloads
            append_facts(collector, rows, registry, own, facts_root)
        chain = F.create_map(*[F.lit(x) for pair in FEED_CHAIN.items() for x in pair])
        sinks.write_ledger(verdicts.select(
            F.col("collector").alias("feed"), "batch_id", chain[F.col("collector")].alias("chain"), "status",
            "data_hash", "created_at"), facts_root)
        for collector in collectors:
            sinks.record_prints(spark, facts_root, collector, stored.filter(F.col("collector") == collector).select("batch_id"))

    return handle


def stored_ledger(spark: SparkSession, facts_root: str) -> DataFrame:
    """Every ledger row under ``facts_root``, withdrawn ones included; none before the first commit."""
    try:
        return read_table(spark, facts_root, "batch_ledger")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TABLE_DDL["batch_ledger"])


def current_state(state: DataFrame) -> DataFrame:
    """The state that the last micro-batch to touch it left of each batch."""
    return newest(state, ["collector", "batch_id"], "epoch") if "epoch" in state.columns else state


def committed_batches(state: DataFrame) -> DataFrame:
    """Batches a collector stores: changed valid batches for the hashing collectors,
    batches with rows for the others.  Columns: collector, batch_id, data_hash, rows, changed."""
    hashing = flag_changes(
        state.filter(F.col("collector").isin(*HASHING) & F.col("valid")), partition="collector"
    ).filter("changed")
    plain = state.filter(~F.col("collector").isin(*HASHING) & (F.col("rows") > 0)).withColumn("changed", F.lit(True))
    return hashing.unionByName(plain)


def landing_stream(spark: SparkSession, source_dir: str, with_positions: bool, max_files_per_trigger=None) -> DataFrame:
    payloads = read_landed_stream(spark, source_dir, "payloads", max_files_per_trigger).withColumn("_source", F.lit("payloads"))
    if not with_positions:
        return payloads
    positions = read_landed_stream(spark, source_dir, "pool_positions", max_files_per_trigger).withColumn("_source", F.lit("positions"))
    return payloads.unionByName(positions, allowMissingColumns=True)


def run_collectors(spark, source_dir, registry_dir, state_root, collectors=ALL_COLLECTORS, facts_root=None, once=True, max_files_per_trigger=None):
    prepare(spark)
    registry = read_table(spark, registry_dir, "asset_registry")
    stream = landing_stream(spark, source_dir, "moonbeam" in collectors, max_files_per_trigger)
    handler = collector_handler(spark, state_root, registry, collectors, facts_root)
    return run_micro_batches(stream, handler, f"{state_root}/checkpoint", once)


def ingest_report(state: DataFrame) -> DataFrame:
    """Per (collector, batch_id): the fact rows the collector stores for the batch."""
    state = current_state(state)
    committed = committed_batches(state).select("collector", "batch_id", F.lit(True).alias("stored"))
    joined = state.filter("known").join(committed, ["collector", "batch_id"], "left")
    listed = (F.col("collector") == "bifrost") | F.col("stored").isNotNull()
    return joined.filter(listed).select(
        "collector", "batch_id", F.when(F.col("stored").isNotNull(), F.col("rows")).otherwise(F.lit(0)).cast("long").alias("stored_rows")
    )


def change_report(state: DataFrame) -> DataFrame:
    """Per valid batch of the hashing collectors: whether its content changed."""
    valid = current_state(state).filter(F.col("collector").isin(*HASHING) & F.col("valid"))
    return flag_changes(valid, partition="collector").select("collector", "batch_id", "changed")


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all four collectors over the landing stream, storing facts and ledger rows."""
    state = scratch_path(spark, "stream_ingest")
    run_collectors(spark, tables_dir, tables_dir, state, ALL_COLLECTORS, facts_root=f"{state}/facts")
    return ingest_report(spark.read.parquet(f"{state}/batch_state"))


def stream_changes_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed flags of every valid batch of the hashing collectors, from the landing stream."""
    state = scratch_path(spark, "stream_changes_only")
    run_collectors(spark, tables_dir, tables_dir, state, HASHING)
    return change_report(spark.read.parquet(f"{state}/batch_state"))
