"""Writers of the stored tables.

Plain Parquet has no transactions, so every write is made idempotent by
layout: it fills one numbered folder, however many batches it holds, so the
number of files follows the writes and not the batches.  Fact rows go to the
folder that the next ledger write will commit; a write that broke off before
that is replaced there by its replay.  Of a batch that was written again
later, readers take the newest rows.  The ledger row is written last; readers
only see batches the ledger commits, never half a batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldlake.functions.numbers import finite_or_null
from yieldlake.functions.text import utc_timestamp
from yieldlake.operators.audit import batch_prints
from yieldlake.schemas import FACT_FEED, TABLE_DDL
from yieldlake.sources.tables import WITHDRAWN, WRITE, match, read_table, table_path


def null_non_finite_doubles(df: DataFrame) -> DataFrame:
    """Store NaN and infinities as NULL, as the database did."""
    return df.select(
        *[
            finite_or_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _read_if_any(read, path: str) -> DataFrame | None:
    try:
        return read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _next_write(spark: SparkSession, path: str) -> int:
    """The number after that of the last write to a table."""
    table = _read_if_any(spark.read.schema(f"{WRITE} long"), path)
    last = table.agg(F.max(WRITE)).first()[0] if table else None
    return 0 if last is None else last + 1


def _write(rows: DataFrame, path: str, number: int) -> None:
    _overwrite_partitions(rows.withColumn(WRITE, F.lit(number).cast("long")), path, [WRITE])


def _replace(rows: DataFrame, path: str, keys: list[str], number: int = 0) -> None:
    """Write rows to one folder, where they replace those with the same ``keys`` and no others."""
    held = _read_if_any(rows.sparkSession.read, f"{path}/{WRITE}={number}")
    _write(rows.unionByName(match(held, rows, keys, "left_anti"), allowMissingColumns=True) if held else rows, path, number)


def stamp_batch(rows: DataFrame, created_at, row_seq: Column | None = None) -> DataFrame:
    """Add row_seq (if missing), created_at and batch_date to fact rows."""
    out = rows
    if "row_seq" not in out.columns:
        order = Window.partitionBy("batch_id").orderBy(*(row_seq if row_seq is not None else [F.monotonically_increasing_id()]))
        out = out.withColumn("row_seq", (F.row_number().over(order) - 1).cast("int"))
    return out.withColumn("created_at", utc_timestamp(created_at)).withColumn("batch_date", F.to_date(F.timestamp_seconds("batch_id")))


def append_batch(rows: DataFrame, table_root: str, name: str) -> None:
    """Append (or on replay, replace) the batches present in ``rows`` of one fact table.

    NaN and infinities are stored as NULL.  No rows means no write.
    """
    number = _next_write(rows.sparkSession, table_path(table_root, "batch_ledger"))
    _replace(null_non_finite_doubles(rows), table_path(table_root, name), ["batch_id"], number)


def replace_batches(rows: DataFrame, table_root: str, name: str) -> None:
    """Write a table that has no ledger, replacing the batches present in ``rows`` and no others."""
    _replace(rows, table_path(table_root, name), ["batch_id"])


def set_aside(rows: DataFrame, table_root: str, name: str) -> None:
    """Keep rows that cannot be stored, replacing those of the batches present in ``rows`` and no others."""
    _replace(rows, f"{table_root}/{name}", ["batch_id"])


def replace_runs(rows: DataFrame, table_root: str, name: str) -> None:
    """Write a table with a row per collector run, replacing the runs present in ``rows`` and no others."""
    _replace(rows, table_path(table_root, name), ["collector", "batch_id"])


def stored_table(spark: SparkSession, table_root: str, name: str) -> DataFrame:
    """A stored table, or no rows before its first write."""
    try:
        return read_table(spark, table_root, name)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TABLE_DDL[name])


def committed_hashes(spark: SparkSession, table_root: str, feed: str) -> DataFrame:
    """(batch_id, data_hash) of a feed's batches that the ledger commits; none before the first write."""
    ledger = stored_table(spark, table_root, "batch_ledger").filter(F.col("status") != WITHDRAWN)
    return ledger.filter(F.col("feed") == feed).select("batch_id", "data_hash")


def commit_batch(batches: DataFrame, table_root: str, feed: str, chain: str, created_at) -> None:
    """Write one ledger row per batch (status 'F', content hash or NULL), after the facts, and record what was committed."""
    data_hash = F.col("data_hash") if "data_hash" in batches.columns else F.lit(None).cast("string")
    write_ledger(batches.select(
        F.lit(feed).alias("feed"), "batch_id", F.lit(chain).alias("chain"), F.lit("F").alias("status"),
        data_hash.alias("data_hash"), utc_timestamp(created_at).alias("created_at"),
    ), table_root)
    record_prints(batches.sparkSession, table_root, feed)


def record_prints(spark: SparkSession, table_root: str, feed: str, again: DataFrame | None = None) -> None:
    """Record a print of each fact table for the feed's committed batches that have none, and for those to do ``again``.

    Prints are taken from the stored rows, and the newest of a batch counts.  A
    run that broke off before this step is made up for by the next one.
    """
    committed = stored_table(spark, table_root, "batch_ledger").filter((F.col("feed") == feed) & (F.col("status") != WITHDRAWN))
    for name in [table for table, own in FACT_FEED.items() if own == feed]:
        known = stored_table(spark, table_root, "batch_prints").filter(F.col("table_name") == name)
        if again is not None:
            known = known.join(again, "batch_id", "left_anti")
        wanted = committed.join(known, "batch_id", "left_anti").select("batch_id")
        rows = stored_table(spark, table_root, name).join(wanted, "batch_id", "left_semi")
        prints = batch_prints(rows).withColumns({"table_name": F.lit(name), "recorded_at": F.current_timestamp()})
        prints.coalesce(1).write.mode("append").parquet(table_path(table_root, "batch_prints"))


def write_ledger(rows: DataFrame, table_root: str) -> None:
    """Write ledger rows; a row replaces the one of its feed and batch, and no other."""
    path = table_path(table_root, "batch_ledger")
    _write(rows, path, _next_write(rows.sparkSession, path))


def append_unified(unified: DataFrame, table_root: str, inserted_at, run: str | None = None) -> None:
    """Append a run of the unified table; a replay of the same run adds nothing.

    A run is known by ``run``, or else by its time ``inserted_at``.
    """
    moment = utc_timestamp(inserted_at)
    key = F.lit(run) if run else F.date_format(moment, "yyyyMMdd'T'HHmmss")
    rows = unified.withColumn("inserted_at", moment).withColumn("run", key)
    _overwrite_partitions(rows, table_path(table_root, "unified_yields"), ["run"])


def append_landing(replies: DataFrame, landing_root: str) -> None:
    """Persist fetched replies to the landing table before anything decodes them.

    Re-landing a feed's replies of a batch (a retried fetch run) replaces them
    for every reader of the table ``<landing_root>/payloads.parquet``, instead
    of adding copies.
    """
    path = table_path(landing_root, "payloads")
    _write(replies, path, _next_write(replies.sparkSession, path))


def append_pages(replies: DataFrame, landing_root: str) -> None:
    """Add replies to paged requests to the landing table; of several replies to a request the last good one counts."""
    replies.write.mode("append").parquet(table_path(landing_root, "paged_payloads"))
