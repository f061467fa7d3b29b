"""Data quality over the stored tables and the ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlake.operators.fingerprint import flag_changes
from yieldlake.schemas import FACT_FEED


def last_fingerprint(ledger: DataFrame) -> DataFrame:
    """Per feed, the hash stored with its highest batch id (a NULL winner is kept)."""
    return ledger.groupBy("feed").agg(
        F.max("batch_id").alias("batch_id"),
        F.max_by(F.struct("data_hash"), "batch_id").alias("w"),
    ).select("feed", "batch_id", F.col("w.data_hash").alias("data_hash"))


def unchanged_batches(ledger: DataFrame) -> DataFrame:
    """Flag ledger batches whose hash equals the previous batch's of the same feed."""
    rows = ledger.dropDuplicates(["feed", "batch_id"]).select("feed", "batch_id", "data_hash")
    return flag_changes(rows, "feed").select("feed", "batch_id", (~F.col("changed")).alias("redundant"))


def ledger_mismatches(facts: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Batches whose fact rows and ledger rows disagree.

    'uncommitted': fact rows without a ledger row; 'empty': a ledger row
    without fact rows.  Counting is a map-side aggregate per batch, then one
    full outer join of two per-batch summaries.
    """
    counts = reduce(
        DataFrame.unionByName,
        [
            df.groupBy("batch_id").agg(F.count("*").alias("n")).select(
                F.lit(FACT_FEED[name]).alias("collector"), "batch_id", "n"
            )
            for name, df in facts.items()
        ],
    ).groupBy("collector", "batch_id").agg(F.sum("n").alias("fact_rows"))
    committed = ledger.select(F.col("feed").alias("collector"), "batch_id").distinct().withColumn("in_ledger", F.lit(True))
    both = counts.join(committed, ["collector", "batch_id"], "full_outer")
    kind = F.when(F.col("in_ledger").isNull(), F.lit("uncommitted")).when(F.col("fact_rows").isNull(), F.lit("empty"))
    return both.select(
        "collector", "batch_id", kind.alias("kind"), F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows")
    ).filter(F.col("kind").isNotNull())


def repeated_fact_rows(facts: dict[str, DataFrame]) -> DataFrame:
    """Rows a retried write stored twice, per fact table and batch.

    Rows count as equal when all columns are equal, NULLs included.  A stored
    row is identified by (batch_id, row_seq) -- its place in its write -- and
    rows that share it are copies, so counting per (batch_id, row_seq) gives
    the same answer while reading two columns instead of every column.
    """
    parts = []
    for name, df in facts.items():
        per_row = df.groupBy("batch_id", "row_seq").agg(F.count("*").alias("copies"))
        parts.append(
            per_row.groupBy("batch_id")
            .agg(F.sum(F.col("copies") - 1).alias("extra_rows"))
            .select(F.lit(name).alias("table_name"), "batch_id", "extra_rows")
        )
    return reduce(DataFrame.unionByName, parts).filter(F.col("extra_rows") > 0)
