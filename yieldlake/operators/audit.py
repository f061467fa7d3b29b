"""Fingerprints of stored batches that add up, to find rows changed after they were committed.

A row's hash covers every column and whether it is NULL.  A batch is known by
its number of rows and two sums of their hashes: sums ignore the order of rows
and their split over files and tasks, but not how often a row is repeated, and
each task adds up its own rows before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRINT = ["rows", "sum1", "sum2"]


def batch_prints(rows: DataFrame) -> DataFrame:
    """(batch_id, rows, sum1, sum2) of each batch of a table, whatever the order of its columns."""
    # A NULL leaves a running hash as it is, so it is told by a flag of its own.
    values = [part for name in sorted(rows.columns) for part in (F.col(name), F.col(name).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(38,0)")).alias(f"sum{salt}") for salt in (1, 2)]
    return rows.groupBy("batch_id").agg(F.count("*").alias("rows"), *sums)


def changed_batches(recorded: DataFrame, present: DataFrame) -> DataFrame:
    """Batches whose prints differ, with their numbers of rows then and now (0 without any)."""
    then, now = (side.select("batch_id", F.struct(*PRINT).alias(name)) for side, name in ((recorded, "then"), (present, "now")))
    return then.join(now, "batch_id", "full_outer").filter(~F.col("then").eqNullSafe(F.col("now"))).select(
        "batch_id", F.coalesce("then.rows", F.lit(0)).cast("long").alias("rows_recorded"), F.coalesce("now.rows", F.lit(0)).cast("long").alias("rows_now"))
