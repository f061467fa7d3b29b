"""Fact tables kept in a relational database, read and appended over JDBC.

Reads are split into parallel range scans on ``batch_id`` (the database
filters each range), and the batch filter is pushed to the database, so a
backfill reads every batch once and an hourly run reads only its own.
Appends use batched inserts; the ledger row is written last, as for files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.sources.sinks import null_non_finite_doubles


def read_facts_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partitions: int = 8,
    lower_batch: int | None = None,
    upper_batch: int | None = None,
) -> DataFrame:
    """Scan a fact table over JDBC, split into ``partitions`` ranges of batch_id.

    Without bounds they are read from the table: the MIN/MAX aggregate is
    pushed down, so the database returns one row.
    """
    props = dict(properties or {})
    if lower_batch is None or upper_batch is None:
        whole = spark.read.options(**props, pushDownAggregate="true").jdbc(url, table)
        bounds = whole.agg(F.min("batch_id"), F.max("batch_id")).first()
        if bounds is None or bounds[0] is None:
            return spark.read.jdbc(url, table, properties=props)
        lower_batch, upper_batch = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(
        url,
        table,
        column="batch_id",
        lowerBound=lower_batch,
        upperBound=upper_batch + 1,
        numPartitions=partitions,
        properties=props,
    )


def append_facts_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Append fact rows with batched inserts (NaN and infinities stored as NULL)."""
    props = {**(properties or {}), "batchsize": str(batch_size)}
    null_non_finite_doubles(rows).write.mode("append").jdbc(url, table, properties=props)


def committed_over_jdbc(facts: DataFrame, ledger: DataFrame, feed: str) -> DataFrame:
    """Fact rows whose batch the ledger commits."""
    return facts.join(ledger.filter(F.col("feed") == feed).select("batch_id"), "batch_id", "left_semi")
