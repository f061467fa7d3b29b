"""Scans of the stored tables and the 'committed' and 'latest' views over them.

A fact row counts only once its batch is committed: the batch ledger holds a
row with the collector's feed and the batch id.  Readers therefore never see
half of a batch that is still being written.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.functions.text import utc_timestamp
from yieldlake.schemas import FACT_FEED, FACT_TABLES, TABLE_DDL
from yieldlake.session import prepare


#: Ledger status of a batch that was committed and no longer holds.
WITHDRAWN = "W"

#: Stored tables have one folder for each write, numbered in this column.
WRITE = "write_id"
#: What a later write of a table replaces.
REPLACED = {name: ["batch_id"] for name in FACT_TABLES} | {name: ["feed", "batch_id"] for name in ("batch_ledger", "payloads")}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def match(rows: DataFrame, others: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``keys``, where a missing key equals a missing key."""
    renamed = others.select(*[F.col(key).alias(f"other_{key}") for key in keys])
    return rows.join(renamed, reduce(and_, [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys]), how)


def newest(rows: DataFrame, keys: list[str], number: str) -> DataFrame:
    """The rows that the last write of their ``keys`` left, told by the column ``number``, which is dropped."""
    last = rows.groupBy(*keys).agg(F.max(number).alias(number))
    return match(rows, last, [*keys, number], "left_semi").drop(number)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema (no footer inference).

    Projection and filters reach the Parquet reader.  Rows that a later write
    replaced are left out.
    """
    reader = spark.read
    if name in TABLE_DDL:
        reader = reader.schema(TABLE_DDL[name])
    table = reader.parquet(table_path(tables_dir, name))
    if WRITE not in table.columns:
        return table
    return newest(table, REPLACED[name], WRITE) if name in REPLACED else table.drop(WRITE)


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of the batches that are committed; withdrawn ones are left out."""
    return read_table(spark, tables_dir, "batch_ledger").filter(F.col("status") != WITHDRAWN)


@dataclass
class FactStore:
    """The five fact tables and the batch ledger, optionally cut to a moment.

    With ``as_of`` set, a fact row counts only if it was written at or before
    that moment and its ledger row was too; everything later is invisible.
    """

    facts: dict[str, DataFrame]
    ledger: DataFrame
    as_of: object = None
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str, as_of=None, tables=None) -> "FactStore":
        prepare(spark)
        names = tables or FACT_TABLES
        facts = {name: read_table(spark, tables_dir, name) for name in names}
        return cls(facts, read_ledger(spark, tables_dir), as_of)

    def ledger_rows(self) -> DataFrame:
        ledger = self.ledger
        if self.as_of is not None:
            ledger = ledger.filter(F.col("created_at") <= utc_timestamp(self.as_of))
        return ledger

    def raw(self, name: str) -> DataFrame:
        facts = self.facts[name]
        if self.as_of is not None:
            facts = facts.filter(F.col("created_at") <= utc_timestamp(self.as_of))
        return facts

    def committed_batches(self, feed: str) -> DataFrame:
        return self.ledger_rows().filter(F.col("feed") == feed).select("batch_id")

    def committed(self, name: str) -> DataFrame:
        """Rows of a fact table whose batch the ledger commits."""
        batches = self.committed_batches(FACT_FEED[name])
        return self.raw(name).join(batches, "batch_id", "left_semi")

    def latest_batch(self, name: str) -> DataFrame:
        """At most one row ``(batch_id, created_at)``: the committed row with
        the greatest ``created_at``, ties to the greater ``batch_id``.

        A global max over a struct: each task keeps one candidate, so the
        final step sees one row per task whatever the table size.
        """
        if name not in self._cache:
            best = self.committed(name).agg(
                F.max(F.struct("created_at", "batch_id")).alias("best")
            )
            self._cache[name] = best.filter(F.col("best").isNotNull()).select(
                F.col("best.batch_id").alias("batch_id"),
                F.col("best.created_at").alias("created_at"),
            )
        return self._cache[name]

    def latest_rows(self, name: str) -> DataFrame:
        """Rows of the latest committed batch of a fact table.

        The chosen batch is a single row, so broadcasting it is always safe.
        """
        chosen = F.broadcast(self.latest_batch(name).select("batch_id"))
        return self.committed(name).join(chosen, "batch_id", "left_semi")
