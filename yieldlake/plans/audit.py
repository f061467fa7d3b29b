"""Record fingerprints of batches as they are committed, and compare the stored rows with them later."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.operators.audit import PRINT, batch_prints, changed_batches
from yieldlake.schemas import FACT_TABLES
from yieldlake.sources.sinks import stored_table


def changed_tables(recorded: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, batch_id, rows_recorded, rows_now) of the batches whose rows differ from the ``recorded`` prints."""
    parts = [
        changed_batches(recorded.filter(F.col("table_name") == name), batch_prints(rows)).select(F.lit(name).alias("table_name"), "*")
        for name, rows in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def audit_stored_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of the tables under ``tables_dir`` that were changed, lost or doubled since they were committed."""
    newest = stored_table(spark, tables_dir, "batch_prints").groupBy("table_name", "batch_id").agg(
        F.max_by(F.struct(*PRINT), "recorded_at").alias("w")).select("table_name", "batch_id", "w.*")
    return changed_tables(newest, {name: stored_table(spark, tables_dir, name) for name in FACT_TABLES})
