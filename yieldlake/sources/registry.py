"""The asset registry: a small fixed list of asset ids and symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.sources.tables import read_table

MISSING_SYMBOL = "N/A"


def read_asset_registry(registry: DataFrame) -> DataFrame:
    """One row per file line; the text 'N/A' or an empty symbol reads as NULL.

    Other symbols are kept as written (case, spaces, accents).
    Columns: line_no, asset_id, symbol.
    """
    raw = F.col("symbol")
    symbol = F.when(raw.isNull() | (raw == MISSING_SYMBOL) | (raw == ""), F.lit(None)).otherwise(raw)
    return registry.select(
        F.col("line_no").cast("int"), F.col("asset_id").cast("long"), symbol.cast("string").alias("symbol")
    ).dropDuplicates(["line_no"])


def registry_by_id(registry: DataFrame, max_id: int | None = None) -> DataFrame:
    """One row per asset id, the later file line winning; optionally ids below ``max_id``.

    Columns: asset_id (text, as replies key assets), symbol, line_no.
    The registry is a fixed file of a few hundred lines, so it is always
    broadcast to the jobs that look assets up.
    """
    rows = read_asset_registry(registry)
    if max_id is not None:
        rows = rows.filter(F.col("asset_id") < max_id)
    last = rows.groupBy("asset_id").agg(F.max_by(F.struct("symbol", "line_no"), F.col("line_no")).alias("w"))
    return last.select(
        F.col("asset_id").cast("string").alias("asset_id"),
        F.col("w.symbol").alias("symbol"),
        F.col("w.line_no").alias("line_no"),
    )


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Ids on more than one line and lower-case symbols shared by several ids.

    Columns: kind ('id' or 'symbol'), value, count.
    """
    rows = read_asset_registry(registry)
    ids = (
        rows.groupBy("asset_id")
        .agg(F.count("*").alias("count"))
        .filter(F.col("count") > 1)
        .select(F.lit("id").alias("kind"), F.col("asset_id").cast("string").alias("value"), "count")
    )
    symbols = (
        rows.filter(F.col("symbol").isNotNull())
        .groupBy(F.lower("symbol").alias("value"))
        .agg(F.countDistinct("asset_id").alias("count"))
        .filter(F.col("count") > 1)
        .select(F.lit("symbol").alias("kind"), "value", "count")
    )
    return ids.unionByName(symbols)


def load_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "asset_registry")
