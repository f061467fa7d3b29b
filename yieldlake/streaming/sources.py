"""Streaming reads of landed tables and the micro-batch runner.

A landed table is a folder of Parquet files; new files are picked up in
arrival order.  Every streaming job here uses ``foreachBatch`` with
checkpointed progress; what a micro-batch writes goes to a folder of its own,
so a replayed micro-batch after a failure or a restart rewrites the same files
instead of adding rows, and the number of files does not depend on how many
batch ids it brings.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldlake.schemas import TABLE_DDL
from yieldlake.sources.tables import table_path


def read_landed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``: one file, or a folder of files.

    The path is given as a pattern that only this table matches. Patterns are resolved by the file
    system that the path names, and unlike plain paths they may stand for a single file. Folders named
    by column values are found from ``folder`` on down.
    """
    schema = TABLE_DDL.get(name) or spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def write_epoch(df: DataFrame, path: str, epoch_id: int, order: list[str]) -> None:
    """Write one micro-batch's rows; a replay of the same epoch replaces them.

    Files are ordered by the columns ``order``, so that readers of a range of
    them skip the rest.
    """
    (
        (df.sortWithinPartitions(*order) if order else df)
        .withColumn("epoch", F.lit(epoch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What all micro-batches wrote under ``path``, with their ``epoch``; nothing before the first rows."""
    schema = T.StructType([*schema, T.StructField("epoch", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


BATCH_IDS = T.StructType([T.StructField("batch_id", T.LongType())])


def touched_batches(spark: SparkSession, landed: list[str], state_root: str, epoch_id: int) -> DataFrame:
    """The distinct batch ids that a micro-batch landed in the folders ``landed``, as a table of its own.

    They are taken from the landed files, where they are one column; the
    micro-batch itself would be read whole once more.  The ids are written and
    read back, so the joins below know how many there are: few are broadcast,
    and very many of a backfill are shuffled.
    """
    path = f"{state_root}/touched"
    ids = reduce(DataFrame.unionByName, [read_epochs(spark, folder, BATCH_IDS) for folder in landed])
    write_epoch(ids.filter(F.col("epoch") == epoch_id).select("batch_id").distinct().coalesce(1), path, epoch_id, [])
    return read_epochs(spark, path, BATCH_IDS).filter(F.col("epoch") == epoch_id).select("batch_id")


def rows_of_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """The rows of the given batch ids.  Files without ids between the first and the last of them are skipped."""
    first, last = batches.agg(F.min("batch_id"), F.max("batch_id")).first()
    return rows.filter(F.col("batch_id").between(first, last)).join(batches, "batch_id", "left_semi").select(*rows.columns)


def landed_rows(spark: SparkSession, path: str, schema: T.StructType, touched: DataFrame) -> DataFrame:
    """Everything landed so far under ``path`` for the touched batch ids; nothing before the first rows."""
    return rows_of_batches(read_epochs(spark, path, schema).drop("epoch"), touched)


def run_micro_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    once: bool = True,
    interval: str = "1 hour",
):
    """Run ``handler`` on every micro-batch; once over what is available, or on a timer.

    The micro-batch is not cached: a backfill may bring more than fits, and
    reading some columns of its source files again costs less.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query
