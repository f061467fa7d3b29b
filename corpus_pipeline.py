"""Cleans a document corpus for language-model training, stage by stage.

Each stage is a function of (spark, docs, tables_dir) that returns the documents it keeps.
``run`` writes every stage's result to the shared checkpoint folder and hands the next stage
what was written, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.llm.common import read_table
from yieldlake.llm.decontamination import remove_passages
from yieldlake.llm.piece_encoding import encode_and_check, model_file
from yieldlake.llm.quality_rules import quality_rules, trusted_documents
from yieldlake.llm.simhash_groups import keep_one_of_each_group
from yieldlake.llm.site_lines import drop_site_lines
from yieldlake.session import checkpoint_root


def recounted(docs: DataFrame) -> DataFrame:
    """Documents with ``n_chars`` as their text now has it."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, as they are."""
    return quality_rules(docs, trusted_documents(spark, tables_dir)).where("kept").select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that are common on their source."""
    return recounted(drop_site_lines(docs, F.col("source")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items; those with nothing else go."""
    cleaned = remove_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return recounted(cleaned.where(F.col("text").rlike(r"\S")))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document, with its next best segmentations."""
    return encode_and_check(docs, model_file()).drop("text", "n_chars")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage in turn over the whole table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
