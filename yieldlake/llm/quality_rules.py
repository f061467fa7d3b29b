"""Quality rules: counts that fail a text outright, then a likelihood ratio against trusted texts.

Two multinomials over hashed token n-grams are counted: one over the whole corpus and one over
its trusted documents. A text whose n-grams are, on average, much likelier in the raw corpus than
among trusted documents is rejected. Everything runs as DataFrame expressions inside the rows, so
texts are never shuffled by word and repeated rows need no key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.llm.common import SPACES, fits_broadcast, packed, read_table, unpacked

#: Hash buckets of the n-gram multinomials.
BUCKETS = 10_000
#: Lowest mean log ratio per n-gram of a text that is kept.
MIN_RATIO = -0.25
#: Trusted ids are broadcast up to this number (8 bytes each); beyond it the join shuffles.
BROADCAST_IDS = 2_000_000
#: Words in a window that must not repeat, fewest words, and highest percentage of repeated words.
WINDOW, MIN_WORDS, MAX_REPEAT_PERCENT = 5, 10, 20

#: Runs of letters and digits, and runs of other visible characters.
TOKENS = r"[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]+"
SYMBOLS = r"[#*$%&|<>]+"

RESULTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "base_failed", "log_ratio", "kept",
]


def token_hashes(text: Column) -> Column:
    """One hash per token of the lower-cased text."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(TOKENS), F.lit(0)), lambda t: F.xxhash64(t))


def gram_buckets(hashes: Column) -> Column:
    """Buckets of single tokens and of neighbouring pairs; the last token pairs with nothing."""
    return F.concat(
        F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")),
        F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(BUCKETS)).cast("int")),
    )


def log_ratios(texts: DataFrame) -> list[float]:
    """Per bucket, log P(trusted) - log P(raw), counted over all rows of (text, trusted).

    The trusted counts are smoothed towards the raw distribution with one pseudo-count per
    bucket on average, so that every ratio is 0 where no text is trusted.
    """
    rows = (
        texts.select(token_hashes(F.col("text")).alias("hashes"), "trusted")
        .select(F.explode(gram_buckets(F.col("hashes"))).alias("bucket"), "trusted")
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count_if("trusted").alias("trusted"))
        .collect()  # one row per bucket at most
    )
    raw_total, trusted_total = sum(r.raw for r in rows), sum(r.trusted for r in rows)
    ratios = [0.0] * BUCKETS
    for r in rows:
        share = r.raw / raw_total
        ratios[r.bucket] = math.log((r.trusted + BUCKETS * share) / (trusted_total + BUCKETS) / share)
    return ratios


def text_counts(docs: DataFrame) -> DataFrame:
    """Adds the five counts to rows of (row, text).

    Words of repeated windows are counted from the sorted start positions: each start adds its
    window's words, less those that the window before it already covers.
    """
    word_hashes, windows, placed, starts = (F.col(c) for c in ("word_hashes", "windows", "placed", "starts"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumns({"words": F.filter(F.split("text", SPACES), lambda w: w != ""), "lines": lines})
        .select(
            "row", "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("word_hashes"),
        )
        .withColumn("windows", F.transform(
            F.slice(word_hashes, F.lit(1), F.greatest(F.size(word_hashes) - (WINDOW - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[F.get(word_hashes, i + k) for k in range(1, WINDOW)]),
        ))
        .withColumn("placed", F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ))
        .withColumn("starts", F.sort_array(F.transform(
            F.filter(placed, lambda w, i: (w["hash"] == F.get(placed, i - 1)["hash"])
                     | (w["hash"] == F.get(placed, i + 1)["hash"])),
            lambda w: w["at"],
        )))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), at - F.get(starts, i - 1))),
            F.lit(0).cast("long"), lambda total, n: total + n,
        ), F.lit(0).cast("long")))
        .drop("word_hashes", "windows", "placed", "starts")
    )


def quality_rules(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with the counts of each text and the verdict ``kept``.

    ``trusted`` holds, in its column ``key``, the keys of the documents to imitate. ``base_failed``
    marks texts of under 10 words and those with over a fifth of their words in repeated windows.
    ``log_ratio`` is the mean log ratio per n-gram; the others are kept if it is at least
    ``MIN_RATIO``. A null text counts as empty: no words, ratio 0, rejected. Repeated rows are
    judged alike, a null key is never trusted, and without trusted texts only the counts decide.
    """
    ids = trusted.select(F.col(key).alias("trusted_key")).where("trusted_key is not null").distinct()
    hint = fits_broadcast(ids, BROADCAST_IDS)
    marked = docs.select(F.col(text).alias("text"), F.col(key).alias("key")).join(
        hint(ids), F.col("key") == F.col("trusted_key"), "left"
    ).select("text", F.col("trusted_key").isNotNull().alias("trusted"))
    ratios = F.split(F.lit(",".join(map(repr, log_ratios(marked)))), ",").cast("array<double>")
    judged = (
        text_counts(packed(docs, text=F.coalesce(F.col(text), F.lit(""))))
        .withColumn("hashes", token_hashes(F.col("text")))
        .withColumn("buckets", gram_buckets(F.col("hashes")))
        .withColumn("log_ratio", F.coalesce(
            F.aggregate("buckets", F.lit(0.0), lambda total, b: total + F.get(ratios, b))
            / F.nullif(F.size("buckets"), F.lit(0)), F.lit(0.0)))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= MIN_RATIO))
    )
    return unpacked(judged, docs, RESULTS)


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the documents that reviewers labelled as good."""
    return read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, against those labelled as good."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules(docs, trusted_documents(spark, tables_dir)).select("doc_id", *RESULTS)
