"""Near-duplicate groups by SimHash, found through covering bit masks.

A text's fingerprint takes, bit by bit, the majority of its shingle hashes. Seven masks over the
64 bits are built so that any two fingerprints that differ in two bits at most agree on all bits
of at least one mask; no pair within the distance can be missed. Bits get the nonzero vectors of
three bits in turn, and each mask holds the bits whose vector has an odd product with its own:
two differing bits give two equations in three unknowns, so some mask avoids both.

Inside a bucket of equal masked bits no pairs are formed. Two fingerprints are within two bits
exactly if some value is within one bit of both, so each fingerprint lists the values one flip
away, and those that list the same value are linked. At most 65 fingerprints can list a value,
whatever the size of a group of copies.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.llm.common import read_table, settled, split_words
from yieldlake.llm.components import connected_components

#: Words in a shingle, and the seed of its hash.
SHINGLE, SEED = 3, 42
#: The masks cover every pair that differs in this many bits at most.
DISTANCE = 2
#: Shingle hashes whose bits are counted at once, to bound memory for very long texts.
CHUNK = 50_000


def covering_masks() -> list[int]:
    """Signed 64-bit masks, one of which avoids any ``DISTANCE`` differing bits."""
    size = 2 ** (DISTANCE + 1) - 1
    vector = [bit % size + 1 for bit in range(64)]
    masks = [sum(1 << bit for bit in range(64) if (vector[bit] & own).bit_count() % 2) for own in range(1, size + 1)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def fingerprint_of(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit fingerprint of one text; 0 without words."""
    words = split_words(text or b"")
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *[end + 1 for end in ends[:-1]]]
    last = ends[shingle - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    ones, total = np.zeros(64, np.int64), len(last)
    for at in range(0, total, CHUNK):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[at:at + CHUNK], last[at:at + CHUNK])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column) -> Column:
    """Fingerprints of a text column, computed in Arrow batches."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(fingerprint_of, texts.cast(pa.binary()).to_pylist()), pa.int64())

    return of_batch(text)


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``DISTANCE`` bits of each other."""
    buckets = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in covering_masks()])).alias("mask", "bucket"))
    shared = buckets.groupBy("mask", "bucket").count().where("count > 1").drop("count")
    free_flips = F.array(*[
        F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64) if not mask >> bit & 1])
        for mask in covering_masks()])
    near = (
        buckets.join(shared, ["mask", "bucket"])
        .select("fingerprint", F.explode(F.get(free_flips, F.col("mask"))).alias("flip"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
        .groupBy("value")
        .agg(F.collect_set("fingerprint").alias("members"))  # 65 at most
        .where(F.size("members") > 1)
    )
    return (
        near.select(F.array_min("members").alias("b"), F.explode("members").alias("a"))
        .where("a > b").select("a", "b").distinct()
    )


def simhash_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its key, ``fingerprint`` (hex) and ``component_id``.

    Texts whose fingerprints differ in two bits or fewer are linked, and ``component_id`` is the
    smallest key that links reach. Null and empty texts have fingerprint 0 and are linked like any
    other; copies and repeated rows share a group; a null key is grouped but never names a group.
    """
    rows = settled(docs.select(F.col(key).alias("key"), fingerprints(F.col(text)).alias("fingerprint")))
    prints = rows.groupBy("fingerprint").agg(F.min("key").alias("smallest"))
    roots = connected_components(close_links(prints))
    placed = settled(
        prints.join(roots, prints["fingerprint"] == roots["node"], "left")
        .select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")))
    named = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = placed.join(named, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The document of each group whose key is the smallest, as it is.

    Of rows that repeat a key one stays, and rows without a key all stay, as no group names them.
    """
    named = simhash_groups(docs, text, key).select(F.col("component_id").alias("kept_key")).distinct()
    kept = docs.join(named, F.col(key) == F.col("kept_key"), "left_semi").dropDuplicates([key])
    return kept.union(docs.where(F.col(key).isNull()))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
