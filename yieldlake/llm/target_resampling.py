"""Importance resampling: draws the documents whose word n-grams are typical of a target corpus.

N-grams fall into hash buckets. A bucket's gain is the logarithm of how much more often its n-grams
occur in the target texts than in all documents; a document's weight is the mean gain of its n-grams.
Gumbel noise, fixed by the document's key, turns the highest scores into a sample without replacement
that favours high weights.

Inside a worker, the n-grams of a batch of texts are interned in an open-addressed table of NumPy
arrays: slots are found by the XXH64 of the bytes, and the bytes themselves are compared before two
n-grams share a slot. Each distinct n-gram is then hashed into its bucket once, and the slot of every
occurrence gathers its count or gain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldlake.llm.common import read_table, split_alphanumeric, written

#: Words in the longest n-gram, and buckets.
LONGEST, BUCKETS = 2, 10_000
#: N-grams interned at once; a longer text is interned in parts.
HELD = 400_000
#: Documents with fewer words are not drawn.
MIN_WORDS = 20



def word_runs(words: list[bytes], begins: int) -> list[bytes]:
    """Every run of up to LONGEST words that begins with one of the first ``begins``, joined by single spaces."""
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *[end + 1 for end in ends]][:begins]
    return [joined[s:e] for size in range(LONGEST) for s, e in zip(starts, ends[size:])]


def interned(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each n-gram, and the bucket of each slot (empty ones have 0).

    The table has at least twice as many slots as n-grams. All n-grams probe at once: an empty slot
    goes to one of those that reach it, and whoever finds other bytes in a slot tries the next one.
    """
    slots = 1 << (2 * len(runs)).bit_length()
    texts, keys = np.empty(len(runs), object), np.fromiter(map(xxhash.xxh64_intdigest, runs), np.uint64, len(runs))
    texts[:] = runs
    owner, place = np.full(slots, -1), (keys & np.uint64(slots - 1)).astype(np.int64)
    waiting = np.arange(len(runs))
    while len(waiting):
        own = place[waiting]
        empty = owner[own] < 0
        owner[own[empty]] = waiting[empty]
        holder = owner[own]
        same = keys[holder] == keys[waiting]
        same[same] = texts[holder[same]] == texts[waiting[same]]
        waiting = waiting[~same]
        place[waiting] = (place[waiting] + 1) & (slots - 1)
    buckets, taken = np.zeros(slots, np.int64), np.flatnonzero(owner >= 0)
    buckets[taken] = [crc32(run) % BUCKETS for run in texts[owner[taken]]]
    return place, buckets


def parts(texts: list[bytes | None]) -> Iterator[tuple[list[int], list[int], list[int], list[bytes]]]:
    """Numbers of texts, the words and n-grams that each has in this part, and all its n-grams, at most about HELD."""
    own: tuple[list, ...] = [], [], [], []
    for number, text in enumerate(texts):
        words, step = split_alphanumeric(text or b""), HELD // LONGEST
        for at in range(0, max(len(words), 1), step):
            begins = len(words[at:at + step])
            runs = word_runs(words[at:at + step + LONGEST - 1], begins)
            for column, value in zip(own, (number, begins, len(runs))):
                column.append(value)
            own[3].extend(runs)
            if len(own[3]) >= HELD:
                yield own
                own = [], [], [], []
    if own[0]:
        yield own


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all texts (the only column) each bucket holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS)
        for batch in batches:
            for *_, runs in parts(batch.column(0).cast(pa.binary()).to_pylist()):
                places, buckets = interned(runs)
                total += np.bincount(buckets, np.bincount(places, minlength=len(buckets)), BUCKETS)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own].astype(np.int64))], ["bucket", "n"])

    sums = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(BUCKETS, np.int64)
    for bucket, n in sums.collect():  # one row for each bucket at most
        found[bucket] = n
    return found


def gains_of(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's shares, with one n-gram added to every bucket, rounded down."""
    target_total, corpus_total = int(target.sum()) + BUCKETS, int(corpus.sum()) + BUCKETS
    return np.array([floor(1000 * log((t + 1) * corpus_total / ((s + 1) * target_total))) for t, s in zip(target.tolist(), corpus.tolist())])


def text_weights(text: Column, gains: np.ndarray) -> Column:
    """Words, n-grams, and the mean gain of the n-grams, rounded down, of a text column."""

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        words, features, sums = np.zeros((3, len(texts)), np.int64)
        for numbers, own_words, own_features, runs in parts(texts.cast(pa.binary()).to_pylist()):
            places, buckets = interned(runs)
            reached = np.concatenate([[0], np.cumsum(gains[buckets][places])])
            ends = np.cumsum(own_features)
            np.add.at(words, numbers, own_words)
            np.add.at(features, numbers, own_features)
            np.add.at(sums, numbers, reached[ends] - reached[ends - own_features])
        weights = sums // np.maximum(features, 1)
        return pa.StructArray.from_arrays([pa.array(words), pa.array(features), pa.array(weights)], ["n_words", "n_features", "weight"])

    return weigh(text)


def resample(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 25, seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_features``, ``weight``, ``score``, and its ``rank`` if it is drawn.

    Of the rows with at least MIN_WORDS words, ``percent`` percent are drawn, the highest scores first,
    ties by the smaller key. ``target`` has its texts in a column of the same name. Null texts and texts
    without words have no n-grams and weight 0. Repeated rows count and are drawn each on its own; a null
    key gets the noise of an empty one and comes first. With an empty target the weights only tell how
    rare a text's n-grams are.
    """
    gains = gains_of(bucket_counts(target.select(text)), bucket_counts(docs.select(text)))
    chance = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 2**32)))
    rows = written(docs.select(F.col(key).alias("key"), text_weights(F.col(text), gains).alias("w")).select("key", "w.*")
                   .withColumn("score", F.col("weight") + noise))
    long_enough = F.col("n_words") >= MIN_WORDS
    drawn = rows.where(long_enough).count() * percent // 100
    # Scores are whole numbers within some tens of thousands of 0, so there are few of them, and none has many rows.
    above = rows.where(long_enough).groupBy("score").count().withColumn(
        "above", F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")).select("score", "above")
    place = F.when(long_enough, F.col("above") + F.row_number().over(Window.partitionBy("score", long_enough).orderBy("key")))
    ranked = rows.join(F.broadcast(above), "score", "left").withColumn("place", place)
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of all documents, drawn to resemble the texts of the benchmark."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target)
