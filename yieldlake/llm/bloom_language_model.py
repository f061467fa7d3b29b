"""A bigram language model whose counts live in a log-frequency Bloom filter.

A word pair seen c times is stored as the pair with each level from 1 to about log(c), so its count
is read back by probing one level after another until a probe fails. Word counts are exact. Counts
are gathered over the whole corpus in hash buckets: each task first sums what it has seen, and each
bucket then builds its part of the filter. The parts are broadcast to the workers in segments of
bounded size; a corpus whose filter needs several segments is scored in as many passes, each of
which fills in the counts that its segment knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from yieldlake.llm.common import in_sample, packed, read_table, settled, unpacked
from yieldlake.llm.grams import mixed, pair_hashes, word_hashes

#: Pseudo-count of every word, and weight of the word's own probability beside a pair's count.
WORD_PRIOR, PAIR_PRIOR = 0.1, 20.0
#: Ratio of neighbouring count levels, bits per stored level, and probes per level.
LEVEL, BITS_PER_LEVEL, PROBES = 1.5, 8, 5
#: Characters of training text per hash bucket; this sets the number of buckets.
BUCKET_CHARS = 32_000_000
#: Bytes of counts broadcast at once.
SEGMENT_BYTES = 192_000_000
#: Distinct words or pairs that a task holds before it passes their sums on.
HELD = 4_000_000

#: The end of a text is a token, and also what stands before the first word.
END = np.array([1], np.uint64)
PARTIAL = "bucket int, pairs boolean, hashes binary, counts binary"
MERGED = "bucket int, tokens long, words binary, counts binary, filter binary"
RESULTS = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def tokens_of(text: bytes | None) -> np.ndarray:
    return np.concatenate([word_hashes((text or b"").lower()), END])


def summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and the sum of the counts of each."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else order
    return hashes[first], np.add.reduceat(counts[order], first) if len(first) else counts


def count_tokens(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Sums of a task's words and pairs, as a row for each bucket."""

    def rows(pairs: bool, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, counts = summed(*map(np.concatenate, zip(*held)))
        buckets = (hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
        found, first = np.unique(buckets, return_index=True)
        cuts = [*first.tolist(), len(hashes)]
        return pa.RecordBatch.from_pylist([
            {"bucket": b, "pairs": pairs, "hashes": hashes[i:j].tobytes(), "counts": counts[i:j].astype("<u4").tobytes()}
            for b, i, j in zip(found.tolist(), cuts, cuts[1:])
        ], pa.schema([("bucket", pa.int32()), ("pairs", pa.bool_()), ("hashes", pa.binary()), ("counts", pa.binary())]))

    held: dict[bool, list] = {False: [], True: []}
    for batch in batches:
        texts = [tokens_of(t) for t in batch.column(0).cast(pa.binary()).to_pylist()]
        if not texts:
            continue
        for pairs, hashes in ((False, texts), (True, [pair_hashes(np.concatenate([END, t])) for t in texts])):
            every = np.concatenate(hashes)
            held[pairs].append(summed(every, np.ones(len(every), np.int64)))
            if sum(len(h) for h, _ in held[pairs]) > HELD:
                yield rows(pairs, held[pairs])
                held[pairs] = []
    for pairs, parts in held.items():
        if parts:
            yield rows(pairs, parts)


def levels(counts: np.ndarray) -> np.ndarray:
    """Levels stored for counts: 1 for a single sighting, one more for each further LEVEL times."""
    return 1 + np.floor(np.log(counts) / np.log(LEVEL) + 1e-9).astype(np.int64)


def probe_places(hashes: np.ndarray, level: np.ndarray | int, sizes: np.ndarray | int) -> Iterator[np.ndarray]:
    """The bits of each hash at a level in a filter of ``sizes`` bits, one probe after another."""
    first = mixed(hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level).astype(np.uint64))
    step = mixed(first) | np.uint64(1)
    for probe in range(PROBES):
        spread = (first + np.uint64(probe) * step) >> np.uint64(32)
        yield (spread * np.asarray(sizes).astype(np.uint64)) >> np.uint64(32)


def merge_bucket(key: tuple, table: pa.Table) -> pa.Table:
    """Exact word counts and the filter of pair counts of one bucket."""
    sums = {}
    for pairs in (False, True):
        own = table.filter(pc.equal(table["pairs"], pairs))
        hashes = np.frombuffer(b"".join(own["hashes"].to_pylist()), "<u8")
        sums[pairs] = summed(hashes, np.frombuffer(b"".join(own["counts"].to_pylist()), "<u4").astype(np.int64))
    (words, counts), (pairs, seen) = sums[False], sums[True]
    top = levels(seen) if len(seen) else seen
    bits = np.zeros(8 * (int(top.sum()) * BITS_PER_LEVEL // 8 + 1), bool)
    for level in range(1, int(top.max(initial=0)) + 1):
        for place in probe_places(pairs[top >= level], level, len(bits)):
            bits[place] = True
    return pa.table({
        "bucket": pa.array([key[0].as_py()], pa.int32()), "tokens": [int(counts.sum())], "words": [words.tobytes()],
        "counts": [counts.astype("<i8").tobytes()], "filter": [np.packbits(bits, bitorder="little").tobytes()],
    })


@dataclass
class Segment:
    """Counts of a range of neighbouring buckets."""

    bits: int
    buckets: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    filters: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, bits: int, rows: list[Row]) -> Segment:
        sizes = np.array([len(r.filter) for r in rows], np.int64)
        return cls(bits, np.array([r.bucket for r in rows], np.int64), np.frombuffer(b"".join(r.words for r in rows), "<u8"),
                   np.frombuffer(b"".join(r.counts for r in rows), "<i8"),
                   np.frombuffer(b"".join(r.filter for r in rows), np.uint8), np.append(0, np.cumsum(sizes)))

    def word_counts(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of words, 0 for those that this segment lacks."""
        distinct, back = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        return np.where(self.words[at] == distinct, self.counts[at], 0)[back]

    def pair_levels(self, hashes: np.ndarray) -> np.ndarray:
        """Levels of pairs: the last level at which all probes hit."""
        bucket = (hashes >> np.uint64(63 - self.bits) >> np.uint64(1)).astype(np.int64)
        at = np.minimum(np.searchsorted(self.buckets, bucket), len(self.buckets) - 1)
        alive = np.flatnonzero(self.buckets[at] == bucket)
        start, size = self.starts[at] * 8, (self.starts[at + 1] - self.starts[at]) * 8
        found, level = np.zeros(len(hashes), np.uint8), 0
        while len(alive):
            level += 1
            places = [start[alive] + p.astype(np.int64) for p in probe_places(hashes[alive], level, size[alive])]
            hit = np.ones(len(alive), bool)
            for place in places:
                hit &= (self.filters[place >> 3] >> (place & 7).astype(np.uint8) & 1) == 1
            alive = alive[hit]
            found[alive] = level
        return found


KNOWN = "struct<counts: binary, levels: binary>"


def fill_in(segment: Segment, texts: list[bytes | None], before: list[dict | None]) -> pa.Array:
    """Per text, the count of each token and the level of each pair, as far as segments gave them."""
    tokens = [tokens_of(t) for t in texts]
    cuts = np.cumsum([0, *map(len, tokens)]).tolist()
    if not tokens:
        return pa.array([], pa.struct([("counts", pa.binary()), ("levels", pa.binary())]))
    counts = segment.word_counts(np.concatenate(tokens))
    found = segment.pair_levels(np.concatenate([pair_hashes(np.concatenate([END, t])) for t in tokens]))
    known = []
    for old, i, j in zip(before, cuts, cuts[1:]):
        own, level = counts[i:j], found[i:j]
        if old:
            own = own + np.frombuffer(old["counts"], "<i8")
            level = level + np.frombuffer(old["levels"], np.uint8)
        known.append({"counts": own.tobytes(), "levels": level.tobytes()})
    return pa.array(known, pa.struct([("counts", pa.binary()), ("levels", pa.binary())]))


def log_scores(known: dict, total: int, distinct: int) -> dict:
    """A text's scores, from its tokens' counts and its pairs' levels.

    A pair's probability is its count plus PAIR_PRIOR shares of the word's own probability, over the
    count of the word before it plus PAIR_PRIOR.
    """
    counts, level = np.frombuffer(known["counts"], "<i8"), np.frombuffer(known["levels"], np.uint8)
    alone = (counts + WORD_PRIOR) / (total + WORD_PRIOR * (distinct + 1))
    before = np.append(counts[-1:], counts[:-1])
    pair = np.where(level > 0, np.minimum(np.ceil(LEVEL ** (level - 1.0) - 1e-9), before), 0)
    return {
        "n_tokens": len(counts), "n_known": int(np.count_nonzero(counts)),
        "base_score": float(np.log10(alone).sum()),
        "score": float(np.log10((pair + PAIR_PRIOR * alone) / (before + PAIR_PRIOR)).sum()),
    }


def gather_counts(training: DataFrame) -> tuple[int, DataFrame]:
    """Counts of all training texts (the only column), by bucket; and the bits that name a bucket."""
    chars = training.agg(F.sum(F.length(training.columns[0]))).first()[0] or 0
    bits = int(chars // BUCKET_CHARS).bit_length()
    partial = training.mapInArrow(lambda batches: count_tokens(batches, bits), PARTIAL)
    return bits, settled(partial.groupBy("bucket").applyInArrow(merge_bucket, MERGED))


def segments(merged: DataFrame) -> list[tuple[int, int]]:
    """Ranges of buckets whose counts stay within SEGMENT_BYTES (a larger bucket is alone)."""
    sizes = merged.select("bucket", sum(F.octet_length(c) for c in ("words", "counts", "filter")).alias("size"))
    ranges: list[list[int]] = []
    room = 0
    for bucket, size in sizes.orderBy("bucket").collect():
        if not ranges or size > room:
            ranges.append([bucket, bucket])
            room = SEGMENT_BYTES
        ranges[-1][1] = bucket
        room -= size
    return [(first, last) for first, last in ranges]


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with log10 probabilities of each text under a model of the ``training`` texts.

    ``base_score`` uses word counts alone and ``score`` the whole model. Every text ends with one
    end token, so null and empty texts have a single token. Without training texts nothing is known
    and every word is equally likely. Repeated rows count each time in training and score alike.
    """
    context = docs.sparkSession.sparkContext
    bits, merged = gather_counts(training.select(text))
    total, distinct = merged.agg(F.sum("tokens"), F.sum(F.octet_length("words") / 8)).first()
    total, distinct = int(total or 0), int(distinct or 0)
    frame = packed(docs, text=F.col(text), known=F.lit(None).cast(KNOWN))
    ranges = segments(merged) or [(0, 0)]
    for first, last in ranges:
        rows = merged.where(F.col("bucket").between(first, last)).toLocalIterator()
        own = sorted(rows, key=lambda r: r.bucket) or [Row(bucket=0, words=bytes(8), counts=bytes(8), filter=bytes(1))]
        shared = context.broadcast(Segment.of(bits, own))
        del own

        @F.arrow_udf(KNOWN)
        def look_up(texts: pa.Array, before: pa.Array) -> pa.Array:
            return fill_in(shared.value, texts.cast(pa.binary()).to_pylist(), before.to_pylist())

        frame = frame.withColumn("known", look_up("text", "known"))
        if last != ranges[-1][1]:
            frame = settled(frame)

    @F.arrow_udf("struct<n_tokens: long, n_known: long, base_score: double, score: double>")
    def score(known: pa.Array) -> pa.Array:
        return pa.array([log_scores(k, total, distinct) for k in known.to_pylist()], pa.struct(
            [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]))

    scored = frame.select("row", score("known").alias("scores")).select(
        "row", "scores.*", F.lit(total).cast("long").alias("train_tokens"))
    return unpacked(scored, docs, RESULTS)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document; a tenth of the documents are held out from the counts."""
    held_out: Column = in_sample("doc_id", 10, 0)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), *RESULTS)
