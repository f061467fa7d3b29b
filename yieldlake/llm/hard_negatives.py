"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Every row stores its angles to a few reference directions. By the triangle inequality, the angle
between an anchor and a row lies between the difference and the sum of their angles to a reference.
The cosines of both, times the norms, bound the score; so for a range of scores that matter, the rows
that can reach it stand next to each other when sorted by their angle. Only that window is scored, in
whole numbers, for the reference that makes it smallest.

Anchors are broadcast in blocks of bounded size, and each block takes two passes over all rows: one
finds the positives, the next the negatives whose scores lie close below theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldlake.llm.common import read_table, settled, written

#: Components are rounded down to whole numbers after this scaling.
SCALE = 256
#: Reference directions, and the rows from which they are chosen.
REFERENCES, SAMPLE = 8, 2000
#: Anchors broadcast at once.
BLOCK = 20_000
#: Radians by which a window is widened, far above the rounding of angles.
SLACK = 1e-6

STORED = "key long, label long, norm double, vector binary, angles binary"
FOUND = "anchor long, positive long, positive_score long, found long, score long"
FOUND_COLUMNS = ["anchor", "positive", "positive_score", "found", "score"]

#: Scores and keys, the highest score first and equal ones by key.
Ranking = tuple[np.ndarray, np.ndarray]
NOTHING: Ranking = (np.zeros(0, np.int64), np.zeros(0, np.int64))


def whole_numbers(vectors: list[list[float]], width: int) -> np.ndarray:
    """Scaled vectors, rounded down; components beyond ``width`` are left out and missing ones are 0."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector[:width]
    return np.floor(rows * SCALE)


def angles_to(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles of each vector to each reference; a zero vector is at right angles to all."""
    cosines = (vectors @ references.T) / np.where(norms > 0, norms, 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def spread_references(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors of the sample, each as far as possible from those before it."""
    norms = np.linalg.norm(vectors, axis=1)
    unit = vectors[norms > 0] / norms[norms > 0, None]
    if not len(unit):
        return np.eye(1, vectors.shape[1])
    chosen = [unit[0]]
    closest = unit @ chosen[0]
    while len(chosen) < min(REFERENCES, len(unit)):
        chosen.append(unit[closest.argmin()])
        closest = np.maximum(closest, unit @ chosen[-1])
    return np.array(chosen)


@dataclass
class Rows:
    """Rows with their whole-number vectors, and their angles with a line for each reference."""

    key: np.ndarray
    label: np.ndarray
    norm: np.ndarray
    vector: np.ndarray
    angle: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, width: int) -> Rows:
        numbers = [np.array(table[c].to_pylist(), kind) for c, kind in (("key", np.int64), ("label", np.int64), ("norm", float))]
        vectors, angles = (np.frombuffer(b"".join(table[c].to_pylist()), float) for c in ("vector", "angles"))
        return cls(*numbers, vectors.reshape(-1, width), angles.reshape(len(numbers[0]), -1).T)

    def where(self, chosen: np.ndarray) -> Rows:
        return Rows(self.key[chosen], self.label[chosen], self.norm[chosen], self.vector[chosen], self.angle[:, chosen])

    @cached_property
    def order(self) -> np.ndarray:
        return np.argsort(self.angle, axis=1)

    @cached_property
    def in_order(self) -> np.ndarray:
        return np.take_along_axis(self.angle, self.order, axis=1)

    @cached_property
    def extremes(self) -> tuple[np.ndarray, float]:
        """The least and the greatest norm, and the greatest component."""
        return np.array([self.norm.min(), self.norm.max()]), np.abs(self.vector).max(initial=0)

    def scored(self, anchors: Rows, at: int, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows, other than the anchor, whose score with it lies from ``low`` to ``high``, and the scores."""
        norms, largest = self.extremes
        with np.errstate(divide="ignore", invalid="ignore"):
            cosines = np.clip([np.fmin.reduce(low / norms / anchors.norm[at]), np.fmax.reduce(high / norms / anchors.norm[at])], -1, 1)
        widest, least = np.nan_to_num(np.arccos(cosines), nan=np.pi) * [1, not np.isnan(cosines[1])]
        windows = []
        for line, own in zip(self.in_order, anchors.angle[:, at]):
            windows.append(np.searchsorted(line, [max(own - widest, least - own) - SLACK, own + widest + SLACK]))
        best = int(np.argmin([last - first for first, last in windows]))
        rows = self.order[best, slice(*windows[best])]
        vectors, own = self.vector[rows], anchors.vector[at]
        if largest * np.abs(own).sum() >= 2**53:  # doubles are no longer exact
            vectors, own = vectors.astype(np.int64), own.astype(np.int64)
        scores = (vectors @ own).astype(np.int64)
        kept = (scores >= low) & (scores <= high) & (self.key[rows] != anchors.key[at])
        return rows[kept], scores[kept]


def merged(ranking: Ranking, scores: np.ndarray, keys: np.ndarray, limit: int) -> Ranking:
    """The first ``limit`` of a ranking and further rows; repeated rows count once."""
    scores, keys = np.concatenate([ranking[0], scores]), np.concatenate([ranking[1], keys])
    order = np.lexsort((keys, -scores))
    scores, keys = scores[order], keys[order]
    new = np.concatenate(([True], (scores[1:] != scores[:-1]) | (keys[1:] != keys[:-1])))[:len(scores)]
    return scores[new][:limit], keys[new][:limit]


def lowest(ranking: Ranking, limit: int) -> float:
    """The score that a row needs to enter a ranking."""
    return ranking[0][-1] if len(ranking[0]) == limit else -np.inf


def find_positives(batches: Iterator[pa.RecordBatch], anchors: Rows, limit: int) -> Iterator[pa.RecordBatch]:
    """A task's best rows of each anchor's own label."""
    best = [NOTHING] * len(anchors.key)
    for batch in batches:
        rows = Rows.of(batch, anchors.vector.shape[1])
        for label in np.unique(rows.label):
            own = rows.where(rows.label == label)
            for at in np.flatnonzero(anchors.label == label):
                found, scores = own.scored(anchors, at, lowest(best[at], limit), np.inf)
                best[at] = merged(best[at], scores, own.key[found], limit)
    yield from found_rows((anchors.key[at], None, None, *ranking) for at, ranking in enumerate(best))


def find_negatives(batches: Iterator[pa.RecordBatch], anchors: Rows, positives: dict[int, Ranking], limit: int, least: int) -> Iterator[pa.RecordBatch]:
    """A task's best rows of other labels for each positive: those that score ``least`` percent of it or more, but not above it."""
    best = {(at, i): NOTHING for at, (scores, _) in positives.items() for i, score in enumerate(scores) if score >= 0}
    for batch in batches:
        rows = Rows.of(batch, anchors.vector.shape[1])
        if not len(rows.key):
            continue
        for at, (limits, _) in positives.items():
            low = {i: max(-(-least * int(score) // 100), lowest(best[at, i], limit)) for i, score in enumerate(limits) if score >= 0}
            if not low:
                continue
            found, scores = rows.scored(anchors, at, min(low.values()), limits[0])
            other = rows.label[found] != anchors.label[at]
            found, scores = found[other], scores[other]
            for i in low:
                fits = (scores >= low[i]) & (scores <= limits[i])
                best[at, i] = merged(best[at, i], scores[fits], rows.key[found[fits]], limit)
    yield from found_rows((anchors.key[at], positives[at][1][i], positives[at][0][i], *ranking) for (at, i), ranking in best.items())


def found_rows(rankings: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    rows = [(anchor, positive, limit, key, score) for anchor, positive, limit, scores, keys in rankings for score, key in zip(scores, keys)]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], FOUND_COLUMNS)


def ranked(found: DataFrame, limit: int, *keys: str) -> DataFrame:
    """The first ``limit`` of what all tasks found for each of the ``keys``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def stored_rows(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """The rows (key, label, vector) with whole-number vectors, norms and angles to the references."""
    width = references.shape[1]

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_numbers(batch["vector"].to_pylist(), width)
            norms = np.linalg.norm(vectors, axis=1)
            packed = [[row.tobytes() for row in part] for part in (vectors, angles_to(vectors, norms, references))]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["label"], pa.array(norms), *[pa.array(part, pa.binary()) for part in packed]],
                ["key", "label", "norm", "vector", "angles"])

    return written(rows.mapInArrow(store, STORED))


def hard_negatives(
    rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 5, least: int = 80,
) -> DataFrame:
    """Per anchor and positive, the hardest negatives, with both scores.

    A row's score is its inner product with the anchor, in whole numbers after scaling. An anchor's
    positives are the ``positives`` best rows of its label, its negatives those of other labels that
    score from ``least`` percent of a positive up to the positive itself; ``rank`` counts them from 1.
    Higher scores come first, ties by the smaller key. Rows with a null key, label or vector, or with a
    null or non-finite component, take no part; repeated rows count once, and of different rows with the
    key of an anchor any one is the anchor. Of vectors of different
    lengths the longest in the sample of references sets the length: missing components are 0, further
    ones are left out. Without anchors the result is empty.
    """
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.select(
        F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"),
        is_anchor.alias("is_anchor")).where(F.col("key").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    sample = [r.vector for r in usable.orderBy(F.xxhash64("key", "vector")).limit(SAMPLE).select("vector").collect()]
    width = max(map(len, sample), default=0) or 1
    table = stored_rows(usable.drop("is_anchor"), spread_references(whole_numbers(sample, width)))
    anchors = written(table.join(usable.where("is_anchor").select("key").distinct(), "key", "left_semi"))
    blocks = -(-anchors.count() // BLOCK)
    context, results = rows.sparkSession.sparkContext, []
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).dropDuplicates(["key"]).toArrow()
        shared = context.broadcast(Rows.of(own, width))
        close = ranked(table.mapInArrow(lambda batches: find_positives(batches, shared.value, positives), FOUND), positives, "anchor")
        place = {k: i for i, k in enumerate(shared.value.key.tolist())}
        chosen: dict[int, Ranking] = {}
        for r in close.orderBy("anchor", "rank").collect():  # a few for each anchor of the block
            chosen[place[r.anchor]] = tuple(np.append(old, new) for old, new in zip(chosen.get(place[r.anchor], NOTHING), (r.score, r.found)))
        limits = context.broadcast(chosen)
        found = table.mapInArrow(lambda batches: find_negatives(batches, shared.value, limits.value, negatives, least), FOUND)
        results.append(settled(ranked(found, negatives, "anchor", "positive")))
    every = reduce(DataFrame.union, results) if results else rows.sparkSession.createDataFrame([], f"{FOUND}, rank int")
    return every.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, where every seventh row carries the next label."""
    key, label = F.col("vec_id"), F.col("label")
    rows = read_table(spark, tables_dir, "embeddings", 20_000).withColumn("label", F.when(key % 7 == 0, (label + 1) % 10).otherwise(label))
    return hard_negatives(rows, key % 100 == 0)
