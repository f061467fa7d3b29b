"""Scores text quality with supervised subword embeddings.

A text's words and character n-grams are hashed to learned vectors; their mean goes through a
softmax layer. Vectors and layer are trained together by stochastic gradient descent on a bounded
sample of labelled texts. For scoring, each vector is multiplied with the layer beforehand, so a
text costs one table lookup per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.llm.common import bounded_texts, in_sample, packed, read_table, unpacked
from yieldlake.llm.grams import character_buckets, word_hashes

#: Buckets (as a power of two), vector size and lengths of the character n-grams.
BITS, SIZE, GRAMS = 17, 8, range(3, 6)
#: Bounds of the sample that the classifier is trained on: texts, and characters in all.
TRAIN_TEXTS, TRAIN_CHARS = 4_000, 16_000_000
EPOCHS, RATE = 5, 20.0


def subwords(text: bytes) -> np.ndarray:
    """Buckets of the words and character n-grams of a text; words have buckets of their own."""
    words = (word_hashes(text) >> np.uint64(64 - BITS)).astype(np.int32) + (1 << BITS)
    return np.concatenate([words, *character_buckets(text, GRAMS, BITS)])


@dataclass
class Model:
    """Per class and bucket, the summand of the class's logit; and the share of each class."""

    logits: np.ndarray
    bias: np.ndarray

    def probabilities(self, text: bytes | None) -> np.ndarray:
        """The softmax over the classes; without n-grams, what the bias alone gives."""
        own = subwords(text or b"")
        logit = self.bias + (self.logits[own].mean(axis=0) if len(own) else 0.0)
        odds = np.exp(logit - logit.max())
        return odds / odds.sum()


def train(texts: list[bytes], labels: list[int], classes: int = 2) -> Model:
    """Fits vectors and output layer; the learning rate falls linearly to zero."""
    chance = np.random.default_rng(7)
    vectors = chance.uniform(-1 / SIZE, 1 / SIZE, (2 << BITS, SIZE)).astype(np.float32)
    layer, bias = np.zeros((SIZE, classes), np.float32), np.zeros(classes, np.float32)
    counted = [np.unique(subwords(t), return_counts=True) for t in texts]
    examples = [(ids, (n / n.sum()).astype(np.float32), y) for (ids, n), y in zip(counted, labels) if len(ids)]
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for at in chance.permutation(len(examples)):
            ids, weight, label = examples[at]
            rate = RATE * (1 - step / steps)
            step += 1
            mean = weight @ vectors[ids]
            logit = mean @ layer + bias
            error = np.exp(logit - logit.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= 0.02 * rate * np.outer(mean, error)
            bias -= 0.001 * rate * error
            vectors[ids] -= rate * np.outer(weight, back)
    return Model(vectors @ layer, bias)


def bounded_sample(docs: DataFrame, labels: DataFrame, text: str, key: str, label: str) -> DataFrame:
    """At most TRAIN_TEXTS labelled texts of TRAIN_CHARS characters in all, in a random but fixed order."""
    chosen = (
        labels.select(F.col(key).alias("sample_key"), F.col(label).alias("label"))
        .dropna().orderBy(F.xxhash64("sample_key"), "sample_key", "label").limit(TRAIN_TEXTS)
    )
    sample = (
        docs.select(F.col(key).alias("sample_key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "sample_key")
        .where("text is not null")
    )
    return bounded_texts(sample, TRAIN_CHARS)


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                  label: str = "quality") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, and ``predicted``, 1 from 0.5 on.

    The labels (0 or 1; others and nulls are ignored) are joined to the texts by ``key`` for
    training only. Null and empty texts get the score of the bias alone; without labelled texts
    every score is 0.5. Repeated rows are scored alike.
    """
    known = labels.where(F.col(label).isin(0, 1))
    rows = bounded_sample(docs, known, text, key, label).collect()
    model = docs.sparkSession.sparkContext.broadcast(train([r.text.encode() for r in rows], [r.label for r in rows]))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.binary()).to_pylist()
        return pa.array([float(model.value.probabilities(t)[1]) for t in values], pa.float64())

    scored = packed(docs, text=F.col(text)).withColumn("score", score("text"))
    return unpacked(scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")), docs, ["score", "predicted"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a third of the documents are held out from training."""
    held_out: Column = in_sample("doc_id", 3, 1)
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_quality(docs, labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")
