"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier over character n-grams predicts each
bit; the text gets the language whose codeword costs the least, where a wrong bit costs the
classifier's logistic loss, weighted by how reliable that classifier is. Codewords differ in many
bits, so some wrong bits do no harm, and two codewords that cost nearly the same mark the text as
ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldlake.llm.common import bounded_texts, in_sample, packed, read_table, unpacked
from yieldlake.llm.grams import character_buckets

#: Buckets (as a power of two) and lengths in bytes of the character n-grams.
BITS, GRAMS = 15, range(2, 5)
#: Bounds of the training sample: texts in all, shared evenly by the languages, and characters.
TRAIN_TEXTS, TRAIN_CHARS = 3_000, 12_000_000
EPOCHS, RATE = 4, 200.0
#: The best language is ambiguous if its probability is below this.
CLEAR = 0.6

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def codewords(languages: int) -> np.ndarray:
    """A matrix of -1 and 1 with a row per language.

    Few languages get every way to split them in two; more get the random code, out of 50, whose
    closest rows are the furthest apart.
    """
    if languages <= 5:
        splits = np.arange(1, max(1, 2 ** (languages - 1)))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    chance, size = np.random.default_rng(11), 8 + 4 * int(np.ceil(np.log2(languages)))
    codes = [chance.choice([-1, 1], (languages, size)) for _ in range(50)]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * size * np.eye(languages, dtype=int)))


def letter_grams(text: bytes) -> np.ndarray:
    """Buckets of a text's character n-grams, with everything but letters reduced to one space."""
    letters = b" ".join(text.translate(_LETTERS).split())
    return np.concatenate(character_buckets(b" " + letters + b" ", GRAMS, BITS))


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, probability, ambiguous); ``und`` for texts without a letter. Ties go to the language first in order."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0, True
        margins = self.weights[letter_grams(text.encode())].mean(axis=0)
        cost = np.log1p(np.exp(-self.codes * margins)) @ self.trust
        odds = np.exp(cost.min() - cost)
        best = int(np.argmin(cost))
        share = float(odds[best] / odds.sum())
        return self.languages[best], share, share < CLEAR


def train(texts: list[bytes], languages: list[str]) -> Model:
    """Fits the classifiers of all bits at once by gradient descent on the logistic loss."""
    names = sorted(set(languages))
    codes = codewords(len(names))
    weights = np.zeros((1 << BITS, codes.shape[1]), np.float32)
    counted = [np.unique(letter_grams(t), return_counts=True) for t in texts]
    examples = [(ids, (n / n.sum()).astype(np.float32), codes[names.index(y)]) for (ids, n), y in zip(counted, languages)]
    chance, steps, step = np.random.default_rng(7), EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for at in chance.permutation(len(examples)):
            ids, share, code = examples[at]
            pull = code / (1 + np.exp(np.clip(code * (share @ weights[ids]), -50, 50)))
            weights[ids] += RATE * (1 - step / steps) * np.outer(share, pull)
            step += 1
    right = np.array([code * (share @ weights[ids]) > 0 for ids, share, code in examples])
    return Model(names, codes, weights, right.mean(axis=0) if len(right) else np.ones(codes.shape[1]))


def bounded_sample(docs: DataFrame, text: str, language: str, key: str) -> DataFrame:
    """Texts of known language: as many of each, TRAIN_TEXTS and TRAIN_CHARS in all at most.

    Texts are picked by the hash of their key; only keys are sorted within a language. Where the
    characters are too many, the longest texts are shortened, so every language keeps all its texts.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(key).alias("sample_key"), F.col(language).alias("label"))
    kinds = max(1, known.select("label").distinct().count())
    ranked = known.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("sample_key"), "sample_key")))
    chosen = ranked.where(F.col("place") <= max(1, TRAIN_TEXTS // kinds)).select("sample_key", "label").distinct()
    sample = (
        docs.select(F.col(key).alias("sample_key"), F.col(text).alias("text"), F.col(language).alias("label"))
        .join(F.broadcast(chosen), ["sample_key", "label"])
        .where("text is not null")
    )
    return bounded_texts(sample, TRAIN_CHARS)


def identify_language(docs: DataFrame, known: DataFrame, text: str = "text", language: str = "lang",
                      key: str = "doc_id") -> DataFrame:
    """``docs`` with ``lang_pred``, its probability ``score``, and ``ambiguous``.

    ``known`` holds texts with their ``language``; rows without either teach nothing, and ``key``
    only picks the sample. Null texts and those without a letter get ``und`` and score 0, as does
    every text if no language is known.
    """
    rows = bounded_sample(known, text, language, key).collect()
    model = docs.sparkSession.sparkContext.broadcast(train([r.text.encode() for r in rows], [r.label for r in rows]))
    result = "struct<lang_pred: string, score: double, ambiguous: boolean>"

    @F.arrow_udf(result)
    def predict(texts: pa.Array) -> pa.Array:
        found = list(map(model.value.predict, texts.to_pylist())) or [("", 0.0, False)][:0]
        columns = zip(*found) if found else ([], [], [])
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["lang_pred", "score", "ambiguous"])

    found = packed(docs, text=F.col(text)).select("row", predict("text").alias("found")).select("row", "found.*")
    return unpacked(found, docs, ["lang_pred", "score", "ambiguous"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of the documents are held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_sample("doc_id", 3, 1)
    return identify_language(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
