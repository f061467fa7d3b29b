"""The language model: exact word counts, pair counts close to the truth, odd rows and many segments."""

from __future__ import annotations

import re
from collections import Counter
from math import log10

import pytest

from tests.llm.conftest import prose
from yieldlake.llm import bloom_language_model as model

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


@pytest.mark.parametrize("bucket_chars, segment_bytes", [(32_000_000, 192_000_000), (20_000, 500)])
def test_base_score_is_exact(odd_docs, monkeypatch, bucket_chars, segment_bytes):
    monkeypatch.setattr(model, "BUCKET_CHARS", bucket_chars)
    monkeypatch.setattr(model, "SEGMENT_BYTES", segment_bytes)
    training = odd_docs.where("doc_id is null or doc_id <> 4")
    counts = Counter(t for r in training.collect() for t in tokens(r.text))
    total = sum(counts.values())
    rows = model.score_texts(odd_docs, training).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        own = tokens(r.text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        want = sum(log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert r.base_score == pytest.approx(want)
        assert float(r.score) <= 0


def test_known_pairs_are_likelier(spark):
    rows = [(i, " ".join(f"{w} after{w}" for w in prose(i, 60).split())) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = [r for r in model.score_texts(docs, docs.where("doc_id < 60")).collect() if r.doc_id >= 60]
    assert all(r.score > r.base_score + 0.3 * r.n_tokens for r in held)


def test_empty_tables(odd_docs, no_docs):
    assert model.score_texts(no_docs, odd_docs).count() == 0
    rows = model.score_texts(odd_docs, no_docs).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.base_score == pytest.approx(0) for r in rows)


def test_counts_merge_in_a_fresh_worker():
    """A worker that never loaded pandas has only the modules that this one imports."""
    import subprocess
    import sys

    code = """
import sys
import pyarrow as pa
from yieldlake.llm.bloom_language_model import count_tokens, merge_bucket
assert "pandas" not in sys.modules
parts = pa.Table.from_batches(count_tokens(iter([pa.record_batch({"text": ["a b a", None]})]), 0))
assert merge_bucket((pa.scalar(0, pa.int32()),), parts)["tokens"].to_pylist() == [5]
"""
    subprocess.run([sys.executable, "-c", code], check=True)
