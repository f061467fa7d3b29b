"""The stages in a row over a small corpus with planted faults."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.conftest import prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def test_stages_take_effect(spark, scratch_dir):
    leak = prose(900, 30).replace("\n", " ")
    texts = [prose(i, 120) for i in range(40)] + [prose(3, 120), prose(4, 120) + " more", "too short", None, ""]
    texts += [prose(50, 60) + "\n" + leak, " ".join(f"{w}###" for w in prose(60, 80).split())]
    rows = [(i, ("Subscribe now\n" if i < 10 else "") + t if t else t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(0, 40, 2)], "doc_id long, quality int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, counts = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for step, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, scratch_dir)
        assert result.columns == docs.columns or step == len(corpus_pipeline.STAGES) - 1
        result.write.parquet(f"{scratch_dir}/{step}")
        docs = spark.read.parquet(f"{scratch_dir}/{step}")
        counts.append(docs.count())
    assert counts == [43, 43, 41, 41, 41]
    cleaned = {r.doc_id: r for r in spark.read.parquet(f"{scratch_dir}/3").collect()}
    assert set(cleaned) == {*range(40), 45}
    assert not any("Subscribe" in r.text for r in cleaned.values())
    assert cleaned[45].text.split() == prose(50, 60).split() and cleaned[45].n_chars == len(cleaned[45].text)
    assert all(r.exact for r in docs.collect())
