"""Quality rules: counts against plain Python, and verdicts on made-up junk."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.conftest import prose
from yieldlake.llm.quality_rules import quality_rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_match_plain_python(spark, odd_docs):
    nobody = spark.createDataFrame([], "doc_id long")
    rows = quality_rules(odd_docs, nobody).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        want = plain_counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.log_ratio == pytest.approx(0) and r.kept == (not r.base_failed)
        assert r.row == r.words or r.doc_id is None


def test_junk_unlike_trusted_texts_is_rejected(spark):
    junk = [" ".join(f"{w}$$$" for w in prose(i, 80).split()) for i in range(100, 110)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([prose(i, 80) for i in range(60)] + junk)],
                                 "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in [*range(0, 60, 2), None, 5000]], "doc_id long")
    kept = {r.doc_id for r in quality_rules(docs, trusted).where("kept").collect()}
    assert kept == set(range(60))


def test_no_documents(no_docs):
    assert quality_rules(no_docs, no_docs).count() == 0
