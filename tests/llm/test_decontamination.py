"""Benchmark passages against a search of every window at every place."""

from __future__ import annotations

import re

import numpy as np
import pytest

from yieldlake.llm import decontamination
from yieldlake.llm.decontamination import find_passages, remove_passages
from yieldlake.llm.fm_index import PhraseIndex


def words_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def test_index_finds_every_occurrence():
    chance = np.random.default_rng(5)
    for _ in range(30):
        sequence = np.append(chance.integers(0, 4, chance.integers(1, 200)), 0)
        index = PhraseIndex(sequence, 3)
        phrases = np.array([[a, b] for a in (1, 2, 3) for b in (1, 2, 3)])
        got = sorted(zip(*map(np.ndarray.tolist, index.find(phrases))))
        want = sorted((p, i) for p, phrase in enumerate(phrases.tolist()) for i in range(len(sequence) - 1)
                      if sequence[i:i + 2].tolist() == phrase)
        assert got == want


@pytest.fixture()
def benchmark(spark, odd_docs):
    long_text = odd_docs.where("doc_id = 8").first().text.split()
    items = [(1, " ".join(long_text[20:45])), (2, "ONE two!"), (3, None), (4, ""), (None, " ".join(long_text[100:110])),
             (1, " ".join(long_text[40:60])), (10, " ".join(long_text[20:32]))]
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block", [8_000_000, 150])
def test_matches_plain_search(odd_docs, benchmark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    windows = {}
    for item, text in benchmark.collect():
        own = words_of(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    found = 0
    for row in find_passages(odd_docs, benchmark).collect():
        own, hit, items = words_of(row.text), set(), set()
        for i in range(len(own)):
            for size in {len(w) for w in windows}:
                if (window := tuple(own[i:i + size])) in windows and len(window) == size:
                    hit |= set(range(i, i + size))
                    items |= windows[window]
        assert row.n_words == len(own)
        assert {i for s in row.spans for i in range(s.first, s.last + 1)} == hit
        assert row["items"] == sorted(str(i) for i in items if i is not None)
        assert row.found == "taken" or row.doc_id is None
        found += bool(hit)
    assert found >= 3


def test_removal_leaves_the_rest(odd_docs, benchmark):
    before = {r.doc_id: r.text for r in odd_docs.where("doc_id <> 7").collect()}
    after = {r.doc_id: r.text for r in remove_passages(odd_docs, benchmark).where("doc_id <> 7").collect()}
    assert after[4] == "" and after[5] == before[5] and after[0] is None
    assert before[8].split()[:20] == after[8].split()[:20] and before[8].split()[20:60] != after[8].split()[20:60]
    assert all(not r.spans for r in find_passages(remove_passages(odd_docs, benchmark), benchmark).collect())


def test_empty_tables(odd_docs, no_docs, benchmark):
    assert find_passages(no_docs, benchmark).count() == 0
    assert all(not r.spans for r in find_passages(odd_docs, benchmark.limit(0)).collect())
