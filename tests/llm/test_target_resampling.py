"""Weights and draws against plain counting; the intern table against a dictionary."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tests.llm.conftest import prose
from tests.llm.test_simhash_groups import LOWER
from yieldlake.llm import target_resampling as resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), words + [" ".join(p) for p in zip(words, words[1:])]


def plain_draw(rows, target, percent=25):
    def buckets(texts):
        return Counter(zlib.crc32(f.encode()) % 10_000 for text in texts for f in plain_features(text)[1])

    corpus, wanted = buckets(text for _, text in rows), buckets(target)
    totals = corpus.total() + 10_000, wanted.total() + 10_000
    found = []
    for key, text in rows:
        words, features = plain_features(text)
        at = [zlib.crc32(f.encode()) % 10_000 for f in features]
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * totals[0] / ((corpus[b] + 1) * totals[1]))) for b in at]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        found.append((key, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20))
    order = sorted((r for r in found if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = order[:percent * len(order) // 100]
    ranks = {}
    for rank, row in enumerate(drawn, 1):
        ranks.setdefault(row, []).append(rank)
    return sorted(((*r[:4], ranks[r].pop() if ranks.get(r) else None) for r in found), key=str)


@pytest.mark.parametrize("percent", [25, 100])
def test_draws_match_plain_counting(spark, odd_docs, percent):
    target = [prose(2, 200), None, "", "one two", prose(50, 90)]
    got = resampling.resample(odd_docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent).collect()
    assert sorted(map(tuple, got), key=str) == plain_draw([(r.doc_id, r.text) for r in odd_docs.collect()], target, percent)


def test_long_texts_are_weighed_in_parts(spark, odd_docs, monkeypatch):
    whole = resampling.resample(odd_docs, odd_docs.limit(9)).collect()
    texts = [r.text.encode() if r.text else None for r in odd_docs.collect()]
    every = Counter(run for *_, runs in resampling.parts(texts) for run in runs)
    monkeypatch.setattr(resampling, "HELD", 14)
    assert Counter(run for *_, runs in resampling.parts(texts) for run in runs) == every
    assert len(whole) == len(texts)


def test_slots_keep_different_bytes_apart(monkeypatch):
    runs = [f"w{i % 97}".encode() for i in range(1000)]
    for digest in (resampling.xxhash.xxh64_intdigest, lambda run: len(run), lambda run: 2**64 - 1):  # the last two collide
        monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", digest)
        places, buckets = resampling.interned(runs)
        assert len(set(zip(runs, places.tolist()))) == len(set(runs)) == len(set(places.tolist()))
        assert all(buckets[p] == zlib.crc32(run) % resampling.BUCKETS for run, p in zip(runs, places))


def test_no_documents(spark, no_docs):
    assert resampling.resample(no_docs, no_docs).count() == 0
