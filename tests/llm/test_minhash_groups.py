"""Groups of similar shingle sets against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from tests.llm.conftest import prose
from tests.llm.test_simhash_groups import LOWER, smallest_reachable
from yieldlake.llm import minhash_groups as groups


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain_groups(rows, size, similar):
    """{(key, set size, component, kept)} by comparing every two different sets."""
    sets = {plain_set(text, size) for _, text in rows}
    links = [(a, b) for a, b in combinations(sets - {frozenset()}, 2) if 100 * len(a & b) >= similar * len(a | b)]
    number = {s: i for i, s in enumerate(sets)}
    root = smallest_reachable(number.values(), [(number[a], number[b]) for a, b in links])
    named = {}
    for key, text in rows:
        group = root[number[plain_set(text, size)]]
        if key is not None:
            named[group] = min(key, named.get(group, key))
    found = []
    for key, text in rows:
        own = plain_set(text, size)
        component = named.get(root[number[own]]) if own else key
        found.append((key, len(own), component, key is None or key == component))
    return sorted(found, key=str)


@pytest.mark.parametrize("size, similar", [(3, 85), (5, 80)])
def test_groups_match_all_pairs(odd_docs, size, similar):
    got = groups.minhash_groups(odd_docs, shingle=size, similar=similar).collect()
    assert sorted(map(tuple, got), key=str) == plain_groups([(r.doc_id, r.text) for r in odd_docs.collect()], size, similar)


def near_copies(chance, count):
    """Copies of one text with up to a fifth of the words changed, some of them copied on from each other."""
    texts = [prose(9, 150).split()]
    for _ in range(count - 1):
        own = list(chance.choice(texts[:1] * 3 + texts[-3:]))
        for _ in range(chance.choice([0, 1, 2, 3, 5, 8])):
            own[chance.randrange(len(own))] = f"w{chance.randrange(1000)}"
        texts.append(own)
    return [" ".join(t) for t in texts]


def test_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK", 20)  # so that buckets are compared in several pieces
    texts = near_copies(random.Random(5), 160) + [prose(i, 80) for i in range(100, 140)]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, groups.minhash_groups(frame, shingle=3, similar=85).collect()), key=str)
    want = plain_groups(rows, 3, 85)
    assert got == want
    assert 1 < len({component for _, _, component, _ in want[:160]})


def test_pieces_find_every_link_of_a_bucket():
    """Without a first comparison, the pieces of the buckets alone give every link."""
    import pyarrow as pa

    texts = near_copies(random.Random(8), 60)
    known = {s["node"]: s for t in texts if (s := groups.sketch_of(t.encode(), 3))}
    sets = {groups.sketch_of(t.encode(), 3)["node"]: plain_set(t, 3) for t in texts}
    want = {(max(a, b), min(a, b)) for a, b in combinations(known, 2)
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    found = []
    for band in {b for s in known.values() for b in s["bands"]}:
        own = [s for s in known.values() if band in s["bands"]]
        for low, high in ((0, 0), (0, 1), (1, 1)):
            piece = [s | {"band": band, "root": s["node"], "block": s["node"] % 2, "low": low, "high": high} for s in own if s["node"] % 2 in (low, high)]
            if piece:
                pairs = groups.compare_blocks(pa.Table.from_pylist(piece), 85)
                found += zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())
    assert want <= set(found) and len(found) == len(set(found))


def test_no_documents(no_docs):
    assert groups.minhash_groups(no_docs).count() == 0
