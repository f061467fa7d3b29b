"""Fingerprints and groups against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import xxhash

from yieldlake.llm.components import connected_components
from yieldlake.llm.simhash_groups import close_links, covering_masks, keep_one_of_each_group, simhash_groups

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_masks_cover_every_pair_of_bits():
    masks = covering_masks()
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a, b in combinations(range(64), 2))
    assert all(20 < (m & (1 << 64) - 1).bit_count() < 44 for m in masks)


def test_groups_match_all_pairs(odd_docs):
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash_groups(odd_docs).collect()}
    rows = odd_docs.select("doc_id", "text").collect()
    prints = {plain_fingerprint(r.text) for r in rows}
    root = smallest_reachable(prints, [p for p in combinations(prints, 2) if (p[0] ^ p[1]).bit_count() <= 2])
    named = {}
    for r in rows:
        if r.doc_id is not None:
            group = root[plain_fingerprint(r.text)]
            named[group] = min(r.doc_id, named.get(group, r.doc_id))
    assert got == {(r.doc_id, format(p := plain_fingerprint(r.text), "016x"), named.get(root[p])) for r in rows}


def test_links_connect_all_close_fingerprints(spark):
    chance = random.Random(3)
    prints = {0, (1 << 63) - 1, -1}
    for _ in range(40):
        value = chance.getrandbits(64) - (1 << 63)
        for _ in range(6):
            prints.add(value)
            value ^= 1 << chance.randrange(63) ^ 1 << chance.randrange(63)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r.node: r.root for r in connected_components(close_links(frame)).collect()}
    close = [p for p in combinations(prints, 2) if ((p[0] ^ p[1]) & (1 << 64) - 1).bit_count() <= 2]
    want = smallest_reachable(prints, close)
    assert {p: got.get(p, p) for p in prints} == want


def test_one_document_of_each_group_stays(odd_docs):
    kept = [r.doc_id for r in keep_one_of_each_group(odd_docs).collect()]
    groups = simhash_groups(odd_docs).collect()
    assert sorted(k for k in kept if k is not None) == sorted({g.component_id for g in groups})
    assert kept.count(None) == 1


def test_no_documents(no_docs):
    assert simhash_groups(no_docs).count() == 0
    assert keep_one_of_each_group(no_docs).columns == no_docs.columns
