"""Licence phrases against plain Python, and notices that are complete, damaged or only alike."""

from __future__ import annotations

import random
import re

from yieldlake.llm.license_scan import MATCH, NOTICES, PHRASES, scan_licenses

#: Made-up files around licence notices.
FILES = {
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    "damaged": ("x y. Permission is hereby granted, free of charge, to every person obtaining a copy of this software", "mit"),
    "no key": ("Permission is hereby granted free of any charge to any person obtaining a copy of this software", ""),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
    "twice": ("CC BY and cc-by; Licensed under CC BY-NC 4.0. MIT License", "cc-by,cc-by-nc,mit"),
    "apache": ("Licensed under the Apache License, Version 2.0 (the License)", "apache,apache-2.0"),
    "among licence words": (
        "The source of the charge is subject to review without delay except where a person forms a binary view. "
        "Licensed under CC BY-NC 4.0. " + "Apache domain, creative commons, attribution of compliance. " * 50
        + "Subject to the terms of the Mozilla Public License, v. 2.0.", "cc-by,cc-by-nc,mpl-2.0"),
    "old gpl": ("Licensed under the GNU General Public License version 2", "gpl,gpl-2.0"),
    "lesser": ("you may use it under the terms of the GNU Lesser General Public License, as published by the Free Software Foundation", "lgpl"),
    "prose": ("the license of the public software was granted to any person", ""),
}


def phrase_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), places


def check(row):
    count, places = phrase_places(row.text)
    starts = [i for i, _ in places]
    assert (row.n_words, row.n_base) == (count, len(places))
    assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
    assert row.base_labels == ",".join(sorted({label for _, label in places}))
    assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_notices(spark):
    docs = spark.createDataFrame([(name, text) for name, (text, _) in FILES.items()], "doc_id string, text string")
    for row in scan_licenses(docs).collect():
        check(row)
        assert row.labels == FILES[row.doc_id][1], row


def plain_labels(text):
    """Labels of the notices found by trying every place in the text."""
    words, found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()), set()
    for label, wording, key in NOTICES:
        own, offset = wording.split(), len(wording.split(key)[0].split())
        for start in range(-len(own), len(words)):
            there = [0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(own)]
            if sum(there) >= MATCH * len(own) and all(there[offset:offset + len(key.split())]):
                found.add(label)
    return found


def test_damaged_notices_match_a_search_of_every_place(spark):
    """Notices with words changed at random, up to more than they may lack, with their words scattered around them."""
    chance, texts = random.Random(2), []
    for _, wording, _ in NOTICES * 6:
        words = wording.split()
        for at in chance.sample(range(len(words)), chance.randrange(1 + len(words) // 4)):
            words[at] = "other"
        around = chance.choices(wording.split(), k=12)
        texts.append(" ".join(around[:6] + words + around[6:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: set(filter(None, r.labels.split(","))) - set(r.base_labels.split(",")) for r in scan_licenses(docs).collect()}
    want = {i: plain_labels(text) - {label for _, label in phrase_places(text)[1]} for i, text in enumerate(texts)}
    assert got == want and len(set().union(*want.values())) > 10


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    rows = scan_licenses(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        check(row)
    assert scan_licenses(no_docs).count() == 0
