"""Finds licence notices in texts with a positional index of licence words.

Each notice is indexed by its rarest words, those with the highest inverse document frequency among
all notices: a posting says in which notice a word stands, and where. The indexed words that a text
holds are looked up, and every posting proposes a place where the notice would begin. A notice counts
if enough of its words stand at their places from there, and its key phrase does word for word. So
many words of each notice are indexed that a notice that counts must have one of them in place.
Everything runs inside the rows: nothing is shuffled, and texts without an indexed word cost one
comparison with the index.
"""

from __future__ import annotations

from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.llm.common import packed, read_table, unpacked

#: Phrases whose every place is reported, with the label that each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licence notices: (label, wording, key phrase that must stand in it word for word).
NOTICES = [
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation",
     "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license", "in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights",
     "waived all copyright"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
     "gnu general public license"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
     "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
]

#: Share of a notice's words that must stand at their places.
MATCH = 0.8

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RESULTS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def postings() -> list[tuple[str, int, int]]:
    """(word, notice, place) of the rarest words of each notice, one more than it may lack."""
    holding = Counter(word for _, wording, _ in NOTICES for word in set(wording.split()))
    rarity = {word: log(len(NOTICES) / n) for word, n in holding.items()}
    found = []
    for notice, (_, wording, _) in enumerate(NOTICES):
        words = wording.split()
        order = sorted(range(len(words)), key=lambda at: (-rarity[words[at]], -len(words[at]), at))
        found += [(words[at], notice, at) for at in order[:int((1 - MATCH) * len(words) + 1e-9) + 1]]
    return found


def strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def phrase_places(words: Column) -> Column:
    """(at, label) of every place where a phrase's words stand in a row."""

    def places(phrase: str, label: str) -> Column:
        first, *others = phrase.split()

        def begins(word: Column, at: Column) -> Column:
            found = word == first
            for k, other in enumerate(others, 1):
                found = found & (F.get(words, at + k) == other)
            return F.when(found, at)

        starts = F.filter(F.transform(words, begins), lambda at: at.isNotNull())
        return F.transform(starts, lambda at: F.struct(at.cast("long").alias("at"), F.lit(label).alias("label")))

    return F.concat(*[places(phrase, label) for phrase, label in PHRASES.items()])


def notice_matches(words: Column, lookups: Column) -> Column:
    """(label, share, verified) for every place that a looked-up word proposes for a notice."""
    index = F.array(*[F.struct(F.lit(word).alias("word"), F.lit(n).alias("notice"), F.lit(at).alias("at")) for word, n, at in postings()])

    def notice(column: Column) -> tuple[Column, Column, Column, Column]:
        texts = F.array(*[strings(wording.split()) for _, wording, _ in NOTICES])
        keys = F.array(*[strings(key.split()) for _, _, key in NOTICES])
        offsets = F.array(*[F.lit(len(wording.split(key)[0].split())) for _, wording, key in NOTICES])
        return (F.get(strings([label for label, _, _ in NOTICES]), column), F.get(texts, column), F.get(keys, column),
                F.get(offsets, column))

    occurring = F.filter(
        F.transform(words, lambda w, i: F.when(F.array_contains(lookups, w), F.struct(w.alias("word"), i.alias("at")))),
        lambda o: o.isNotNull())
    # A place is one number, start * 256 + notice: distinct numbers are found by hashing, structs pair by pair.
    proposed = F.array_distinct(F.flatten(F.transform(occurring, lambda o: F.transform(
        F.filter(index, lambda p: p["word"] == o["word"]),
        lambda p: (o["at"] - p["at"]).cast("long") * 256 + p["notice"]))))

    def judged(place: Column) -> Column:
        start = F.shiftright(place, 8).cast("int")
        label, wording, key, offset = notice(place.bitwiseAND(F.lit(255)).cast("int"))
        in_place = F.filter(wording, lambda w, i: F.get(words, start + i) == w)
        return F.struct(
            label.alias("label"),
            (F.size(in_place) / F.size(wording)).alias("share"),
            F.forall(F.transform(key, lambda w, i: F.coalesce(F.get(words, start + offset + i) == w, F.lit(False))),
                     lambda same: same).alias("verified"))

    return F.transform(proposed, judged)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licence phrases and notices found in each text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the places of the plain
    phrases; ``labels`` adds those of the notices, and ``score`` is the largest share of a notice's
    words found at their places. Labels are distinct, sorted and joined by commas. Null and empty
    texts have no words, no labels and score 0; repeated rows are scanned alike.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), lambda w: w != "")
    places, matches = F.col("places"), F.col("matches")
    accepted = F.filter(matches, lambda m: m["verified"] & (m["share"] >= MATCH))
    none = F.array().cast("array<string>")
    found = (
        packed(docs, text=F.col(text)).select("row", words.alias("words"))
        .withColumn("lookups", F.array_intersect(strings(sorted({word for word, _, _ in postings()})), F.col("words")))
        .withColumn("places", F.when(
            F.array_contains("words", "license") | F.array_contains("words", "cc"), phrase_places(F.col("words"))))
        .withColumn("matches", F.when(F.size("lookups") > 0, notice_matches(F.col("words"), F.col("lookups"))))
        .select(
            "row", F.size("words").cast("long").alias("n_words"),
            F.when(places.isNull(), 0).otherwise(F.size(places)).cast("long").alias("n_base"),
            F.array_min(places["at"]).alias("first_word"), F.array_max(places["at"]).alias("last_word"),
            F.coalesce(F.array_sort(F.array_distinct(places["label"])), none).alias("base"),
            F.coalesce(accepted["label"], none).alias("own"),
            F.coalesce(F.array_max(matches["share"]), F.lit(0.0)).alias("score"))
        .withColumn("base_labels", F.array_join("base", ","))
        .withColumn("labels", F.array_join(F.array_sort(F.array_union("base", "own")), ","))
    )
    return unpacked(found, docs, RESULTS)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document mentions or carries."""
    return scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", *RESULTS)
