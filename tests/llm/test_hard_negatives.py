"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from yieldlake.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, score string"


def made_up_rows(count=240, width=6):
    """Vectors around a few centres, with copies, zero, short and unusable ones."""
    chance = random.Random(4)
    centres = [[chance.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(count):
        label = chance.randrange(4)
        scale = chance.choice([0.2, 1, 1, 3])
        rows.append((i, [scale * (c + chance.gauss(0, 0.4)) for c in centres[chance.choice([label, label, 0])]], label, "x", "y"))
    rows += [(count + i, rows[i][1], (rows[i][2] + i) % 4, None, None) for i in range(20)]  # the same vectors again
    rows += [rows[3], rows[10]]
    rows += [(900, [0.0] * width, 1, "", ""), (910, [0.0] * width, 2, "", ""), (920, [1.5], 1, "", ""), (930, [], 1, "", "")]
    rows += [(940, None, 1, "", ""), (941, [1.0] * width, None, "", ""), (None, [1.0] * width, 1, "", "")]
    rows += [(942, [math.nan] * width, 1, "", ""), (950, [math.inf] + [1.0] * (width - 1), 1, "", ""), (943, [None] * width, 1, "", "")]
    return rows


def plain_negatives(rows, width, positives, negatives, least):
    usable = {}
    for key, vector, label, *_ in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = label, [math.floor(256 * x) for x in vector] + [0] * (width - len(vector))
    found = []
    for anchor, (label, own) in usable.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, v)), key, other) for key, (other, v) in usable.items() if key != anchor)
        for positive, key, _ in [s for s in scores if s[2] == label][:positives]:
            close = [s for s in scores if s[2] != label and least * -positive <= 100 * -s[0] <= 100 * -positive][:negatives]
            found += [(anchor, key, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(close, 1)]
    return sorted(found)


@pytest.mark.parametrize("block, least", [(20_000, 80), (10, 30)])
def test_negatives_match_all_pairs(spark, monkeypatch, block, least):
    monkeypatch.setattr(mining, "BLOCK", block)
    frame = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)
    stored = [tuple(r) for r in frame.collect()]  # single precision, as the query reads them
    got = mining.hard_negatives(frame, F.col("vec_id") % 10 == 0, least=least).collect()
    want = plain_negatives(stored, 6, 5, 5, least)
    assert len(want) > 100 and sorted(map(tuple, got)) == want


def test_windows_hold_every_row_in_range():
    """No bound on a score leaves out a row that reaches it, whatever the range."""
    import numpy as np

    chance = np.random.default_rng(6)
    vectors = np.floor(chance.normal(size=(300, 8)) * 200 * chance.choice([0, 0.1, 1, 5], size=(300, 1)))
    norms = np.linalg.norm(vectors, axis=1)
    angles = mining.angles_to(vectors, norms, mining.spread_references(vectors)).T
    rows = mining.Rows(np.arange(300), np.zeros(300), norms, vectors, angles)
    for at in range(0, 300, 7):
        scores = vectors @ vectors[at]
        for low, high in [*np.sort(chance.choice(scores, (12, 2))), (0, 0), (-np.inf, np.inf), (scores.max(), np.inf)]:
            want = {i for i in range(300) if low <= scores[i] <= high and i != at}
            assert set(rows.scored(rows, at, low, high)[0].tolist()) == want


def test_no_rows_and_no_anchors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(nothing, F.col("vec_id") == 0).count() == 0
    assert mining.hard_negatives(spark.createDataFrame(made_up_rows(20), SCHEMA), F.lit(False)).count() == 0
