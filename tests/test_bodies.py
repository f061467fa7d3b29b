"""Reply bodies: what counts as one JSON value, and which contents are equal.  All bodies are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from yieldlake.operators.fingerprint import canonical_body, flag_changes
from yieldlake.operators.landing import body_kind
from yieldlake.session import prepare

KINDS = {
    '{"a":1}\n': "object", " [1] \r\n": "array", "\n": "empty", "\t": "empty", "": "empty", None: "empty", "5": "scalar",
    "NaN": "scalar", '"x"': "scalar", "502 Bad Gateway": "bad", '{"a":1}{"b":2}': "bad", "[1],[2]": "bad",
    '{"a":1} x': "bad", '{"a":1': "bad",
}

SAME = [
    ["100", "100.0", "1e2", " 1.00E+2 "], ["[1e10]", "[10000000000]"], ["[1e-7,-0.5]", "[0.0000001,-5e-1]"],
    ['{"a":1,"b":[2.50]}', '{"b":[2.5],"a":1.0}'], ['{"a":NaN}'], ['{"a":"NaN"}'], ["[1,2]"], ["[2,1]"],
    ['{"k":"1e2 \\" NaN"}'], ['{"k":"100 \\" NaN"}'], ["cut off {"],
]


def bodies(spark, values):
    return prepare(spark).createDataFrame([(v,) for v in values], "body string")


def test_kinds(spark):
    rows = bodies(spark, KINDS).select("body", body_kind(F.col("body")).alias("kind")).collect()
    assert {r.body: r.kind for r in rows} == KINDS


def test_equal_contents_have_equal_text(spark):
    rows = bodies(spark, [b for group in SAME for b in group]).select("body", canonical_body(F.col("body")).alias("c")).collect()
    found = {r.body: r.c for r in rows}
    texts = [{found[b] for b in group} for group in SAME]
    assert all(len(t) == 1 for t in texts) and len(set.union(*texts)) == len(SAME)


@pytest.mark.parametrize("gap", [3600, 2_000_000, 9_000_000])
def test_changes_hold_across_spans(spark, gap):
    hashes = ["A", "A", "B", "A", None, "A", "A"]
    rows = [(1_700_000_000 + i * gap, h, i) for i, h in enumerate(hashes)]
    got = flag_changes(spark.createDataFrame(rows, "batch_id long, data_hash string, extra int")).orderBy("batch_id").collect()
    assert [r.changed for r in got] == [True, False, True, True, True, True, False]
    assert [r.extra for r in got] == list(range(7))
