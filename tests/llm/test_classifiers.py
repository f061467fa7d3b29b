"""Quality scores and languages: accuracy on texts that were held out, and odd rows."""

from __future__ import annotations

import numpy as np

from tests.llm.conftest import prose
from yieldlake.llm import language_id, quality_classifier
from yieldlake.llm.language_id import codewords, identify_language
from yieldlake.llm.quality_classifier import score_quality

#: Made-up languages: letters of the shared prose are replaced.
ACCENTS = {"qa": str.maketrans("aeo", "áéó"), "qb": str.maketrans("klm", "ßüq"), "qc": str.maketrans("nrt", "zwx"),
           "qd": str.maketrans("", "")}


def test_quality_of_held_out_texts(spark):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).upper().replace(" ", "!! ")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None), (999, 0)],
                                   "doc_id long, quality int")
    scored = score_quality(docs, labels).where("doc_id >= 200").collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in scored]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)


def test_long_text_pushes_no_labelled_text_out(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "TRAIN_CHARS", 20_000)
    docs = spark.createDataFrame([(i, "x" * (50_000 if i == 7 else 100)) for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, quality int")
    sample = quality_classifier.bounded_sample(docs, labels, "text", "doc_id", "quality").collect()
    assert sorted(len(r.text) for r in sample) == [100] * 49 + [20_000 - 4_900]


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(5, 1), (8, 0), (0, 1)], "doc_id long, quality int")
    rows = score_quality(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= float(r.score) <= 1 for r in rows)
    assert len({r.score for r in rows if not r.text}) == 1
    assert {r.score for r in score_quality(odd_docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(no_docs, labels).count() == 0


def test_languages_of_held_out_texts(spark):
    rows = [(i, prose(i, 40).translate(ACCENTS[lang]), lang) for i in range(300) for lang in [[*ACCENTS][i % 4]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_language(docs, docs.where("doc_id < 150")).where("doc_id >= 150").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_long_texts_push_no_language_out(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAIN_CHARS", 20_000)
    sizes = {"qa": [900] * 40, "qb": [900], "qc": [50_000]}
    rows = [(f"{lang}{i}", "x" * size, lang) for lang, own in sizes.items() for i, size in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    sample = language_id.bounded_sample(docs, "text", "lang", "doc_id").collect()
    assert sorted(r.label for r in sample) == ["qa"] * 40 + ["qb", "qc"]
    assert 19_900 < sum(len(r.text) for r in sample) <= 20_000


def test_languages_of_odd_rows(odd_docs, no_docs):
    rows = identify_language(odd_docs, odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert {r.lang_pred for r in identify_language(odd_docs, no_docs).collect()} == {"und"}
    assert identify_language(no_docs, odd_docs).count() == 0


def test_codewords_are_far_apart():
    for languages in (2, 3, 4, 5, 6, 20, 100):
        codes = codewords(languages)
        distances = (codes[:, None] != codes[None]).sum(axis=2) + 1000 * np.eye(languages, dtype=int)
        assert distances.min() >= (1 if languages == 2 else 2)
    assert codewords(1).shape == (1, 0)


def test_texts_without_letters_have_no_language():
    import numpy as np

    from yieldlake.llm.language_id import BITS, Model

    model = Model(["de", "en"], np.array([[1], [-1]]), np.zeros((2**BITS, 1)), np.ones(1))
    assert [model.predict(t)[0] for t in ("10 ½ % ²", "", None, "½ a")] == ["und", "und", "und", "de"]
