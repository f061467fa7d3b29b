"""Segmentations against an exhaustive search, and the round trip of any text."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.conftest import TEXTS
from yieldlake.llm import piece_encoding
from yieldlake.llm.piece_encoding import (
    BEST, UNKNOWN, Vocabulary, decode_pieces, edited, encode_pieces, model_file,
)

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(model_file())


def all_segmentations(vocabulary, text):
    """Every (score, ids) of a text, by trying each first piece."""
    if not text:
        return [(0.0, ())]
    found = []
    for size in range(1, len(text) + 1):
        piece = vocabulary.pieces.get(text[:size])
        if piece:
            first = piece[1], (piece[0],)
        elif size == 1:
            first = UNKNOWN, tuple(vocabulary.byte_ids[b] for b in text[0].encode())
        else:
            continue
        found += [(first[0] + score, first[1] + ids) for score, ids in all_segmentations(vocabulary, text[size:])]
    return found


@pytest.mark.parametrize("text", ["then", "to be", "a  b", "né 漢x", "x\n y", "😀", "the the"])
def test_best_segmentations_match_exhaustive_search(vocabulary, text):
    found = vocabulary.encode(text)
    want = sorted(all_segmentations(vocabulary, " " + text), key=lambda s: -s[0])[:BEST]
    scores = [found["score"], *(o["score"] for o in found["others"])]
    assert scores == pytest.approx([score for score, _ in want])
    lists = [found["ids"], *(edited(found["ids"], o["edits"]) for o in found["others"])]
    every = {ids: score for score, ids in all_segmentations(vocabulary, " " + text)}
    assert [every[tuple(ids)] for ids in lists] == pytest.approx(scores)
    assert len({tuple(ids) for ids in lists}) == len(lists)
    assert all(vocabulary.decode(ids) == text for ids in lists)


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"])))
def test_any_text_survives(vocabulary, text):
    assert vocabulary.decode(vocabulary.encode(text)["ids"]) == text


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    model = model_file()
    encoded = encode_pieces(odd_docs, model)
    for r in decode_pieces(encoded, model, into="back").collect():
        assert r.back == (r.text or "") and bool(r.ids) == bool(r.text)
    assert encode_pieces(no_docs, model).count() == 0


def test_paths_of_many_words_equal_those_of_one(vocabulary, monkeypatch):
    monkeypatch.setattr(piece_encoding, "TOGETHER", 7)
    words = sorted({w for t in TEXTS if t for w in piece_encoding.WORD.findall(t[:3000])})
    paths = vocabulary.paths(words)
    for i, word in enumerate(words):
        score, ids, gap = vocabulary.best_path(word)
        own = paths.ids[paths.start[i]:paths.start[i] + paths.size[i]].tolist()
        assert (paths.score[i], tuple(own), paths.gap[i]) == (score, ids, gap)
