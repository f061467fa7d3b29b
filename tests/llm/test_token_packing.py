"""Packing: nothing is lost, sequences are full, and the fit is the best one."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from yieldlake.llm import token_packing
from yieldlake.llm.token_packing import best_fit, pack_tokens, vocabulary_file


def test_best_fit_matches_a_plain_search():
    chance = random.Random(1)
    for _ in range(50):
        capacity = chance.randrange(1, 40)
        lengths = [chance.randrange(1, capacity + 1) for _ in range(chance.randrange(60))]
        free = []
        for length in sorted(lengths, reverse=True):
            fitting = [room for room in free if room >= length]
            if fitting:
                free.remove(min(fitting))
            free.append((min(fitting) if fitting else capacity) - length)
        packed = best_fit(lengths, capacity)
        assert sorted(i for s in packed for i in s) == list(range(len(lengths)))
        assert sorted(capacity - sum(lengths[i] for i in s) for s in packed) == sorted(free)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
@pytest.mark.parametrize("window", [4_000_000, 300])
def test_all_tokens_come_back(odd_docs, no_docs, monkeypatch, window):
    monkeypatch.setattr(token_packing, "WINDOW_TOKENS", window)
    tokenizer = vocabulary_file()
    docs = odd_docs.where("doc_id is null or doc_id not in (5, 7)")
    texts = defaultdict(dict)
    for r in pack_tokens(docs, tokenizer, length=64).collect():
        tokens, positions = np.frombuffer(r.tokens, "<u2"), np.frombuffer(r.positions, "<u2")
        assert len(tokens) == len(positions) == 64 and r.cumulative[0] == 0 and r.cumulative[-1] <= 64
        for key, part, start, stop in zip(r["keys"], r.parts, r.cumulative, r.cumulative[1:]):
            assert positions[start:stop].tolist() == list(range(stop - start)) and part not in texts[key]
            texts[key][part] = tokens[start:stop].tolist()
    want = {r.doc_id: tokenizer.encode(r.text).tolist() for r in docs.collect()}
    assert {key: [t for part in sorted(parts) for t in parts[part]] for key, parts in texts.items()} == want
    assert pack_tokens(no_docs, tokenizer).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_long_runs_of_one_character(monkeypatch):
    tokenizer = vocabulary_file()
    texts = [f"a {c * 30_000}{end}" for c in (" ", "\n", "\t", "　", "\x1c", " \n") for end in ("", "b", " b", " b", "1", "!")]
    whole = [tokenizer.encode(t).tolist() for t in texts]
    monkeypatch.setattr(token_packing, "LONG_SPACE", token_packing.re.compile(token_packing.LONG_SPACE.pattern.replace("50000", "10000")))
    assert [tokenizer.encode(t).tolist() for t in texts] == whole
    monkeypatch.undo()
    pieces = {rank: token for token, rank in tokenizer.ranks.items()}
    for c in (" ", "\n", "　", "a", "1", "!", "\x1c", "漢"):
        text = f"x{c * 1_000_000}y"
        assert b"".join(pieces[i] for i in tokenizer.encode(text).tolist()[:-1]) == text.encode()
