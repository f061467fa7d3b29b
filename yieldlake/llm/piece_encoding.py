"""Encodes texts into SentencePiece ids with their best segmentations, and decodes them.

The pieces that fit a word form a lattice. A forward Viterbi pass finds the best score up to each
position; these scores are exact heuristics for an A* search backwards from the end, which yields
the best segmentations in order. No piece of a SentencePiece vocabulary has a space after another
character, so words are looked at one at a time. The forward pass also gives the distance of each
word's second best, and only the words where it is least can differ in the next best segmentations
of a text: the backward search runs for those alone.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import cached_property
from heapq import heappop, heappush
from itertools import chain, count, product
from math import inf, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from yieldlake.llm.common import packed, read_table, unpacked

#: Segmentations returned per text.
BEST = 3
#: Words whose best paths are found together, and their characters at most.
TOGETHER, SHORT = 20_000, 40
#: What a character outside the vocabulary scores; it becomes its UTF-8 bytes.
UNKNOWN = -40.0
#: Stand for such a character, and for no piece at all, where pieces are numbers.
UNKNOWN_PIECE, NO_PIECE = -1, -2

#: A word with the spaces before it, spaces at the end of a line, or line ends.
WORD = re.compile(r" *[^ \n]+| +|\n+")
SPACE = "▁"

EDIT = "array<struct<first: int, last: int, ids: array<int>>>"
ENCODED = f"struct<ids: array<int>, score: double, others: array<struct<score: double, edits: {EDIT}>>>"

OTHER = pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([
    ("first", pa.int32()), ("last", pa.int32()), ("ids", pa.list_(pa.int32()))])))])

Path = tuple[float, tuple[int, ...]]


class Paths(NamedTuple):
    """Best paths of words: scores, distances of the second best, and where the ids of each are among ``ids``."""

    score: np.ndarray
    gap: np.ndarray
    start: np.ndarray
    size: np.ndarray
    ids: np.ndarray


class Vocabulary:
    """Pieces with their ids and log probabilities.

    A BPE vocabulary has merge ranks in place of probabilities; its pieces get those that Zipf's
    law gives to their ranks.
    """

    def __init__(self, model: bytes) -> None:
        pieces = SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        self.byte_ids = {int(pieces.id_to_piece(i)[1:-1], 16): i for i in range(size) if pieces.is_byte(i)}
        plain = [i for i in range(size) if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
        total = log(sum(1 / rank for rank in range(1, len(plain) + 1)))
        texts = {i: pieces.id_to_piece(i).replace(SPACE, " ") for i in plain}
        self.pieces = {texts[i]: (i, -log(rank) - total) for rank, i in enumerate(plain, 1)}
        self.longest = max(map(len, self.pieces))
        #: The pieces by their characters: each node is [score of the piece that ends here, nodes below].
        self.tree: list = [None, {}]
        for piece, (_, score) in self.pieces.items():
            node = self.tree
            for character in piece:
                node = node[1].setdefault(character, [None, {}])
            node[0] = score
        self.bytes_of = {i: t.encode() for i, t in texts.items()} | {i: bytes([b]) for b, i in self.byte_ids.items()}

    @cached_property
    def edges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The tree as arrays: sorted (node, character) keys with the node below, and each node's piece and its score."""
        below, ids, scores = [], [-1], [np.nan]
        waiting = [("", 0, self.tree)]
        while waiting:
            prefix, number, (_, children) = waiting.pop()
            for character, child in children.items():
                piece = self.pieces.get(prefix + character)
                below.append((number << 21 | ord(character), len(ids)))
                waiting.append((prefix + character, len(ids), child))
                ids.append(piece[0] if piece else -1)
                scores.append(piece[1] if piece else np.nan)
        keys, nodes = np.array(sorted(below)).T
        return keys, nodes, np.array(ids), np.array(scores)

    def best_paths(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``best_path`` of many short words, one character of all of them at a time.

        Returns the scores, the distances of the second best, and a row of ids for each word, in
        which NO_PIECE fills the gaps.
        """
        keys, nodes, ids, scores = self.edges
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max())
        letters = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, width).astype(np.int64)
        shape = len(words), width + 1
        best, second = np.full(shape, -inf), np.full(shape, -inf)
        back, piece = np.zeros(shape, np.int64), np.full(shape, UNKNOWN_PIECE)
        best[:, 0] = 0

        def arrive(rows: np.ndarray, start: int, end: int, score: np.ndarray | float, own: np.ndarray | int) -> None:
            """Takes the edges from ``start`` to ``end`` into account, which have these scores and pieces."""
            total, old = best[rows, start] + score, best[rows, end]
            runner_up = np.maximum(second[rows, end], second[rows, start] + score)
            second[rows, end] = np.maximum(runner_up, np.minimum(total, old))
            better = total > old
            best[rows, end] = np.maximum(total, old)
            back[rows[better], end] = start
            piece[rows[better], end] = own[better] if isinstance(own, np.ndarray) else own

        for start in range(width):
            rows = np.flatnonzero(sizes > start)
            node, unknown = np.zeros(len(rows), np.int64), rows
            for end in range(start + 1, min(width, start + self.longest) + 1):
                wanted = node << 21 | letters[rows, end - 1]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found = keys[at] == wanted
                rows, node = rows[found], nodes[at[found]]
                if not len(rows):
                    break
                ends = ids[node] >= 0
                arrive(rows[ends], start, end, scores[node[ends]], ids[node[ends]])
                if end == start + 1:
                    unknown = np.setdiff1d(unknown, rows[ends], assume_unique=True)
            arrive(unknown, start, start + 1, UNKNOWN, UNKNOWN_PIECE)
        rows, steps, at = np.arange(len(words)), [], sizes
        while at.any():  # position 0 leads back to itself, without a piece
            steps.append(np.where(at > 0, piece[rows, at], NO_PIECE))
            at = back[rows, at]
        return best[rows, sizes], best[rows, sizes] - second[rows, sizes], np.array(steps[::-1]).T

    def paths(self, words: list[str]) -> Paths:
        """The best paths of distinct words, by their number."""
        score, gap, start, size = np.zeros(len(words)), np.zeros(len(words)), *np.zeros((2, len(words)), np.int64)
        order = np.argsort(list(map(len, words)), kind="stable").tolist()
        short = [i for i in order if len(words[i]) <= SHORT]
        alone, ids, held = order[len(short):], [], 0
        for at in range(0, len(short), TOGETHER):
            own = np.array(short[at:at + TOGETHER])
            score[own], gap[own], found = self.best_paths([words[i] for i in short[at:at + TOGETHER]])
            alone += own[(found == UNKNOWN_PIECE).any(axis=1)].tolist()  # some characters become bytes
            size[own] = (found != NO_PIECE).sum(axis=1)
            start[own] = held + np.cumsum(size[own]) - size[own]
            ids.append(found[found != NO_PIECE])
            held += len(ids[-1])
        for i in alone:
            score[i], found, gap[i] = self.best_path(words[i])
            start[i], size[i] = held, len(found)
            ids.append(np.array(found, np.int64))
            held += len(found)
        return Paths(score, gap, start, size, np.concatenate([np.zeros(0, np.int64), *ids]))

    def unknown(self, character: str) -> tuple[int, ...]:
        return tuple(self.byte_ids[b] for b in character.encode())

    def best_path(self, word: str) -> tuple[float, tuple[int, ...], float]:
        """Score and ids of the best segmentation, and how much worse the second best is."""
        size, root = len(word), self.tree[1]
        best, second, back = [0.0] + [-inf] * size, [-inf] * (size + 1), [0] * (size + 1)
        for start in range(size):
            here, end, node = best[start], start, self.tree
            for character in word[start:start + self.longest]:
                node = node[1].get(character)
                if node is None:
                    break
                end += 1
                score = node[0]
                if score is not None:
                    total = here + score
                    if total > best[end]:
                        second[end] = max(best[end], second[start] + score)
                        best[end], back[end] = total, start
                    elif total > second[end]:
                        second[end] = total
            if root.get(word[start], self.tree)[0] is None:
                end, total = start + 1, here + UNKNOWN
                second[end] = max(min(total, best[end]), second[end], second[start] + UNKNOWN)
                if total > best[end]:
                    best[end], back[end] = total, start
        parts, end = [], size
        while end:
            start = back[end]
            piece = self.pieces.get(word[start:end])
            parts.append((piece[0],) if piece else self.unknown(word[start]))
            end = start
        return best[size], tuple(chain.from_iterable(reversed(parts))), best[size] - second[size]

    def lattice(self, word: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """Per end position, the (start, score, ids) of the pieces that end there."""
        edges: list[list[tuple[int, float, tuple[int, ...]]]] = [[]]
        for end in range(1, len(word) + 1):
            own = []
            for start in range(max(0, end - self.longest), end):
                if piece := self.pieces.get(word[start:end]):
                    own.append((start, piece[1], (piece[0],)))
            if not own or own[-1][0] != end - 1:
                own.append((end - 1, UNKNOWN, self.unknown(word[end - 1])))
            edges.append(own)
        return edges

    def segmentations(self, word: str) -> list[Path]:
        """The (score, ids) of the best segmentations of a word, best first."""
        edges = self.lattice(word)
        best = [0.0] + [-inf] * len(word)
        for end in range(1, len(edges)):
            best[end] = max(best[start] + score for start, score, _ in edges[end])
        found: list[Path] = []
        # Open paths: minus the score of the best completion, a tie breaker, position, score, pieces so far.
        queue: list[tuple] = [(-best[-1], 0, len(word), 0.0, None)]
        made, visits = 0, [0] * len(edges)
        while queue and len(found) < BEST:
            _, _, at, score, path = heappop(queue)
            visits[at] += 1
            if visits[at] > BEST:  # the best ends of the word from here on are all open already
                continue
            if not at:
                ids: list[int] = []
                while path:
                    own, path = path
                    ids += own
                found.append((score, tuple(ids)))
                continue
            for start, own_score, own in edges[at]:
                made += 1
                total = score + own_score
                heappush(queue, (-(total + best[start]), made, start, total, (own, path)))
        return found

    def encode_all(self, texts: list[str | None]) -> pa.StructArray:
        """Ids of the best segmentation of each text, its score, and how the next best differ from it."""
        words = [WORD.findall(" " + text) if text else [] for text in texts]
        number: dict[str, int] = defaultdict(count().__next__)
        every = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64)
        known = self.paths(list(number))
        counts = np.array(list(map(len, words)), np.int64)
        size, gaps = known.size[every], known.gap[every]
        first = np.concatenate([[0], np.cumsum(size)])  # where the ids of each word begin among those of all texts
        ids = known.ids[np.arange(first[-1]) + np.repeat(known.start[every] - first[:-1], size)]
        ends = np.cumsum(counts)
        scores = np.bincount(np.repeat(np.arange(len(texts)), counts), known.score[every], len(texts))
        others = [
            self.next_best(own, score, gaps[end - len(own):end], first[end - len(own):end + 1]) if own else []
            for own, score, end in zip(words, scores.tolist(), ends.tolist())]
        borders = np.concatenate([[0], first[ends]]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(borders, ids.astype(np.int32)), pa.array(scores), pa.array(others, pa.list_(OTHER))], ["ids", "score", "others"])

    def next_best(self, words: list[str], score: float, gaps: np.ndarray, first: np.ndarray) -> list[dict]:
        """The segmentations of a text after the best one.

        The ``BEST - 1`` next best together change at most that many words, the
        ones whose second best is closest, so only those are combined.
        """
        ways, gaps = {}, gaps.copy()
        for _ in range(min(BEST - 1, len(words))):
            i = int(gaps.argmin())
            if gaps[i] < inf:
                ways[i] = self.segmentations(words[i])
                gaps[i] = inf
        changes = sorted(
            (sum(way[0][0] - way[k][0] for way, k in zip(ways.values(), choice)), choice)
            for choice in product(*[range(len(way)) for way in ways.values()]))[1:BEST]
        return [{"score": score - cost, "edits": [
            {"first": int(first[i] - first[0]), "last": int(first[i + 1] - first[0]), "ids": ways[i][k][1]}
            for i, k in sorted(zip(ways, choice)) if k]} for cost, choice in changes]

    def encode(self, text: str | None) -> dict:
        return self.encode_all([text])[0].as_py()

    @cached_property
    def texts(self) -> np.ndarray:
        """The bytes of each id, and none for the id after the last."""
        texts = np.full(max(self.bytes_of) + 2, b"", object)
        for i, text in self.bytes_of.items():
            texts[i] = text
        return texts

    def decode_all(self, lists: pa.ListArray) -> list[str | None]:
        """The texts of lists of ids; ids of control pieces stand for nothing."""
        borders = lists.offsets.to_numpy()
        ids = lists.values.to_numpy(zero_copy_only=False)
        pieces = self.texts[np.where((ids >= 0) & (ids < len(self.texts)), ids, len(self.texts) - 1).astype(np.int64)].tolist()
        return [b"".join(pieces[i:j])[1:].decode(errors="replace") if there else None
                for i, j, there in zip(borders[:-1].tolist(), borders[1:].tolist(), lists.is_valid().to_pylist())]

    def decode(self, ids: list[int] | None) -> str | None:
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0]


def edited(ids: list[int], edits: list[dict]) -> list[int]:
    """The ids of another segmentation: those of the best with some stretches replaced."""
    for edit in reversed(edits):
        ids = ids[:edit["first"]] + list(edit["ids"]) + ids[edit["last"]:]
    return ids


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the piece ``ids`` of each text, their ``score``, and the next best as ``others``.

    ``model`` holds the bytes of a SentencePiece model file with byte pieces, so that any text can
    be encoded. Null and empty texts have no ids and score 0. Equal scores are ordered by the
    search, always alike; repeated rows are encoded alike.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model))

    @F.arrow_udf(ENCODED)
    def encode(texts: pa.Array) -> pa.Array:
        return vocabulary.value.encode_all(texts.to_pylist())

    encoded = packed(docs, text=F.col(text)).select("row", encode("text").alias("found")).select("row", "found.*")
    return unpacked(encoded, docs, ["ids", "score", "others"])


def decode_pieces(docs: DataFrame, model: bytes, ids: str = "ids", into: str = "text") -> DataFrame:
    """``docs`` with the text of the piece ids in column ``into``; null for null ids."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array(vocabulary.value.decode_all(lists), pa.string())

    return unpacked(packed(docs, ids=F.col(ids)).select("row", decode("ids").alias(into)), docs, [into])


def model_file(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_and_check(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` encoded, and ``exact``: whether decoding the ids gives back the text to the letter."""
    decoded = decode_pieces(encode_pieces(docs, model), model, into="decoded")
    return decoded.withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of every document, its next best segmentations, and the decoding check."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_check(docs, model_file()).drop("text")
