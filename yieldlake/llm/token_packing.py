"""Turns texts into token ids and packs them into training sequences of one length.

Texts longer than a sequence are split without loss. The parts are packed by best-fit decreasing:
from the longest to the shortest, each goes to the fullest sequence with room for it, which a
segment tree over the free capacities finds in logarithmic time. Sequences are packed within
windows of bounded size inside each task, so nothing is shuffled and memory does not grow.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from yieldlake.llm.common import read_table

#: Tokens in a sequence, and tokens packed together at most (a longer text is a window of its own).
LENGTH, WINDOW_TOKENS = 2048, 4_000_000
#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space that is too long for the pattern matcher, up to the last character before a word.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}(?!\S)")


class Capacities:
    """Open sequences by their free capacity, as a segment tree over all capacities."""

    def __init__(self, largest: int) -> None:
        self.width = 1 << largest.bit_length()
        self.some = [0] * (2 * self.width)  # how many sequences each node's capacities have
        self.open: dict[int, list[int]] = {}

    def add(self, capacity: int, sequence: int) -> None:
        self.open.setdefault(capacity, []).append(sequence)
        self._count(capacity, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Removes and returns (capacity, sequence) of the least capacity of at least ``needed``."""
        node = needed + self.width
        while not self.some[node]:
            while node & 1:  # a right child: nothing larger under its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.some[2 * node] else 2 * node + 1
        capacity = node - self.width
        self._count(capacity, -1)
        return capacity, self.open[capacity].pop()

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.width
        while node:
            self.some[node] += change
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the parts in each sequence; equal lengths keep their order."""
    sequences: list[list[int]] = []
    free = Capacities(capacity)
    for part in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, sequence = free.take(lengths[part]) or (capacity, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(part)
        free.add(room - lengths[part], sequence)
    return sequences


class Tokenizer:
    """A byte-level BPE vocabulary; each worker builds its encoder on first use."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.end, self.encoder = ranks, len(ranks), None

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "end": self.end, "encoder": None}

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text and the end id, which no text can contain."""
        if self.encoder is None:
            self.encoder = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        ids, at, text = [], 0, text or ""
        for space in LONG_SPACE.finditer(text):  # a piece of its own under SPLIT too
            ids += self.encoder.encode_ordinary(text[at:space.start()]) + self.encoder._encode_single_piece(space[0])
            at = space.end()
        return np.array([*ids, *self.encoder.encode_ordinary(text[at:]), self.end], "<u2")


def vocabulary_file(folder: str | None = None) -> Tokenizer:
    """The vocabulary in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return Tokenizer({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def sequences_of(parts: list[tuple[object, int, np.ndarray]], end: int, length: int) -> Iterator[dict]:
    """Packed sequences of (key, part number, ids); what stays free at the end is filled with ``end``."""
    for chosen in best_fit([len(ids) for _, _, ids in parts], length):
        own = [parts[i] for i in chosen]
        sizes = [len(ids) for _, _, ids in own]
        cumulative = [0, *np.cumsum(sizes).tolist()]
        filled = np.full(length, end, "<u2")
        positions = np.zeros(length, "<u2")
        for (_, _, ids), start, stop in zip(own, cumulative, cumulative[1:]):
            filled[start:stop] = ids
            positions[start:stop] = np.arange(stop - start)
        yield {"tokens": filled.tobytes(), "positions": positions.tobytes(), "cumulative": cumulative,
               "keys": [key for key, _, _ in own], "parts": [number for _, number, _ in own]}


def pack_tokens(docs: DataFrame, tokenizer: Tokenizer, text: str = "text", key: str = "doc_id",
                length: int = LENGTH) -> DataFrame:
    """One row per packed sequence of ``length`` tokens.

    ``tokens`` and ``positions`` are rows of 16-bit little-endian matrices; positions restart at 0
    with each segment. ``cumulative`` holds the segment borders, from 0 to the number of tokens in
    use, and ``keys`` and ``parts`` say which part of which text each segment is. The parts of a
    text, in order, are all its tokens and one end token; null and empty texts have that alone.
    Keys may be null or repeat. Without texts there are no sequences. Texts may be of any length and
    hold any run of characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    keys = docs.schema[key].dataType
    fields = f"tokens binary, positions binary, cumulative array<int>, keys array<{keys.simpleString()}>, parts array<int>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[object, int, np.ndarray]] = []
        held, schema = 0, None

        def packed_window() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(list(sequences_of(parts, shared.value.end, length)), schema)

        for batch in batches:
            schema = schema or pa.schema([
                ("tokens", pa.binary()), ("positions", pa.binary()), ("cumulative", pa.list_(pa.int32())),
                ("keys", pa.list_(batch.schema.field(0).type)), ("parts", pa.list_(pa.int32()))])
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = shared.value.encode(value)
                if held and held + len(ids) > WINDOW_TOKENS:
                    yield packed_window()
                    parts, held = [], 0
                parts += [(name, n, ids[at:at + length]) for n, at in enumerate(range(0, len(ids), length))]
                held += len(ids)
        if parts:
            yield packed_window()

    return docs.select(key, text).mapInArrow(pack, fields)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed training sequences."""
    return pack_tokens(read_table(spark, tables_dir, "documents"), vocabulary_file())
