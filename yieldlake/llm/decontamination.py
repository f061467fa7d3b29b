"""Finds benchmark passages in training texts and cuts them out.

Every batch of documents is a shard with its own FM-index. All windows of the benchmark items are
searched in it at once, backwards, through the ranks of a wavelet matrix; their places come from
sampled suffix positions, and overlapping places merge into spans. A shard indexes only stretches
whose words all occur in the benchmark: no window can match anywhere else.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from yieldlake.llm.common import packed, read_table, settled, split_alphanumeric, unpacked
from yieldlake.llm.fm_index import PhraseIndex

#: Consecutive words that count as a leak; an item of fewer words is looked for as a whole.
WINDOW = 10
#: Benchmark characters searched for, and broadcast, at once. A larger benchmark takes more passes.
BLOCK_CHARS = 8_000_000

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FOUND = "struct<n_words: long, spans: array<struct<first: long, last: long>>, items: array<string>>"


class Passages:
    """Windows of benchmark items as rows of word ids, by their length."""

    def __init__(self, items: list[Row]) -> None:
        self.ids: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in split_alphanumeric((text or "").encode())]
            for at in range(max(1, len(words) - WINDOW + 1) if words else 0):
                holders.setdefault(tuple(words[at:at + WINDOW]), set()).add(None if item is None else str(item))
        self.by_length: dict[int, tuple[np.ndarray, list[set[str | None]]]] = {}
        for length in sorted({len(w) for w in holders}):
            same = [w for w in holders if len(w) == length]
            self.by_length[length] = np.array(same, np.int64), [holders[w] for w in same]


def search_shard(texts: list[bytes | None], passages: Passages) -> list[dict]:
    """Per text: its number of words, the word spans that windows cover, and the items found."""
    ids = [np.fromiter(map(passages.ids.get, words := split_alphanumeric(t or b""), repeat(0)), np.int64, len(words))
           for t in texts]
    sizes = np.array([len(i) for i in ids])
    starts = np.cumsum(sizes + 1) - sizes - 1  # a separator follows each text
    found: list[dict] = [{"n_words": int(n), "spans": [], "items": []} for n in sizes]
    every = np.concatenate([np.append(i, 0) for i in ids]) if ids else np.zeros(0, np.int64)
    edges = np.diff(np.concatenate(([0], (every > 0).view(np.int8), [0])))
    first, last = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    long_enough = last - first >= min(passages.by_length, default=len(every) + 1)
    first, last = first[long_enough], last[long_enough]
    if not len(first):
        return found
    lengths = last - first + 1  # each stretch with the separator after it
    origin = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
    index = PhraseIndex(every[origin], len(passages.ids))
    change, items = np.zeros(len(every) + 1, np.int64), [set() for _ in texts]
    for length, (windows, holders) in passages.by_length.items():
        window, place = index.find(windows)
        place = origin[place]
        np.add.at(change, place, 1)
        np.add.at(change, place + length, -1)
        document = np.searchsorted(starts, place, side="right") - 1
        for d, w in np.unique(np.stack((document, window), axis=1), axis=0).tolist():
            items[d] |= holders[w]
    edges = np.diff(np.concatenate(([0], (np.cumsum(change) > 0).view(np.int8))))
    first, last = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    for d, a, b in zip((np.searchsorted(starts, first, side="right") - 1).tolist(), first, last):
        found[d]["spans"].append({"first": int(a - starts[d]), "last": int(b - starts[d]) - 1})
    for row, own in zip(found, items):
        row["items"] = sorted(i for i in own if i is not None)
    return found


def merge(old: dict | None, new: dict) -> dict:
    """Findings of two benchmark blocks in one text, with overlapping or touching spans joined."""
    if not old:
        return new
    spans: list[dict] = []
    for span in sorted(old["spans"] + new["spans"], key=lambda s: s["first"]):
        if spans and span["first"] <= spans[-1]["last"] + 1:
            spans[-1]["last"] = max(spans[-1]["last"], span["last"])
        else:
            spans.append(dict(span))
    return {"n_words": new["n_words"], "spans": spans, "items": sorted({*old["items"], *new["items"]})}


def without_spans(text: str | None, spans: list[dict]) -> str | None:
    """The text without the words of the spans and what stands between them."""
    if not text or not spans:
        return text
    data = text.encode()
    words = [m.span() for m in WORD.finditer(data)]
    kept, at = [], 0
    for span in spans:
        kept.append(data[at:words[span["first"]][0]])
        at = words[span["last"]][1]
    return b"".join([*kept, data[at:]]).decode()


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, the ``spans`` of words to remove and the ``items`` found.

    Words are runs of letters and digits, A-Z in lower case. Null and empty texts have no words;
    an item without words is never found; an item with a null id marks words but is not listed,
    and items that repeat an id count as one. Repeated documents are searched alike.
    """
    chars = benchmark.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    context = docs.sparkSession.sparkContext
    frame = packed(docs, text=F.col(text), found=F.lit(None).cast(FOUND))
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block)
        passages = context.broadcast(Passages(own.select(item, item_text).collect()))

        @F.arrow_udf(FOUND)
        def search(texts: pa.Array, before: pa.Array) -> pa.Array:
            found = search_shard(texts.cast(pa.binary()).to_pylist(), passages.value)
            return pa.array(map(merge, before.to_pylist(), found), before.type)

        frame = frame.withColumn("found", search("text", "found"))
        if block < blocks - 1:
            frame = settled(frame)
    return unpacked(frame.select("row", "found.*"), docs, ["n_words", "spans", "items"])


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; other texts stay as they are."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(without_spans, texts.to_pylist(), spans.to_pylist()), pa.string())

    found = find_passages(packed(docs, text=F.col(text)), benchmark)
    cleaned = F.when(F.size("spans") > 0, cut("text", "spans")).otherwise(F.col("text"))
    return unpacked(found.select("row", cleaned.alias(text)), docs, [text]).select(docs.columns)


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
