"""Near-duplicate groups by MinHash: similar sets of word shingles, confirmed on the full sets.

Every text keeps the minima of many universal hash functions over its shingles. Minima are compared
in bands: texts that agree on a whole band meet in a bucket, and texts as similar as asked for miss
each other in all bands with a chance of about one in 300,000 (0.8) or less (one in 100 million at 0.85).

Inside a bucket, all texts are first compared with one of them, a different one in each band. That
links most of a large group of near copies with few comparisons, and connected components join the
links. Only buckets whose other texts still belong to different components need more: their texts
are compared in blocks of bounded size, which return links and never the pairs that were looked at.

Signatures rule out most pairs before full sets are fetched: the share of equal minima is an estimate,
and the parity of the shingles per hash bucket gives a sure lower bound of how many shingles differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.llm.common import fits_broadcast, read_table, settled, written
from yieldlake.llm.components import connected_components
from yieldlake.llm.grams import shingle_hashes

#: Bands of minima, and minima in a band.
BANDS, ROWS = 32, 5
#: Buckets whose parities a signature holds, and deviations that an estimate may fall short.
PARITIES, DEVIATIONS = 2048, 5
#: Shingles hashed at once, to bound memory for very long texts and to stay in the processor's cache.
CHUNK = 512
#: Texts of a bucket that are compared with each other in one piece.
BLOCK = 400
#: Text hashes broadcast at most (16 MB); more are joined with a shuffle.
BROADCAST_ROWS = 1_000_000

_CHANCE = np.random.default_rng(20)
_FACTORS = (_CHANCE.integers(0, 2**32, BANDS * ROWS, np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]

SKETCH = "struct<node: long, n_shingles: long, bands: array<long>, signature: binary>"


def shingle_set(text: bytes | None, shingle: int) -> np.ndarray:
    """Distinct 64-bit hashes of a text's shingles, in order; the whole text is one if it has fewer words."""
    hashes = np.sort(shingle_hashes((text or b"").lower(), shingle))
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))] if len(hashes) else hashes


def signed_hash(data: bytes) -> int:
    value = xxhash.xxh3_64_intdigest(data)
    return value - (1 << 64) if value >> 63 else value


def sketch_of(text: bytes | None, shingle: int) -> dict:
    """The set's hash and size, its band hashes, and its signature: a byte of each minimum, then parities."""
    hashes = shingle_set(text, shingle)
    if not len(hashes):
        return {"node": None, "n_shingles": 0, "bands": [], "signature": None}
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    minima = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for at in range(0, len(high), CHUNK):
        np.minimum(minima, (_FACTORS * high[at:at + CHUNK]).min(axis=1), out=minima)
    parity = np.bincount((hashes % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
    return {
        "node": signed_hash(hashes.tobytes()), "n_shingles": len(hashes),
        "bands": [signed_hash(bytes([band]) + own.tobytes()) for band, own in enumerate(minima.reshape(BANDS, ROWS))],
        # Minima are small numbers; a product spreads what tells them apart into the byte that is kept.
        "signature": (minima * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes() + np.packbits(parity).tobytes(),
    }


def sketches(text: Column, shingle: int) -> Column:
    kind = pa.struct([("node", pa.int64()), ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64())), ("signature", pa.binary())])

    @F.arrow_udf(SKETCH)
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([sketch_of(t, shingle) for t in texts.cast(pa.binary()).to_pylist()], kind)

    return of_batch(text)


def may_link(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, similar: int) -> np.ndarray:
    """Whether signatures (rows of bytes) leave it open that two sets, with ``sizes`` shingles together, are similar."""
    minima, share = BANDS * ROWS, similar / 100
    equal = np.count_nonzero(one[..., :minima] == other[..., :minima], axis=-1)
    differing = np.bitwise_count(one[..., minima:] ^ other[..., minima:]).sum(axis=-1, dtype=np.int64)
    least = minima * share - DEVIATIONS * (minima * share * (1 - share)) ** 0.5
    # intersection = (sizes - d) / 2 and union = (sizes + d) / 2, where d shingles differ
    return (equal >= least) & (100 * (sizes - differing) >= similar * (sizes + differing))


def signature_rows(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(len(signatures), BANDS * ROWS + PARITIES // 8)


def likely_pairs(pairs: DataFrame, known: DataFrame, similar: int) -> DataFrame:
    """The pairs (a, b) that signatures do not rule out."""

    @F.arrow_udf("boolean")
    def open_still(one: pa.Array, other: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(may_link(signature_rows(one), signature_rows(other), sizes.to_numpy(), similar))

    own = known.select("node", "signature", "n_shingles")
    both = pairs.join(own.toDF("a", "one", "size"), "a").join(own.toDF("b", "other", "size2"), "b")
    return both.where(open_still("one", "other", F.col("size") + F.col("size2"))).select("a", "b")


def confirmed_links(pairs: DataFrame, known: DataFrame, texts: DataFrame, shingle: int, similar: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar. ``texts`` has every text with its ``text_hash``."""

    @F.arrow_udf("struct<node: long, shingles: binary>")
    def full_set(column: pa.Array) -> pa.Array:
        sets = [shingle_set(t, shingle).tobytes() for t in column.cast(pa.binary()).to_pylist()]
        return pa.StructArray.from_arrays([pa.array(map(signed_hash, sets), pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])

    @F.arrow_udf("boolean")
    def linked(one: pa.Array, other: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(one.to_pylist(), other.to_pylist()):
            every = np.sort(np.concatenate([np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")]))
            common = int(np.count_nonzero(every[1:] == every[:-1]))
            found.append(100 * common >= similar * (len(every) - common))
        return pa.array(found, pa.bool_())

    pairs = settled(pairs)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = settled(known.join(nodes, "node", "left_semi").select("text_hash").distinct())
    own = texts.join(fits_broadcast(wanted, BROADCAST_ROWS)(wanted), "text_hash", "left_semi")
    sets = written(own.groupBy("text_hash").agg(F.first("text").alias("text")).select(full_set("text").alias("s")).select("s.*"))
    both = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "other"), "b")
    return settled(both.where(linked("one", "other")).select("a", "b"))


def compare_blocks(table: pa.Table, similar: int) -> pa.Table:
    """Likely pairs of different components in one piece of a bucket.

    A pair that shares several bands is looked at in the first of them only. Pieces of two blocks
    compare across the blocks; those within a block have pieces of their own.
    """
    node, root, size, block = (table[c].to_numpy() for c in ("node", "root", "n_shingles", "block"))
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    signatures, here = signature_rows(table["signature"]), table["band"][0].as_py()
    within = table["low"][0] == table["high"][0]
    found: list[np.ndarray] = []
    for i in range(len(node) - 1):
        rest = np.flatnonzero((root[i + 1:] != root[i]) & (within | (block[i + 1:] != block[i]))) + i + 1
        rest = rest[bands[i, (bands[rest] == bands[i]).argmax(axis=1)] == here]
        rest = rest[may_link(signatures[rest], signatures[i], size[rest] + size[i], similar)]
        found.append(np.stack([np.maximum(node[rest], node[i]), np.minimum(node[rest], node[i])]))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pa.table({"a": a, "b": b})


def remaining_pairs(members: DataFrame, known: DataFrame, links: DataFrame, similar: int) -> DataFrame:
    """Likely pairs (a, b) between texts that share a bucket but no component yet."""
    own = members.where("node != pivot").join(connected_components(links), "node", "left")
    own = settled(own.select("band", "node", F.coalesce("root", "node").alias("root")))
    mixed = own.groupBy("band").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("root").alias("least"), F.max("root").alias("most")
    ).where("least < most").select("band", "blocks")
    placed = own.join(mixed, "band").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    pieces = placed.join(known.drop("text_hash"), "node").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("with")
    ).withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("with", "blocks")
    return pieces.groupBy("band", "low", "high").applyInArrow(lambda table: compare_blocks(table, similar), "a long, b long")


def minhash_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 5, similar: int = 80) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if their sets of ``shingle``-word runs have at least ``similar`` percent of their
    union in common; ``component_id`` is the smallest key that links reach, and ``kept`` marks the rows
    with that key. A text of fewer words is one run; null texts and texts without words have none and
    are linked with nothing. Copies and repeated rows share a group. A row without a key is kept and
    never names a group. A set is known by 64 bits of its hash, so among a billion different sets the
    chance that any two are taken for one is 3 %.
    """
    texts = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    rows = written(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), sketches(F.col(text), shingle).alias("s"))
                   .select("key", "text_hash", "s.*"))
    listed = rows.where("node IS NOT NULL").select("node", F.explode("bands").alias("band"))
    shared = listed.groupBy("band").agg(
        F.min_by("node", F.xxhash64("node", "band")).alias("pivot"), F.min("node").alias("least"), F.max("node").alias("most")
    ).where("least < most").select("band", "pivot")
    members = settled(listed.join(shared, "band").distinct())
    known = written(rows.join(members.select("node").distinct(), "node", "left_semi").drop("key").dropDuplicates(["node"]))

    first = members.where("node != pivot").select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b"))
    links = confirmed_links(likely_pairs(first.distinct(), known, similar), known, texts, shingle, similar)
    links = links.union(confirmed_links(remaining_pairs(members, known, links, similar), known, texts, shingle, similar))

    smallest = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("key").alias("smallest"))
    placed = settled(smallest.join(connected_components(links), "node"))  # texts without links are groups of their own copies
    named = placed.groupBy("root").agg(F.min("smallest").alias("component"))
    groups = smallest.join(placed.join(named, "root").select("node", "component"), "node", "left").select(
        "node", F.coalesce("component", "smallest").alias("component"))
    component = F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component"))
    return rows.join(groups, "node", "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, 85 % in common."""
    return minhash_groups(read_table(spark, tables_dir, "documents"), shingle=3, similar=85)
