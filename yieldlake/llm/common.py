"""What the text operators share: table access, working columns, lineage cuts, word splitting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.session import checkpoint_root, scratch_path

#: White space between words: the space and the characters 0x09 to 0x0D.
SPACES = r"[\x20\x09-\x0D]+"

#: Rows sent to a Python worker at once; texts are long, so far fewer than Spark's default.
ROWS_PER_BATCH = 1000

_LETTERS_AND_DIGITS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def read_table(spark: SparkSession, tables_dir: str, name: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """The stored table ``name``; Python workers get it in batches that suit long texts, unless told otherwise."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_per_batch))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, free of its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table in the shared checkpoint folder; reads take only the columns they need."""
    path = scratch_path(df.sparkSession, "text")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **working: Column) -> DataFrame:
    """``df`` with its own columns inside ``row``, so that working columns never clash with them."""
    return df.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in working.items()])


def unpacked(df: DataFrame, source: DataFrame, results: list[str]) -> DataFrame:
    """The columns of ``source`` again, plus ``results``; a result replaces a column of its name.

    The results pass through a one-element ``explode``. Without it, a filter on a result would be
    moved below the steps that compute it, and the optimizer would repeat all their work in it.
    """
    taken = {name.lower() for name in results}
    own = [F.col("row")[name].alias(name) for name in source.columns if name.lower() not in taken]
    fixed = df.select("row", F.explode(F.array(F.struct(*results))).alias("result"))
    return fixed.select(*own, *[F.col("result")[name].alias(name) for name in results])


def fits_broadcast(df: DataFrame, rows: int) -> Callable[[DataFrame], DataFrame]:
    """``F.broadcast`` if ``df`` has at most ``rows`` rows, else no hint (a shuffled join)."""
    return F.broadcast if df.limit(rows + 1).count() <= rows else lambda other: other


def in_sample(key: str, parts: int, part: int) -> Column:
    """Whether crc32 of a key's text leaves ``part`` when divided by ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def bounded_texts(sample: DataFrame, characters: int) -> DataFrame:
    """(text, label) of the rows (sample_key, label, text), one per key and label, in a random but fixed order.

    No text is left out: if all have more than ``characters`` together, the longest are cut to the
    length at which they fit.
    """
    texts = settled(sample.groupBy("sample_key", "label").agg(F.min("text").alias("text")))
    sizes = sorted(size for size, in texts.select(F.length("text")).collect())
    longest, left = characters, characters
    for at, size in enumerate(sizes):
        share = left // (len(sizes) - at)
        if size > share:
            longest = share
            break
        left -= size
    return texts.orderBy(F.xxhash64("sample_key"), "label").select(F.left("text", F.lit(longest)).alias("text"), "label")


def split_words(text: bytes) -> list[bytes]:
    """Words between white space, with A-Z in lower case."""
    return text.lower().split()


def split_alphanumeric(text: bytes) -> list[bytes]:
    """Runs of letters and digits (any character beyond ASCII counts), with A-Z in lower case."""
    return text.translate(_LETTERS_AND_DIGITS).split()
