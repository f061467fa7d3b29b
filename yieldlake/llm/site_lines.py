"""Drops the boilerplate lines of each site: lines that a large share of its pages carry.

Pages are grouped by host. A line's frequency is the number of pages with the line divided by the
host's number of pages; exact copies of a page count once in both. Only line hashes are shuffled for
counting, with partial sums first, so that a host or line that fills a third of all rows costs one
small row per task. The pages themselves stay where they are: the lists of boilerplate lines are
small and go to them.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlake.llm.common import packed, read_table, settled, unpacked, written

#: A line is boilerplate if more than this share of a host's pages carry it, not counting CHANCE of them:
#: on a small site, that many pages can share a line without any template.
MAX_SHARE, CHANCE = 0.08, 2
#: Line hashes broadcast at most (16 MB). Beyond, pages are joined with the lists, each host in PARTS pieces.
BROADCAST_LINES, PARTS = 2_000_000, 32

#: Tags that end a line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav "
    "ol p pre section table td th title tr ul".split())
#: The next tag or comment. No part gives back what it took, so the search takes linear time.
TAG = re.compile(r"<!--|</?([a-zA-Z][a-zA-Z0-9]*+)?[^<>]*+>")
HIDDEN = {name: re.compile(rf"</{name}\s*+>", re.IGNORECASE) for name in ("script", "style")}


def bare_lines(text: Column) -> Column:
    """A text's lines without outer white space; blank lines are left out."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.filter(lines, lambda line: line != "")


def boilerplate(pages: DataFrame) -> DataFrame:
    """Per host of the rows (host, text), the hashes of its boilerplate lines (``common``).

    At most 1 / MAX_SHARE times the lines of an average page can pass, which bounds each list.
    """
    distinct = pages.where("host is not null").select(
        "host", F.xxhash64("text").alias("page"), F.transform(bare_lines(F.col("text")), lambda line: F.xxhash64(line)).alias("lines")
    ).groupBy("host", "page").agg(F.max("lines").alias("lines")).where("lines is not null")
    # Each page also gives a null line, whose count is the host's number of pages.
    lines = F.concat(F.array_distinct("lines"), F.array(F.lit(None).cast("long")))
    counts = settled(distinct.select("host", F.explode(lines).alias("line")).groupBy("host", "line").agg(F.count("*").alias("pages"))
                     .where(f"line is null or pages > {CHANCE}"))
    totals = counts.where("line is null").select("host", F.col("pages").alias("all_pages"))
    return counts.where("line is not null").join(totals, "host").where(
        F.col("pages") - CHANCE > MAX_SHARE * F.col("all_pages")).groupBy("host").agg(F.collect_list("line").alias("common"))


def with_common_lines(rows: DataFrame, common: DataFrame) -> DataFrame:
    """The rows with the list of their host."""
    common = settled(common)
    if (common.agg(F.sum(F.size("common"))).first()[0] or 0) <= BROADCAST_LINES:
        return rows.join(F.broadcast(common), "host", "left")
    pieces = common.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("part", (F.monotonically_increasing_id() % PARTS).cast("int")).join(pieces, ["host", "part"], "left")


def without_lines(text: str | None, common: list[int] | None) -> str | None:
    """The text without lines whose hash is listed."""
    if not text or not common:
        return text
    hashes, kept = set(common), []
    for line in text.split("\n"):
        bare = line.strip(" \t\r")
        digest = xxhash.xxh64_intdigest(bare.encode(), 42)
        if not bare or (digest - (1 << 64) if digest >> 63 else digest) not in hashes:
            kept.append(line)
    return "\n".join(kept)


def drop_site_lines(pages: DataFrame, host: Column, text: str = "text") -> DataFrame:
    """``pages`` with the boilerplate lines of their ``host`` cut out of ``text``.

    A page made of nothing else is left without text. Pages without a host belong to no site and
    keep their text, as do null and empty texts. Every copy of a line in a page goes or stays together.
    Very long texts are treated like any other.
    """

    @F.arrow_udf("string")
    def clean(texts: pa.Array, common: pa.Array) -> pa.Array:
        return pa.array(map(without_lines, texts.to_pylist(), common.to_pylist()), pa.string())

    rows = packed(pages, host=host, text=F.col(text))
    found = with_common_lines(rows, boilerplate(rows.select("host", "text")))
    return unpacked(found.select("row", clean("text", "common").alias(text)), pages, [text]).select(pages.columns)


def visible_text(html: str | None) -> str | None:
    """The text of an HTML page with a line for each block, without comments, scripts and styles.

    What a page leaves open, such as a comment without an end, reaches to its end.
    """
    if html is None:
        return None
    parts, at = [], 0
    while tag := TAG.search(html, at):
        parts.append(html[at:tag.start()])
        at, name = tag.end(), (tag[1] or "").lower()
        if tag[0] == "<!--":
            at = html.find("-->", at) + 3
            if at < 3:
                at = len(html)
        elif name in HIDDEN and html[tag.start() + 1] != "/":
            end = HIDDEN[name].search(html, at)
            at = end.end() if end else len(html)
        elif name in BLOCK_TAGS:
            parts.append("\n")
    text = unescape("".join([*parts, html[at:]])).replace("\u00a0", " ")
    return "\n".join(filter(None, map(str.strip, text.split("\n"))))


def html_text(html: Column) -> Column:
    """The visible text of a column of HTML pages."""

    @F.arrow_udf("string")
    def convert(pages: pa.Array) -> pa.Array:
        return pa.array(map(visible_text, pages.to_pylist()), pa.string())

    return convert(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every web page without the boilerplate of its site, and how much was dropped."""
    pages = written(read_table(spark, tables_dir, "pages").select(
        "page_id", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"), html_text(F.col("html")).alias("text")))
    before = pages.withColumn("chars_before", F.length("text"))
    return drop_site_lines(before, F.col("host")).select(
        "page_id", "host", "text", (F.col("chars_before") - F.length("text")).alias("chars_dropped"))
