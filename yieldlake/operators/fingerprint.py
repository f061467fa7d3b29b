"""Content fingerprints of batches and change detection between batches.

A batch's content is compared as parsed JSON: object key order is ignored
(variant objects keep keys sorted), list order counts, and numbers compare
by value.  A body that does not parse is compared by its text.

Skipping unchanged batches needs no running state: the last *stored* batch
before a batch always has the same content as the batch right before it
(either that one was stored, or it was skipped for equalling the stored one).
So a batch is unchanged exactly when it equals its predecessor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.text import parse_body

#: Batches of this many seconds are compared in one task: 30 days, 720 hourly runs.
SPAN_SECONDS = 2_592_000


#: A quoted text (also one that is cut off), a bare non-finite number, or a stretch without either.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?|-?(?:NaN|Infinity)|-(?!Infinity)|[^"NI-]++|.'
#: A quoted text, or a number as the JSON writer prints a DOUBLE: with an exponent or a last zero.
_DOUBLE = r'(?s)"(?:[^"\\]++|\\.)*+"|-?[0-9]++\.[0-9]++(?:E-?[0-9]++)?|[^"0-9-]++|.'


def _tokens(text: Column, pattern: str, replace) -> Column:
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), replace), "")


def _plain_number(token: Column) -> Column:
    """A printed DOUBLE without exponent and without trailing zeros, as whole numbers and decimals print."""
    sign = F.when(token.startswith("-"), "-").otherwise("")
    mantissa = F.regexp_replace(F.substring_index(token, "E", 1), r"^-|\.", "")
    exponent = F.when(token.contains("E"), F.substring_index(token, "E", -1).cast("int")).otherwise(0)
    point = F.length(F.regexp_extract(token, r"^-?([0-9]+)", 1)) + exponent
    digits = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), mantissa)
    at = F.greatest(point, F.lit(1))
    whole = F.rpad(F.substring(digits, F.lit(1), at), at, "0")
    fraction = F.regexp_replace(F.substring(digits, at + 1, F.length(digits)), "0+$", "")
    return F.concat(sign, whole, F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(""))


def canonical_body(body: Column) -> Column:
    """'J' + canonical JSON when the body parses, 'T' + its text otherwise, NULL when absent.

    Numbers compare by value however they are written (100, 100.0 and 1e2 are
    one), and a bare NaN or Infinity differs from the quoted text.
    """
    marked = F.when(
        body.rlike("NaN|Infinity"),
        _tokens(body, _TOKEN, lambda t: F.when(
            t.isin("NaN", "Infinity", "-Infinity"), F.concat(F.lit('"#number#'), t, F.lit('"'))).otherwise(t)),
    ).otherwise(body)
    text = F.to_json(parse_body(marked))
    canonical = F.when(
        text.rlike(r"[0-9]E-?[0-9]|\.0+(?![0-9])"),
        _tokens(text, _DOUBLE, lambda t: F.when(t.rlike(r"^-?[0-9]+\.[0-9]+"), _plain_number(t)).otherwise(t)),
    ).otherwise(text)
    return F.coalesce(F.concat(F.lit("J"), canonical), F.concat(F.lit("T"), body))


def digest(*parts: Column) -> Column:
    """SHA-256 hex of the parts; a NULL part is marked, not dropped."""
    marked = [F.coalesce(F.concat(F.lit("+"), p), F.lit("-")) for p in parts]
    return F.sha2(F.concat_ws("\u0001", *marked), 256)


def flag_changes(batches: DataFrame, partition: str | None = None, hash_col: str = "data_hash") -> DataFrame:
    """Add ``changed``: false exactly when the hash equals the previous batch's.

    ``batches`` holds one row per batch.  They are compared within spans of
    time, each in a task of its own; only the last hash of each span is
    ordered over the whole history and carried into the next span.
    """
    keys = [*([partition] if partition else []), "span"]
    spans = batches.withColumn("span", F.floor(F.col("batch_id") / SPAN_SECONDS)).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("batch_id", *[c for c in batches.columns if c not in ("batch_id", partition)]))).alias("rows")
    )
    window = Window.partitionBy(*keys[:-1]).orderBy("span")
    carried = spans.select(*keys, F.element_at("rows", -1)[hash_col].alias("last")).select(
        *keys, F.lag("last").over(window).alias("carried")
    )
    rows = F.col("rows")

    def judged(row: Column, at: Column) -> Column:
        before = F.when(at == 0, F.col("carried")).otherwise(F.get(rows, at - 1)[hash_col])
        return F.struct(row.alias("row"), (~F.coalesce(before == row[hash_col], F.lit(False))).alias("changed"))

    flagged = spans.join(carried, keys).select(*keys[:-1], F.explode(F.transform(rows, judged)).alias("b"))
    return flagged.select(*[F.col(c) if c == partition else F.col(f"b.row.{c}") for c in batches.columns], "b.changed")
