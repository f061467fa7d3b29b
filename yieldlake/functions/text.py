"""JSON and text column expressions shared by the decoders and the outputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"

STRICT_JSON = {"ignoreNullFields": "false"}


#: Ends the list that a body is read in; a body cannot close that list and open another value.
_END = "#end of body#"


def parse_body(body: Column) -> Column:
    """Parse a reply body into a VARIANT, NULL when it is not exactly one JSON value.

    White space around the value is fine.  Bare NaN, Infinity and -Infinity
    are accepted as numbers (they become DOUBLE values, unlike the quoted
    texts, which stay strings).  A repeated object key keeps its last value
    when the session allows duplicate keys (see ``yieldlake.session.prepare``).

    The JSON reader stops after the first complete value, so the body is read
    as the first item of a list that a marker ends: text after the value
    breaks the list or adds items to it.
    """
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')), "variant")
    # A lambda binds the items, so the body is parsed once however often they are used.
    whole = F.filter(
        F.array(as_array(wrapped)), lambda items: (F.size(items) == 2) & (vtext(F.get(items, 1)) == _END)
    )
    return F.get(F.transform(whole, lambda items: F.get(items, 0)), 0)


def is_blank(body: Column) -> Column:
    """True for text of white space only."""
    return body.rlike(r"^\s*$")


def variant_type(v: Column) -> Column:
    """The type name of a variant value: OBJECT<..>, ARRAY<..>, STRING, DOUBLE, VOID, ..."""
    return F.call_function("schema_of_variant", v)


def is_object(v: Column) -> Column:
    return variant_type(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return variant_type(v).startswith("ARRAY")


def is_json_null(v: Column) -> Column:
    return F.call_function("is_variant_null", v)


def vget(v: Column, path: str, type_name: str) -> Column:
    """Field ``path`` of a variant as ``type_name``; NULL when absent or not castable."""
    return F.call_function("try_variant_get", v, F.lit(path), F.lit(type_name))


def vtext(v: Column, path: str = "$") -> Column:
    """A variant value as text: strings without quotes, numbers and JSON as written."""
    return vget(v, path, "string")


def as_map(v: Column, path: str = "$") -> Column:
    """An object as map<string, variant> (NULL unless the value is an object)."""
    return vget(v, path, "map<string,variant>")


def as_array(v: Column, path: str = "$") -> Column:
    """A list as array<variant> (NULL unless the value is a list)."""
    return vget(v, path, "array<variant>")


def is_nonfinite_number(v: Column) -> Column:
    """True for a bare NaN, Infinity or -Infinity in the body (not for quoted text)."""
    return (variant_type(v) == "DOUBLE") & F.lower(vtext(v)).isin("nan", "infinity", "-infinity")


def iso_timestamp(ts: Column) -> Column:
    """A timestamp as 2024-01-01T12:00:00, no zone."""
    return F.date_format(ts, ISO_SECONDS)


def strict_json(col: Column) -> Column:
    """Serialize a struct or array keeping NULL fields (the default drops them)."""
    return F.to_json(col, STRICT_JSON)


def utc_timestamp(value: Column | dt.datetime | str) -> Column:
    """A moment as a timestamp column: datetimes and texts without a zone are UTC.

    A datetime goes through text, because Spark reads a plain one in the zone
    of the machine that runs the driver.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = (value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)).isoformat()
    return F.lit(value).cast("timestamp")
