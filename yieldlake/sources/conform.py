"""Bring stored rows of older schema versions to the current schema.

Older writers lacked columns (``data_hash``, ``price``, ``liq``, ``chain``),
stored ids as integers and named ``token0_symbol`` plain ``symbol``.  One
``select`` of casts and typed defaults, generated from the target schema,
brings any version to the current one; versions can then be unioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Defaults of columns that older schema versions lack.
COLUMN_DEFAULTS = {"chain": "hydration"}
# Older names of current columns.
COLUMN_ALIASES = {"token0_symbol": ["symbol"]}


def conform(df: DataFrame, target: T.StructType, defaults: dict | None = None, aliases: dict | None = None) -> DataFrame:
    """Rows of ``df`` in the ``target`` schema: cast present columns, default the missing."""
    defaults = {**COLUMN_DEFAULTS, **(defaults or {})}
    aliases = {**COLUMN_ALIASES, **(aliases or {})}
    present = set(df.columns)
    cols: list[Column] = []
    for field in target.fields:
        source = field.name if field.name in present else next((a for a in aliases.get(field.name, []) if a in present), None)
        if source is not None:
            value = F.col(source)
            if isinstance(field.dataType, T.StringType):
                value = value.cast("string")
            else:
                value = value.try_cast(field.dataType)
        else:
            value = F.lit(defaults.get(field.name)).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def union_versions(frames: list[DataFrame], target: T.StructType) -> DataFrame:
    """Union stored rows written by several schema versions, in the target schema."""
    conformed = [conform(f, target) for f in frames]
    out = conformed[0]
    for f in conformed[1:]:
        out = out.unionByName(f)
    return out
