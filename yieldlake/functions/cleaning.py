"""Make nested values safe for strict JSON, driven by the schema.

Decimals become doubles; NaN, infinities and magnitudes above 1e308 become
NULL -- at any depth of structs, arrays and maps.  The recursion runs over
the schema on the driver and produces one native expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_MAGNITUDE = 1e308


def json_safe(col: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.DecimalType, T.DoubleType, T.FloatType)):
        x = col.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) <= F.lit(MAX_MAGNITUDE)), x)
    if isinstance(data_type, T.StructType):
        fields = [json_safe(col[f.name], f.dataType).alias(f.name) for f in data_type.fields]
        return F.when(col.isNotNull(), F.struct(*fields))
    if isinstance(data_type, T.ArrayType):
        return F.transform(col, lambda x: json_safe(x, data_type.elementType))
    if isinstance(data_type, T.MapType):
        return F.transform_values(col, lambda _, v: json_safe(v, data_type.valueType))
    return col
