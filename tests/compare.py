"""Compare a Spark result with a DuckDB result of reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck(tables_dir: str, sql: str, where: dict | None = None) -> list[tuple]:
    """Run ``sql`` with every table of the folder as a view; ``where`` filters named tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        condition = (where or {}).get(name, "true")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}') WHERE {condition}")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value, json_cols_idx=None):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return ("num", float(value))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isnan(value):
            return ("nan", 0)
        return ("num", float(value))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    return ("v", value)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    (ta, va), (tb, vb) = a, b
    if ta != tb:
        return False
    if ta == "num":
        return math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol)
    return va == vb


def normalize(rows, json_cols=()):
    out = []
    for row in rows:
        vals = list(row)
        for i in json_cols:
            if vals[i] is not None:
                vals[i] = json.dumps(json.loads(vals[i]), sort_keys=True)
        out.append(tuple(_norm(v) for v in vals))
    return out


def _sort_key(row):
    return tuple((t, str(v)) if t != "num" else (t, "") for t, v in row)


def assert_same(spark_rows, duck_rows, json_cols=(), rel=1e-9):
    """Multiset equality with a relative tolerance on numbers."""
    left = normalize(spark_rows, json_cols)
    right = normalize(duck_rows, json_cols)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    remaining = sorted(right, key=_sort_key)
    for row in sorted(left, key=_sort_key):
        for j, cand in enumerate(remaining):
            if len(cand) == len(row) and all(_close(a, b, rel) for a, b in zip(row, cand)):
                del remaining[j]
                break
        else:
            raise AssertionError(f"spark row has no match in duckdb result: {row}")
