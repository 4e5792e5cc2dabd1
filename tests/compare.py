"""Comparing a Spark result with an expected table, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

NULL = ("<null>",)
NAN = ("<nan>",)


def norm(v):
    if v is None:
        return NULL
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if hasattr(v, "item") and not isinstance(v, (dt.date, dt.datetime)):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float) and math.isnan(v):
        return NAN
    return v


def sort_key(row):
    out = []
    for v in row:
        if isinstance(v, tuple):
            out.append((0, v[0]))
        elif isinstance(v, (int, float)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def spark_rows(df):
    return list(df.columns), [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in r) for r in cur.fetchall()]


def close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(got, expected, rel: float = 1e-9, check_columns: bool = True) -> None:
    """``got`` and ``expected`` are (columns, rows); same columns and same multiset of rows."""
    gcols, grows = got
    ecols, erows = expected
    if check_columns:
        assert gcols == ecols, (gcols, ecols)
    else:
        index = [ecols.index(c) for c in gcols]
        erows = [tuple(r[i] for i in index) for r in erows]
    grows, erows = sorted(grows, key=sort_key), sorted(erows, key=sort_key)
    assert len(grows) == len(erows), f"{len(grows)} rows, expected {len(erows)}"
    for i, (a, b) in enumerate(zip(grows, erows)):
        for col, x, y in zip(gcols, a, b):
            assert close(x, y, rel), f"row {i} column {col}: {x!r} != {y!r}\n got {a}\n exp {b}"
