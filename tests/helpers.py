"""Comparison helpers for the tests."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter


def duck(tables_dir: str):
    """A DuckDB connection with every table of the folder registered as a view."""
    import duckdb

    con = duckdb.connect()
    for f in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    """Rows as an order-insensitive multiset, floats rounded to 6 places."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(got, want, name=""):
    g, w = as_bag(got), as_bag(want)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"{name}: {sum(g.values())} rows vs {sum(w.values())}; "
                             f"missing {missing}; unexpected {extra}")
