"""Comparing a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same_rows(spark_df, duck_rel, key: list[str] | None = None, tol: float = 1e-9) -> int:
    """Both results hold the same rows (order ignored); returns the row count."""
    cols = spark_df.columns
    left = rows_of([r.asDict() for r in spark_df.collect()], cols)
    duck_cols = [d[0] for d in duck_rel.description]
    assert duck_cols == cols, f"columns differ: {duck_cols} != {cols}"
    right = rows_of([dict(zip(duck_cols, r)) for r in duck_rel.fetchall()], cols)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(row):
        return tuple((x is None, str(x)) for x in (row[i] for i in idx))

    left.sort(key=sort_key)
    right.sort(key=sort_key)
    for lrow, rrow in zip(left, right):
        for c, a, b in zip(cols, lrow, rrow):
            assert _same(a, b, tol), f"{c}: spark {a!r} vs sql {b!r} in row {lrow} / {rrow}"
    return len(left)
