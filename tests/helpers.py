"""Comparison helpers for tests: Spark results against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from larder.sources.tables import SOURCE_COLUMNS, table_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_COLUMNS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.000001")).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(norm(v) for v in row) for row in rel.fetchall())


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > 1e-6 * max(1.0, abs(x), abs(y)):
                return False
        elif x != y:
            return False
    return True


def _pair_floats(missing: Counter, extra: Counter):
    """Match leftover rows that differ only by float rounding."""
    extra_rows = list(extra.elements())
    left = Counter()
    for row in missing.elements():
        for i, cand in enumerate(extra_rows):
            if _close(row, cand):
                extra_rows.pop(i)
                break
        else:
            left[row] += 1
    return left, Counter(extra_rows)


def assert_same(spark_df, con, sql: str):
    cols, expected = duck_rows(con, sql)
    got = rows_of(spark_df, cols)
    missing = expected - got
    extra = got - expected
    if missing and len(missing) < 2000:
        missing, extra = _pair_floats(missing, extra)
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]} (got {sum(got.values())}, want {sum(expected.values())})"
