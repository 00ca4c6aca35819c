"""Comparing Spark results with reference SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("transactions", "landing_lines", "file_listing", "messages", "requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def canon(v, digits: int = 10):
    """A comparable form: numbers as floats to ``digits`` significant digits, times as naive UTC."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)) or type(v).__module__ == "numpy":
        if hasattr(v, "tolist") and not isinstance(v, (int, float)):
            v = v.tolist()
            if isinstance(v, list):
                return tuple(canon(x, digits) for x in v)
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).decode("utf-8", "replace")
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()]


def close(x, y) -> bool:
    """Equal, or numbers whose last compared digit was rounded to different sides."""
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(map(close, x, y))
    return x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=2e-9))


def differences(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> list:
    """Rows present in one multiset and not the other (up to ``limit`` of each)."""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(sql_rows)
    only_a, only_b = [], list((b - a).elements())
    for row in (a - b).elements():
        match = next((i for i, other in enumerate(only_b) if close(row, other)), None)
        if match is None:
            only_a.append(row)
        else:
            only_b.pop(match)
    return [("spark", r) for r in sorted(only_a, key=_key)[:limit]] + [("sql", r) for r in sorted(only_b, key=_key)[:limit]]
