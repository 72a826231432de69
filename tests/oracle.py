"""Compare a Spark result with the same question asked in SQL through DuckDB."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import duckdb
import pandas as pd

from tableguard.sources.catalog import ALL_TABLES


def duckdb_rows(root: str, sql: str, zone: str = "UTC") -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{zone}'")
    for t in [*ALL_TABLES, "backup_runs"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(df, root: str, sql: str, zone: str = "UTC") -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows and columns."""
    cols, expected = duckdb_rows(root, sql, zone)
    assert list(df.columns) == cols, (list(df.columns), cols)
    got = normalized([tuple(r) for r in df.collect()])
    exp = normalized(expected)
    if got != exp:
        missing = [r for r in exp if r not in got][:5]
        extra = [r for r in got if r not in exp][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; missing {missing}; unexpected {extra}"
        )
