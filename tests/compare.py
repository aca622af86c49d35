"""Helpers to compare Spark results with DuckDB results as normalized row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("card_entries", "set_entries", "archive_blobs", "archive_checksums")


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"}:
            return (norm(v["key"]), norm(v["value"]))
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        items = [norm(x) for x in v]
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items) and _looks_like_map(v):
            return tuple(sorted(items, key=repr))
        return tuple(items)
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    return v


def _looks_like_map(v) -> bool:
    return all(isinstance(x, dict) and set(x.keys()) == {"key", "value"} for x in v)


def spark_rows(df) -> list[tuple]:
    out = []
    for row in df.collect():
        vals = []
        for x in row:
            if hasattr(x, "asDict"):
                x = x.asDict(recursive=True)
            vals.append(norm(_maps_to_dicts(x)))
        out.append(tuple(vals))
    return out


def _maps_to_dicts(x):
    if isinstance(x, list):
        return [_maps_to_dicts(i) for i in x]
    if hasattr(x, "asDict"):
        return {k: _maps_to_dicts(v) for k, v in x.asDict(recursive=True).items()}
    return x


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def diff(a: list[tuple], b: list[tuple], ordered: bool = False) -> str | None:
    """None when equal, else a short description of the first differences."""
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    if a == b:
        return None
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_a = [x for x in a if repr(x) not in sb][:3]
    only_b = [x for x in b if repr(x) not in sa][:3]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only duckdb: {only_b}"
