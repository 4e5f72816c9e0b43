"""Helpers to compare a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("game_feeds", "shift_charts", "final_games", "schedule_rows", "league_docs", "stat_pages", "teams")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Multiset difference of two row lists, as readable lines (empty when equal)."""
    from collections import Counter
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    out = []
    if only_a or only_b:
        out.append(f"spark rows {len(spark_rows)}, reference rows {len(duck_rows)}; "
                   f"{len(only_a)} only in spark, {len(only_b)} only in reference")
        out += ["  spark:     " + repr(r) for r in sorted(only_a, key=_key)[:limit]]
        out += ["  reference: " + repr(r) for r in sorted(only_b, key=_key)[:limit]]
    return out
