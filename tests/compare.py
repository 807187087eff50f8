"""Order-insensitive comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

TABLES = [
    "game_catalog",
    "catalog_messages",
    "api_responses",
    "app_snapshots",
    "player_names",
    "owned_games",
    "recent_games",
    "friend_links",
]


def normalize(v, places=9):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(normalize(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalize(x, places) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, places) for x in v)
    return v


def duckdb_rows(sql: str, source_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, sql: str, source_dir: str, places: int = 9):
    cols, expected = duckdb_rows(sql, source_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = Counter(tuple(normalize(x, places) for x in r) for r in df.collect())
    want = Counter(tuple(normalize(x, places) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
    return sum(want.values())
