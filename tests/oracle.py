"""Run reference SQL in DuckDB and compare it with a Spark result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["playlist_rows", "library_files", "staged_files", "playlist_exports", "library_changes"]


def duckdb_rows(folder: str, query: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def compare(df, folder: str, query: str, ordered: bool = False):
    """Return (ok, message) for a Spark DataFrame against reference SQL."""
    cols, expected = duckdb_rows(folder, query)
    got = df.select(*cols).collect()
    if ordered:
        e = [tuple(norm(x) for x in r) for r in expected]
        g = [tuple(norm(x) for x in r) for r in got]
    else:
        e, g = rows_of(expected), rows_of(got)
    if e == g:
        return True, f"{len(e)} rows"
    se, sg = set(e), set(g)
    return False, (f"expected {len(e)} rows, got {len(g)}; missing {list(se - sg)[:3]}; "
                   f"unexpected {list(sg - se)[:3]}")
