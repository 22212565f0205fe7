"""Row comparison of a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW_TABLES = ["position_snapshots", "line_catalog", "line_stop_lists", "gtfs_routes", "gtfs_stops", "gtfs_trips",
              "gtfs_stop_times", "gtfs_shapes"]


def duckdb_rows(tables_dir: str, sql: str, time_zone: str = "UTC") -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else round(value, 9))
    if hasattr(value, "asDict"):
        return ("d", tuple((k, normalise(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return ("d", tuple((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(normalise(v) for v in value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    return ("v", value)


def spark_rows(df, drop=()) -> tuple[list[str], list[tuple]]:
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def as_multiset(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def diff(spark_result, duck_result, limit: int = 5) -> str | None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    a, b = as_multiset(s_rows), as_multiset(d_rows)
    if a == b:
        return None
    only_s = [r for r in a if r not in b][:limit]
    only_d = [r for r in b if r not in a][:limit]
    return f"rows differ ({len(a)} vs {len(b)}): only spark {only_s} only duckdb {only_d}"
