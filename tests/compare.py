"""Helpers that compare a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("text_lines", "order_files", "status_feed", "tracked_feed", "keyed_cells")


def duck_connection(table_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    return con


def normalize(value):
    """A hashable, comparison-friendly form of one cell."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("f", float(f"{float(value):.9g}")) if abs(value) > 2**53 else ("i", value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalize(value.asDict())
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(normalize(v) for v in row) for row in rel.fetchall()]


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Empty when the two row lists are equal as multisets, else a short report."""
    a, b = Counter(left), Counter(right)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"{len(left)} vs {len(right)} rows; only in first: {only_a!r}; only in second: {only_b!r}"
    )
