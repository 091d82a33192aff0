"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

from tallyhouse.schemas import INPUT_TABLES, SCHEMAS


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df) -> list[tuple]:
    """Rows of a Spark DataFrame, normalised (timestamps as naive UTC)."""
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the inputs in ``tables_dir``; column names and normalised rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = f"{tables_dir}/{t}.parquet"
        cols = ", ".join(f.name for f in SCHEMAS[t].fields)
        if os.path.isdir(path):
            src = f"read_parquet('{path}/**/*.parquet', hive_partitioning = true)"
        else:
            src = f"read_parquet('{path}')"
        con.execute(f"CREATE VIEW {t} AS SELECT {cols} FROM {src}")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    con.close()
    return cols, rows


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as multisets of rows."""
    return Counter(a) == Counter(b)


def difference(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"
