"""Helpers to compare a Spark result with DuckDB rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from marquee.sources.raw import DECLARED


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the delivered tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for name in DECLARED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())  # a struct; Spark returns it as a tuple
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, duck_rows, digits: int = 9, show: int = 5) -> str:
    """Empty string when equal as multisets; otherwise a short description."""
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")


def row_groups(folder: str) -> list[int]:
    """Rows in each row group of the Parquet files in ``folder`` and below."""
    files = [pq.ParquetFile(f).metadata for f in Path(folder).rglob("*.parquet")]
    return [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
