"""Compare a Spark job's rows with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

import armscope.plans

SQL_DIR = Path(armscope.plans.__file__).parent / "sql"
TABLES = ("sessions", "interactions", "experiments", "log_lines", "rate_observations", "events")


def run_sql(folder: str, name: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, sql_rows, limit=5) -> str:
    a, b = normalized(spark_rows), normalized(sql_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:limit]}; "
            f"{sum(only_b.values())} only in SQL, e.g. {list(only_b)[:limit]}")
