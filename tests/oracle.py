"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "satpulse" / "plans" / "sql"


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6) + 0.0)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (tuple, list)):
        return tuple(_norm(x) for x in v)
    if v is None:
        return ("n",)
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, name: str, tables_dir: str) -> None:
    cols, expected = duckdb_rows(sql_for(name), tables_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalized(spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]


def _coarse(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f" and v[1] != "nan":
        return ("f", round(v[1], 3))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a[0] == b[0] == "f" and a[1] != "nan" and b[1] != "nan":
            # Values are already rounded to 6 decimals; allow one step of that rounding.
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1.5e-6)
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_close(got, want) -> None:
    """Same rows up to floating-point summation order."""
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=lambda r: repr(_coarse(r)))
    b = sorted((tuple(_norm(x) for x in r) for r in want), key=lambda r: repr(_coarse(r)))
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, bad[:3]
