"""Result comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from wxarchive.schema import DENSE_OBSERVATIONS, INPUT_TABLES


def norm(v):
    """A comparable text form: floats to 9 significant digits, arrays element-wise."""
    if v is None:
        return "<null>"
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.9g}"
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10] if isinstance(v, dt.date) and not isinstance(v, dt.datetime) else v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(norm(x) for x in v) + "]"
    return str(v)


def rows_of(df) -> list[tuple]:
    return sorted(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in (*INPUT_TABLES, DENSE_OBSERVATIONS):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, sorted(tuple(norm(x) for x in r) for r in cur.fetchall())
