"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "arrival_records", "city_demographics", "visa_codes", "mode_codes", "state_codes", "country_codes",
)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("~",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("s", v.date().isoformat())
    if isinstance(v, dt.date):
        return ("s", v.isoformat())
    return ("s", str(v))


def _sort_key(row):
    return repr(tuple((k[0], round(k[1], 6)) if k[0] == "f" else k for k in row))


def assert_same(df, con, sql, rel_tol=1e-9):
    """The Spark DataFrame and the SQL result hold the same rows, in any order."""
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if x == y:
                continue
            assert x[0] == "f" and y[0] == "f" and math.isclose(x[1], y[1], rel_tol=rel_tol, abs_tol=1e-9), (a, b)
