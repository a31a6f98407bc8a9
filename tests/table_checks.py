"""Shared test helpers: the data folders, and a SQL engine over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF_SMALL = os.path.join(DATA_ROOT, "sf0.001")
SF_MEDIUM = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", round(value, 9))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("f", float(value))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("m", tuple(sorted((str(k), _norm(v)) for k, v in value.items())))
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    return ("s", value) if value is not None else ("null",)


def normalize_rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    return con


def sql_rows(root: str, sql: str):
    con = duck(root)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same(df, sql: str, root: str):
    """The DataFrame holds exactly the rows (as a multiset) the SQL returns over the same tables."""
    got = normalize_rows(df.collect())
    want = normalize_rows(sql_rows(root, sql))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
