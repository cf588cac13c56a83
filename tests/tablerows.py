"""Comparing the rows of Spark jobs with the rows of DuckDB statements over the same tables."""

import math
import os

import duckdb

TABLES = [
    "adlog",
    "adlog_lines",
    "appdict_lines",
    "app_names",
    "stopwords",
    "geohash_areas",
    "geocode_replies",
    "tag_store",
]


def data_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple(repr(x) if not isinstance(x[1], float) else "" for x in row)


def _close(a, b):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    if a[0] == "f" or b[0] == "f":
        return False
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered=False):
    """Multiset equality of rows; doubles compared with a relative tolerance."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left.sort(key=lambda r: (_key(r), repr(r)))
        right.sort(key=lambda r: (_key(r), repr(r)))
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"
