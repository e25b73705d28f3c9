"""Compare a Spark result with the same result computed by SQL on DuckDB.

Rows are compared as multisets.  Exact fields must be equal; floating-point
fields may differ by a relative 1e-9 (or absolute 1e-7), since the two
engines add in different orders.
"""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb

TABLES = ("weather_raw", "city_attributes", "zones")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _flatten(v):
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_flatten(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _split(row):
    """Exact part (floats masked) and the float values, in order."""
    exact, floats = [], []
    for v in _flatten(tuple(row)):
        if isinstance(v, float):
            exact.append("<f>" if not math.isnan(v) else "nan")
            if not math.isnan(v):
                floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), floats


def _close(a: list[float], b: list[float]) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-7) for x, y in zip(a, b))


def diff(spark_rows, sql_rows, show: int = 5) -> str:
    """Empty when both sides hold the same rows; else a short report."""
    groups_a, groups_b = defaultdict(list), defaultdict(list)
    for r in spark_rows:
        k, f = _split(r)
        groups_a[k].append(f)
    for r in sql_rows:
        k, f = _split(r)
        groups_b[k].append(f)
    only_a, only_b = [], []
    for k in set(groups_a) | set(groups_b):
        a, b = sorted(groups_a.get(k, [])), sorted(groups_b.get(k, []))
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            only_a += [(k, x) for x in a][:show]
            only_b += [(k, x) for x in b][:show]
    if not only_a and not only_b:
        return ""
    return (
        f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows\n"
        f"only in spark: {only_a[:show]}\nonly in sql: {only_b[:show]}"
    )
