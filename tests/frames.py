"""Helpers to compare a Spark result with the same result stated in SQL."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = ("instruments", "feed_trades", "tick_messages", "bronze_ticks", "consumer_commits")


def sf_dir(data_root: str, sf: str) -> str:
    return os.path.join(data_root, sf)


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, date):
        return ("d", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if hasattr(v, "as_tuple"):
        return ("f", float(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    return ("o", v)


def _sort_key(row):
    key = []
    for x in row:
        if x is None:
            key.append((0, "", ""))
        elif x[0] == "f":
            key.append((1, "f", f"{x[1]:.6e}"))
        else:
            key.append((1, x[0], str(x[1:])))
    return tuple(key)


def spark_rows(df, columns) -> list[tuple]:
    return [tuple(r) for r in df.select(*columns).collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
                     columns=None) -> None:
    a = sorted(([None if v is None else _norm(v) for v in r] for r in actual), key=_sort_key)
    e = sorted(([None if v is None else _norm(v) for v in r] for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    bad = []
    for ra, re_ in zip(a, e):
        for i, (x, y) in enumerate(zip(ra, re_)):
            if x == y:
                continue
            if x and y and x[0] == "f" and y[0] == "f" and math.isclose(x[1], y[1], rel_tol=rel,
                                                                        abs_tol=1e-12):
                continue
            bad.append((columns[i] if columns else i, ra, re_))
            break
        if len(bad) >= 5:
            break
    assert not bad, "rows differ:\n" + "\n".join(map(str, bad))


def assert_matches_sql(df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    cols, expected = run_sql(tables_dir, sql)
    actual = spark_rows(df, cols)
    assert_same_rows(actual, expected, rel=rel, columns=cols)
