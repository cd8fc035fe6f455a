"""Helpers to run reference SQL on DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from typing import Any

import duckdb
import numpy as np
import pandas as pd

from heliocrop.sources.tables import TABLES


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _canon(v: Any) -> Any:
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return "nan" if math.isnan(f) else f
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    return str(v)


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((2, round(v, 3)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a: Any, b: Any, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(
    actual: tuple[list[str], list[tuple]],
    expected: tuple[list[str], list[tuple]],
    rel: float = 1e-9,
    abs_: float = 1e-9,
) -> None:
    a_names, a_rows = actual
    e_names, e_rows = expected
    assert [n.lower() for n in a_names] == [n.lower() for n in e_names], (a_names, e_names)
    assert len(a_rows) == len(e_rows), f"row count {len(a_rows)} != {len(e_rows)}"
    a = sorted((tuple(_canon(v) for v in r) for r in a_rows), key=_sort_key)
    e = sorted((tuple(_canon(v) for v in r) for r in e_rows), key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y, rel, abs_), f"row {i} column {a_names[j]}: {x!r} != {y!r}\n{ra}\n{re_}"
