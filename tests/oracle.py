"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np

TABLES = [
    "scan_volumes", "scan_voxels", "trace_marks", "patch_centres",
    "patch_lines", "model_outputs", "ensemble_settings",
]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, digits)
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "toArray"):
        return _norm(list(v.toArray()), digits)
    return v


def _sorted(recs: list[tuple], digits: int) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in recs), key=repr)


def assert_same(spark_df, folder: str, sql: str, digits: int = 9) -> int:
    """Rows of ``spark_df`` equal those of ``sql`` (as a bag, floats rounded)."""
    cols = spark_df.columns
    left = [tuple(r) for r in spark_df.collect()]
    rcols, right = duck(folder, sql)
    assert sorted(cols) == sorted(rcols), (cols, rcols)
    order = [rcols.index(c) for c in cols]
    right = [tuple(r[i] for i in order) for r in right]
    a, b = _sorted(left, digits), _sorted(right, digits)
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:3]
        raise AssertionError(f"rows differ, first: {repr(diff)[:2000]}")
    return len(a)
