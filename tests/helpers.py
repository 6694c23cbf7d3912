"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb

TABLES = ["student_raw", "student_raw_legacy", "student_messages", "clean_records", "new_cohort"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``sf_dir`` as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = f"{sf_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone='UTC'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _close(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol + 1e-9 * max(abs(float(a)), abs(float(b)))
    return a == b


def _sort_key(row, digits: int = 1):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{round(float(v), digits):+020.{digits}f}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def compare(spark_df, sql: str, sf_dir: str, tol: float = 1e-6, key: list[str] | None = None,
            columns: list[str] | None = None) -> None:
    """Assert that the Spark DataFrame and the SQL give the same rows (any order)."""
    scols, srows_ = spark_df.columns, [tuple(r) for r in spark_df.collect()]
    dcols, drows = duck_rows(sf_dir, sql)
    columns = columns or scols
    assert set(columns) <= set(dcols), f"reference lacks columns {set(columns) - set(dcols)}"
    si = [scols.index(c) for c in columns]
    di = [dcols.index(c) for c in columns]
    s = [tuple(r[i] for i in si) for r in srows_]
    d = [tuple(r[i] for i in di) for r in drows]
    assert len(s) == len(d), f"row counts differ: spark {len(s)} vs reference {len(d)}"
    bad = _unmatched(s, d, tol)
    assert not bad, f"{len(bad)} rows differ, first unmatched spark row: {bad[0]}"


def _coarse(row):
    """The exact part of a row: every value that is not a float."""
    return tuple(
        None if isinstance(_norm(v), float) else (str(_norm(v)) if _norm(v) is not None else None) for v in row
    )


def _unmatched(s: list[tuple], d: list[tuple], tol: float) -> list[tuple]:
    """Spark rows without a reference partner, matching rows one to one within ``tol``."""
    groups: dict = {}
    for row in d:
        groups.setdefault(_coarse(row), []).append(row)
    for rows in groups.values():
        rows.sort(key=_sort_key)
    bad = []
    for row in sorted(s, key=_sort_key):
        pool = groups.get(_coarse(row), [])
        for k, cand in enumerate(pool):
            if all(_close(x, y, tol) for x, y in zip(row, cand)):
                pool.pop(k)
                break
        else:
            bad.append(row)
    return bad


def rounding_tolerance(sql: str) -> float:
    """Tolerance matching the coarsest rounding in the SQL (one unit in the last place)."""
    digits = [int(d) for d in re.findall(r"\* (10+) \+ 0\.5", sql)]
    if not digits:
        return 1e-6
    return 1.0 / min(digits) + 1e-9
