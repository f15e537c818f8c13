"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, (dt.datetime, dt.date)):
        if isinstance(value, dt.datetime) and value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "item"):
        return value.item()
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(got_df, sql: str, tables_dir: str, key: list[str] | None = None,
                rel: float = 1e-9, abs_tol: float = 1e-9, ordered: bool = False,
                step: float = 0.0) -> None:
    """Spark DataFrame ``got_df`` must equal DuckDB ``sql``: same columns, same rows.

    ``step`` is the rounding unit of values rounded after a floating-point sum: two
    engines adding the same doubles in a different order can land on either side of
    a half-way point, so such cells may differ by one unit of ``step``.
    """
    relation = duckdb_over(tables_dir).sql(sql)
    exp_columns = list(relation.columns)
    exp_rows = [tuple(_plain(v) for v in row) for row in relation.fetchall()]
    got_columns = got_df.columns
    assert got_columns == exp_columns, (got_columns, exp_columns)
    got_rows = [tuple(_plain(v) for v in row) for row in got_df.collect()]
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    if not ordered:
        if key:
            idx = [got_columns.index(k) for k in key]
            def by_key(r):
                return _sort_key(tuple(r[i] for i in idx))
            got_rows.sort(key=by_key)
            exp_rows.sort(key=by_key)
        else:
            got_rows.sort(key=_sort_key)
            exp_rows.sort(key=_sort_key)
    bad = []
    for g, e in zip(got_rows, exp_rows):
        for col, a, b in zip(got_columns, g, e):
            if not _close(a, b, rel, max(abs_tol, step * 1.000001)):
                bad.append((col, a, b, g[:3]))
    assert not bad, f"{len(bad)} mismatching cells, first: {bad[:5]}"
