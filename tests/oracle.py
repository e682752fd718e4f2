"""Compare a Spark result with reference SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from storelens.sources.landed import LANDED_TABLES


def duck_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LANDED_TABLES:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat") and not isinstance(v, str):
        import datetime as dt

        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _same(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    import datetime as dt

    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def _as_date(v):
    import datetime as dt

    if isinstance(v, dt.datetime):
        return v.date()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], date_cols=()) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        vals = [_norm(v) for v in rec]
        out.append(tuple(_as_date(v) if c in date_cols else v for c, v in zip(columns, vals)))
    return out


def assert_matches(spark_df, folder: str, sql: str, key: list[str], tol: float = 1e-6, ignore=()):
    """The Spark result and the SQL result hold the same rows, matched by key."""
    got_pdf = spark_df.toPandas()
    want_pdf = duck_result(folder, sql)
    columns = [c for c in spark_df.columns if c not in ignore]
    missing = [c for c in columns if c not in want_pdf.columns]
    assert not missing, f"reference SQL lacks columns {missing}"
    date_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = rows_of(got_pdf, columns, date_cols)
    want = rows_of(want_pdf, columns, date_cols)
    idx = [columns.index(k) for k in key]

    def k(r):
        return tuple(r[i] for i in idx)

    got_map, want_map = {}, {}
    for r in got:
        assert k(r) not in got_map, f"duplicate key in result: {k(r)}"
        got_map[k(r)] = r
    for r in want:
        want_map[k(r)] = r
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert set(got_map) == set(want_map), (
        f"keys differ: only result {list(set(got_map) - set(want_map))[:5]}, "
        f"only reference {list(set(want_map) - set(got_map))[:5]}"
    )
    bad = []
    for key_val, r in got_map.items():
        w = want_map[key_val]
        for c, a, b in zip(columns, r, w):
            if not _same(a, b, tol):
                bad.append((key_val, c, a, b))
    assert not bad, f"{len(bad)} differing cells, first: {bad[:5]}"
