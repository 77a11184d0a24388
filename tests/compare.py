"""Helpers that compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ["genres", "artist_terms", "term_files", "event_pages", "ticks", "rec_requests"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating, Decimal)):
        return float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], (list, np.ndarray)):
            return tuple(sorted((int(k), float(x)) for k, x in zip(v["key"], v["value"])))
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple, np.ndarray)):
        items = [_norm(x) for x in v]
        if items and all(isinstance(x, tuple) and len(x) == 2 and isinstance(x[0], (int, np.integer))
                         and isinstance(x[1], float) for x in items):
            return tuple(sorted(items))
        return tuple(items)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    out = []
    for r in df.collect():
        row = []
        for c in cols:
            v = r[c]
            if isinstance(v, dict):
                v = tuple(sorted((int(k), float(x)) for k, x in v.items()))
            row.append(_norm(v))
        out.append(tuple(row))
    return out


def duck_rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        row = []
        for v in rec:
            if isinstance(v, dict) and v and all(isinstance(k, (int, np.integer)) for k in v):
                v = tuple(sorted((int(k), float(x)) for k, x in v.items()))
            elif isinstance(v, dict) and not v:
                v = ()
            row.append(_norm(v))
        out.append(tuple(row))
    return out


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "to_pydatetime") or hasattr(b, "to_pydatetime"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def mismatches(spark_df, sql_pdf: pd.DataFrame, key_cols: int | None = None, rel: float = 1e-9):
    """Rows that differ, after sorting both sides; returns (missing_in_spark, extra_in_spark)."""
    a = sorted(spark_rows(spark_df), key=_key)
    b = sorted(duck_rows(sql_pdf), key=_key)
    if key_cols:
        da = {r[:key_cols]: r for r in a}
        db = {r[:key_cols]: r for r in b}
        missing = [db[k] for k in db if k not in da or not _close(da[k], db[k], rel)]
        extra = [da[k] for k in da if k not in db or not _close(da[k], db[k], rel)]
        return missing, extra
    if len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)):
        return [], []
    sa, sb = set(map(_key, a)), set(map(_key, b))
    return [r for r in b if _key(r) not in sa], [r for r in a if _key(r) not in sb]
