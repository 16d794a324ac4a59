"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

FEED_TABLES = [
    "topics", "field_mappings", "polls", "observations", "landing_files",
    "stored_posts", "listing_pages", "html_pages", "summary_exports",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    import datetime as _dt
    if isinstance(v, _dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=_dt.timezone.utc)
        return v.astimezone(_dt.timezone.utc).isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return v.tz_convert("UTC").isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is None:
                ts = ts.tz_localize("UTC")
            return ts.tz_convert("UTC").isoformat() if hasattr(v, "hour") else v.isoformat()
        except Exception:
            return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    rows = [tuple(_norm(x) for x in r) for r in df.select(*columns).collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches_sql(df, data_dir: str, sql: str, columns=None):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    cur = duck(data_dir).execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()]
    want = sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
