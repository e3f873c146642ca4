"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd

FEED_TABLES = ("claim_feed", "member_feed", "provider_feed")


def duckdb_frame(feed_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(feed_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=names)


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) if not (v is pd.NaT) else None for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm_value(v) for v in r) for r in sdf.collect()]
    return sdf.columns, sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(sdf, ref: pd.DataFrame) -> None:
    cols, got = spark_rows(sdf)
    assert list(ref.columns) == cols, f"columns differ: {list(ref.columns)} vs {cols}"
    want = normalized_rows(ref, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} reference {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n spark     {g}\n reference {w}"
