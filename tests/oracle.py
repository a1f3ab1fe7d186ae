"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import numpy as np
import pandas as pd

TABLES = [
    "ride_requests", "driver_pings", "trips", "weather_obs", "weather_log", "surge_log",
    "congestion_log", "feed_records", "raw_lines", "map_boxes",
    "opening_drivers", "opening_backlog", "weather_reports", "stream_arrivals",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.generic):
        return v.item()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, bytearray):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    pdf = pdf[list(columns)]
    pdf = pdf.astype(object).where(pdf.notna(), None)  # pandas has no integers next to missing ones
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(b, float) and isinstance(a, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=1e-12)
    if hasattr(a, "year") and hasattr(b, "year"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, rel: float = 1e-9) -> int:
    """Assert both sides hold the same multiset of rows (floats compared relatively)."""
    columns = spark_df.columns
    got = sorted(rows_of(spark_df.toPandas(), columns), key=_key)
    want_pdf = duckdb_frame(sql, folder)
    assert list(want_pdf.columns) == columns, (list(want_pdf.columns), columns)
    want = sorted(rows_of(want_pdf, columns), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y, rel) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
