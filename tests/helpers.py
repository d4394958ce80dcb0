"""Comparison helpers and plain NumPy readers of the record table, independent of the library."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None):
    columns = columns or list(expected.columns)
    got = spark_df.toPandas()
    a, b = rows_of(got, columns), rows_of(expected, columns)
    if a != b:
        only_got = [r for r in a if r not in b][:3]
        only_exp = [r for r in b if r not in a][:3]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result: {str(only_got)[:600]}; "
            f"only expected: {str(only_exp)[:600]}"
        )


def duck(sql: str, folder: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("image_records", "label_names", "run_params", "filter_banks", "image_tiles"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def load_records(folder: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/image_records.parquet").to_pandas()


def valid_records(folder: str) -> pd.DataFrame:
    """Valid records once per record_id, with label and the uint8 pixel matrix in column 'px'."""
    t = load_records(folder).drop_duplicates("record_id")
    ok = t.payload.map(lambda b: b is not None and len(b) == 3073 and b[0] <= 9)
    t = t[ok].copy()
    t["label"] = t.payload.map(lambda b: b[0])
    t["px"] = t.payload.map(lambda b: np.frombuffer(b, np.uint8)[1:])
    return t.sort_values("record_id").reset_index(drop=True)


def gray(px: np.ndarray) -> np.ndarray:
    p = px.astype(float)
    return 0.299 * p[..., :1024] + 0.587 * p[..., 1024:2048] + 0.114 * p[..., 2048:]


def colour_image(px: np.ndarray) -> np.ndarray:
    """uint8 planar row -> (32, 32, 3) float image."""
    return px.reshape(3, 32, 32).transpose(1, 2, 0).astype(float)
