"""Helpers for comparing Spark results with DuckDB and with brute force."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ratings", "movies", "rating_lines", "movie_lines", "archives"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(int(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(v) if not isinstance(v, (int, float)) else v)
                                           for v in r))


def same_rows(a: pd.DataFrame, b: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the frames hold the same rows (floats within tolerance), else a message."""
    if list(a.columns) != list(b.columns):
        return f"columns {list(a.columns)} != {list(b.columns)}"
    ra, rb = rows(a), rows(b)
    if len(ra) != len(rb):
        return f"{len(ra)} rows != {len(rb)} rows"
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"{x} != {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"{x} != {y}"
            elif hasattr(u, "isoformat") or hasattr(v, "isoformat"):
                if str(pd.Timestamp(u)) != str(pd.Timestamp(v)):
                    return f"{x} != {y}"
            elif u != v:
                return f"{x} != {y}"
    return None
