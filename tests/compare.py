"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "zones",
    "price_payloads",
    "weather_payloads",
    "generation_readings",
    "carbon_payloads",
    "load_tasks",
    "household_loads",
    "fleet_scenarios",
]


def data_dir(name: str) -> str:
    """A folder of landed tables under TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else ((1, round(v, 6)) if isinstance(v, float) else (1, str(v))) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, floats within tolerance."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    a = sorted(_rows(got, columns), key=_key)
    b = sorted(_rows(expected, columns), key=_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None) == (y is None), (c, ra, rb)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
