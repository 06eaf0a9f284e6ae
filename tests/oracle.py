"""Comparison of a DataFrame with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "counter_readings", "counter_sites", "site_directions", "grid_pixels", "grid_weather", "site_weather",
    "site_weather_backfill",
]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") if abs(v) > 1e-12 else 0.0  # sums that cancel out
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_matches_sql(df, sql: str, root: str) -> None:
    got = normalised(df.collect())
    want = normalised(duck(root).execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want, [(a, b) for a, b in zip(got, want) if a != b][:3]
