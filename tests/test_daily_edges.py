"""Edge cases of the daily roll-up, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pedalgrid.operators.daily import build_daily, daily_counts, enrich_readings, readings_in_range
from pedalgrid.sources import schemas

T = dt.datetime


def readings(spark, rows):
    return spark.createDataFrame(rows, schemas.COUNTER_TABLE)


def test_day_rules_nan_type_and_direction(spark):
    nan = float("nan")
    df = readings(spark, [
        (1, "1", "FIETSERS", T(2024, 1, 5, 23, 45), T(2024, 1, 6, 0, 0), 4.0, "data-2024-01.csv"),
        (1, "1", "FIETSERS", T(2024, 1, 5, 10, 0), T(2024, 1, 5, 10, 15), nan, "data-2024-01.csv"),
        (1, "1", "FIETSERS", T(2024, 1, 5, 10, 0), T(2024, 1, 5, 10, 15), -1.0, "data-2024-01.csv"),
        (1, "2", "FIETSERS", T(2024, 1, 6, 8, 0), None, None, "data-2024-01.csv"),
        (1, "1", "fietsers", T(2024, 1, 5, 9, 0), None, 100.0, "data-2024-01.csv"),
        (1, "1", "FIETSERS ", T(2024, 1, 5, 9, 0), None, 100.0, "data-2024-01.csv"),
        (1, None, "FIETSERS", T(2024, 1, 5, 9, 0), None, 100.0, "data-2024-01.csv"),
        (1, "1", "FIETSERS", T(2023, 12, 31, 23, 59), None, 100.0, "data-2024-01.csv"),
    ])
    got = {(r.site_id, r.direction, r.date): r.amount
           for r in daily_counts(readings_in_range(df)).collect()}
    assert got == {(1, "1", dt.date(2024, 1, 5)): 3.0, (1, "2", dt.date(2024, 1, 6)): 0.0}


def test_unknown_site_kept_with_nulls_and_null_direction_never_matches(spark):
    df = readings(spark, [
        (7, "1", "FIETSERS", T(2024, 2, 1, 8), None, 5.0, "data-2024-02.csv"),
        (8, None, "FIETSERS", T(2024, 2, 1, 8), None, 5.0, "data-2024-02.csv"),
    ])
    sites = spark.createDataFrame([(8, 1, 4.0, 51.0, "A", "d", None, "D", "C", 15, None)], schemas.SITES)
    dirs = spark.createDataFrame([(7, "1", "North"), (8, None, "Nowhere")], schemas.DIRECTIONS)
    daily = build_daily(df, sites, dirs).collect()
    assert len(daily) == 1 and daily[0].direction_name == "North" and daily[0].district is None
    raw = {r.site_id: r for r in enrich_readings(df, sites, dirs).collect()}
    assert raw[8].direction_name is None and raw[8].district == "D"
