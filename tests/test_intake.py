"""Intake jobs: DuckDB oracle, CSV round trips, manifests and failures."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pedalgrid.plans import intake as I
from pedalgrid.sources.weather import all_site_weather, read_climate_csv, read_site_weather_csv
from tests.oracle import assert_matches_sql

CASES = [
    ("month_manifest", "MONTH_MANIFEST_SQL"), ("consolidate_counts", "CONSOLIDATE_COUNTS_SQL"),
    ("counts_for_year", "COUNTS_FOR_YEAR_SQL"), ("enrich_count_history", "ENRICH_COUNT_HISTORY_SQL"),
    ("read_climate", "READ_CLIMATE_RANGE_SQL"), ("read_all_site_weather", "READ_ALL_SITE_WEATHER_SQL"),
    ("site_weather_one", "SITE_WEATHER_ONE_SQL"), ("reading_quality_summary", "READING_QUALITY_SUMMARY_SQL"),
    ("gold_quality_summary", "GOLD_QUALITY_SUMMARY_SQL"), ("describe_cleansed", "DESCRIBE_CLEANSED_SQL"),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", CASES)
def test_matches_reference_sql(spark, data_dir, dataset, name, sql):
    root = f"{data_dir}/{dataset}"
    assert_matches_sql(getattr(I, name)(spark, root), getattr(I, sql), root)


def _write_month(folder, month, lines):
    with open(os.path.join(folder, f"data-{month}.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_climate_files_with_reordered_headers_align_by_name(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as fh:
        fh.write("pixel_id;day;temp_max;precip_quantity\n1;2024-01-01;5.5;0.0\n")
    with open(os.path.join(scratch, "b.csv"), "w") as fh:
        fh.write("day;precip_quantity;pixel_id;temp_max\n2024-01-02;1.5;2;7.25\n2023-01-01;1;2;1\n")
    rows = {r.pixel_id: r for r in read_climate_csv(spark, scratch).collect()}
    assert set(rows) == {1, 2}
    assert (rows[2].day, rows[2].temp_max, rows[2].precip_quantity) == (dt.date(2024, 1, 2), 7.25, 1.5)
    with pytest.raises(ValueError):
        read_climate_csv(spark, scratch, "2030-01-01", "2030-12-31")


def test_missing_site_weather_file_is_an_error(spark, data_dir):
    with pytest.raises(ValueError):
        I.site_weather_one(spark, f"{data_dir}/sf0.001", site_id=123)


def test_site_weather_files_with_reordered_headers_align_by_name(spark, scratch):
    os.makedirs(f"{scratch}/w")
    rest = "precipitation,wind_speed_10m"
    with open(f"{scratch}/w/weather_site_1.csv", "w") as f:
        f.write(f"time,temperature_2m,relative_humidity_2m,{rest}\n2024-01-01T00:00,5.5,80,0,1\n")
    with open(f"{scratch}/w/weather_site_2.csv", "w") as f:
        f.write(f"time,relative_humidity_2m,temperature_2m,{rest}\n2024-01-01T00:00,81,6.5,0,1\n")
    rows = all_site_weather(read_site_weather_csv(spark, f"{scratch}/w")).orderBy("site_id").collect()
    assert [(r.site_id, r.temperature_2m, r.relative_humidity_2m) for r in rows] == [(1, 5.5, 80.0), (2, 6.5, 81.0)]


def test_consolidated_readings_are_stored_packed(spark, data_dir, scratch):
    stored = I.consolidate_counts(spark, f"{data_dir}/sf0.001", out_dir=scratch)
    assert stored.inputFiles() and all(name.endswith(".csv.gz") for name in stored.inputFiles())
