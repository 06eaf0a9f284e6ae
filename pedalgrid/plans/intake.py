"""Intake jobs: monthly file manifest, consolidation, raw history, weather
reads and data-quality checks.  Each takes (spark, root) with ``root`` the
folder of landed tables; jobs that write replace their earlier output, in
``out_dir`` or the folder that all jobs over ``root`` share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.config import MEASURES
from pedalgrid.operators.cleanse import cleanse, eligible_districts
from pedalgrid.operators.daily import enrich_readings
from pedalgrid.operators.quality import gold_quality, reading_quality
from pedalgrid.operators.stats import approx_describe, describe
from pedalgrid.plans.gold import GOLD_CTES, gold_query
from pedalgrid.session import cut_lineage
from pedalgrid.sources import counters
from pedalgrid.sources.published import outputs_folder, publish
from pedalgrid.sources.tables import CounterTables
from pedalgrid.sources.weather import all_site_weather, climate_in_range, read_climate_range, site_weather_for

HISTORY_START = "2019-08"
PROFILED = ["amount"] + MEASURES + ["is_weekend"]


def month_manifest(spark: SparkSession, root: str, first_month: str = "2024-01",
                   last_month: str = "2025-12") -> DataFrame:
    return counters.manifest_query(CounterTables(spark, root).readings, first_month, last_month)


def consolidate_counts(spark: SparkSession, root: str, first_month: str = "2024-01",
                       last_month: str = "2025-12", out_dir: str | None = None) -> DataFrame:
    """Publishes the consolidated readings of the month range; returns them."""
    path = f"{out_dir or outputs_folder(spark, root)}/consolidated_counts"
    return counters.write_consolidated(CounterTables(spark, root).readings, path, first_month, last_month)


def counts_for_year(spark: SparkSession, root: str, year: int | None = 2024) -> DataFrame:
    return counters.counts_for_year(CounterTables(spark, root).readings, year)


def count_history(t: CounterTables, last_month: str | None = None) -> DataFrame:
    """Every reading of the files from August 2019 to ``last_month`` (default
    the latest month with a file), enriched with direction and site."""
    last = last_month or counters.latest_file_month(t.readings)
    if last is None:
        raise FileNotFoundError("no monthly counter file")
    rows = counters.consolidate_counts(t.readings, HISTORY_START, last)
    return enrich_readings(rows, t.sites, t.directions).select(
        *counters.COUNTER_COLUMNS, "source_month", "direction_name",
        "site_nr", "longitude", "latitude", "name_site", "domain", "path_nr",
        "district", "council", "interval", "installation_date",
    )


def enrich_count_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the enriched history as one headed CSV table; returns it."""
    path = f"{out_dir or outputs_folder(spark, root)}/count_history"
    return publish(count_history(CounterTables(spark, root)), path, "csv", packed=True)


def read_climate(spark: SparkSession, root: str, start="2024-01-01", end="2025-12-31") -> DataFrame:
    return read_climate_range(CounterTables(spark, root).climate, start, end)


def read_all_site_weather(spark: SparkSession, root: str) -> DataFrame:
    return all_site_weather(CounterTables(spark, root).site_weather)


def site_weather_one(spark: SparkSession, root: str, site_id: int | None = None) -> DataFrame:
    """One site's hourly weather; without ``site_id`` the first site, in file
    name order, that has a file."""
    t = CounterTables(spark, root)
    if site_id is None:
        first = all_site_weather(t.site_weather).agg(F.min("site_id")).first()[0]
        if first is None:
            raise FileNotFoundError("no per-site weather file")
        site_id = first
    return site_weather_for(t.site_weather, site_id)


def reading_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    t = CounterTables(spark, root)
    return reading_quality(t.readings, t.sites)


def gold_quality_summary(spark: SparkSession, root: str, min_rows: int = 500) -> DataFrame:
    t = CounterTables(spark, root)
    gold = cut_lineage(gold_query(spark, root))  # both counts read it
    n_eligible = eligible_districts(cleanse(gold), min_rows).count()
    return gold_quality(gold, climate_in_range(t.climate), n_eligible)


def describe_cleansed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Exact descriptive statistics of cleansed gold, published as one headed CSV file."""
    stats = describe(cleanse(gold_query(spark, root)), PROFILED)
    return publish(stats.coalesce(1), f"{out_dir or outputs_folder(spark, root)}/statistics", "csv")


def approx_describe_cleansed(spark: SparkSession, root: str) -> DataFrame:
    return approx_describe(cleanse(gold_query(spark, root)), PROFILED)


# Reference SQL (DuckDB dialect) over the landed tables.
MONTH_MANIFEST_SQL = """
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS month
  FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)
),
files AS (SELECT source_file, COUNT(*) AS rows FROM counter_readings GROUP BY source_file)
SELECT month, 'data-' || month || '.csv' AS file_name, f.rows IS NOT NULL AS present,
       COALESCE(f.rows, 0) AS rows
FROM months LEFT JOIN files f ON f.source_file = 'data-' || month || '.csv'
ORDER BY month"""

_FILE_MONTH = "regexp_extract(source_file, '^data-(\\d{4}-\\d{2})\\.csv$', 1)"

CONSOLIDATE_COUNTS_SQL = f"""
SELECT site_id, direction, type, "from", "to", amount, {_FILE_MONTH} AS source_month
FROM counter_readings
WHERE {_FILE_MONTH} BETWEEN '2024-01' AND '2025-12'"""

COUNTS_FOR_YEAR_SQL = """
SELECT site_id, direction, type, "from", "to", amount FROM counter_readings
WHERE starts_with(source_file, 'data-2024-')"""

ENRICH_COUNT_HISTORY_SQL = f"""
WITH last AS (SELECT max({_FILE_MONTH}) AS m FROM counter_readings WHERE {_FILE_MONTH} <> ''),
r AS (
  SELECT site_id, direction, type, "from", "to", amount, {_FILE_MONTH} AS source_month
  FROM counter_readings
  WHERE {_FILE_MONTH} <> '' AND {_FILE_MONTH} BETWEEN '2019-08' AND (SELECT m FROM last)
)
SELECT r.*, d.direction_name, s.site_nr, s.longitude, s.latitude, s.name_site, s.domain,
       s.path_nr, s.district, s.council, s."interval", s.installation_date
FROM r
LEFT JOIN site_directions d ON d.site_id = r.site_id AND d.direction = r.direction
LEFT JOIN counter_sites s ON s.site_id = r.site_id"""

READ_CLIMATE_RANGE_SQL = """
SELECT pixel_id, day, temp_max, temp_min, temp_avg, precip_quantity, humidity_relative,
       pressure, sun_duration, short_wave_from_sky, evapotrans_ref
FROM grid_weather WHERE day BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'"""

READ_ALL_SITE_WEATHER_SQL = """
SELECT CAST(regexp_extract(source_file, '_(\\d+)\\.csv$', 1) AS BIGINT) AS site_id,
       time, temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m
FROM site_weather"""

SITE_WEATHER_ONE_SQL = """
WITH first_site AS (
  SELECT min(CAST(regexp_extract(source_file, '_(\\d+)\\.csv$', 1) AS BIGINT)) AS id FROM site_weather
)
SELECT time, temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m
FROM site_weather WHERE source_file = 'weather_site_' || (SELECT id FROM first_site) || '.csv'"""

READING_QUALITY_SUMMARY_SQL = f"""
WITH counted AS (
  SELECT source_file, site_id, direction, type, "from", "to", amount, COUNT(*) AS m
  FROM counter_readings GROUP BY ALL
)
SELECT source_file,
       SUM(m) AS rows,
       SUM(CASE WHEN type = 'FIETSERS' THEN m ELSE 0 END) AS cyclist_rows,
       SUM(CASE WHEN type IS NULL OR type <> 'FIETSERS' THEN m ELSE 0 END) AS other_type_rows,
       SUM(CASE WHEN direction IS NULL THEN m ELSE 0 END) AS null_direction,
       SUM(CASE WHEN amount IS NULL OR isnan(amount) THEN m ELSE 0 END) AS missing_amount,
       SUM(CASE WHEN amount < 0 THEN m ELSE 0 END) AS negative_amount,
       SUM(CASE WHEN site_id NOT IN (SELECT site_id FROM counter_sites WHERE site_id IS NOT NULL)
                THEN m ELSE 0 END) AS unknown_site,
       SUM(CASE WHEN strftime("from", '%Y-%m') <> {_FILE_MONTH} THEN m ELSE 0 END) AS late_rows,
       SUM(m) - COUNT(*) AS repeated_rows
FROM counted GROUP BY source_file"""

_CLEANSED_CTE = """,
cleansed AS (
  SELECT *, CAST(month(date) AS INTEGER) AS month, dayname(date) AS day_of_week,
         CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend
  FROM gold
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND date IS NOT NULL AND district IS NOT NULL
    AND temp_max IS NOT NULL AND NOT isnan(temp_max) AND temp_min IS NOT NULL AND NOT isnan(temp_min)
    AND temp_avg IS NOT NULL AND NOT isnan(temp_avg)
    AND precip_quantity IS NOT NULL AND NOT isnan(precip_quantity)
    AND humidity_relative IS NOT NULL AND NOT isnan(humidity_relative)
    AND pressure IS NOT NULL AND NOT isnan(pressure)
    AND sun_duration IS NOT NULL AND NOT isnan(sun_duration)
    AND short_wave_from_sky IS NOT NULL AND NOT isnan(short_wave_from_sky)
    AND evapotrans_ref IS NOT NULL AND NOT isnan(evapotrans_ref)
    AND amount >= 0
),
eligible AS (
  SELECT district,
         COUNT(*) FILTER (WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') AS train_rows,
         COUNT(*) FILTER (WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') AS test_rows
  FROM cleansed GROUP BY district
  HAVING train_rows >= 500 AND test_rows >= 500
)"""

CLEANSED_CTES = GOLD_CTES + _CLEANSED_CTE

GOLD_QUALITY_SUMMARY_SQL = CLEANSED_CTES + """,
weather_keys AS (
  SELECT DISTINCT pixel_id, day FROM grid_weather
  WHERE day BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
)
SELECT COUNT(*) AS gold_rows, COALESCE(SUM(amount), 0.0) AS total_amount,
       COUNT(*) FILTER (WHERE k.pixel_id IS NULL) AS rows_without_weather,
       COUNT(*) FILTER (WHERE amount = 0) AS zero_rows,
       COUNT(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN g.site_id END)
         AS located_sites,
       (SELECT COUNT(*) FROM eligible) AS eligible_districts
FROM gold g LEFT JOIN weather_keys k ON k.pixel_id = g.pixel_id AND k.day = g.date"""

_PROFILED = ["amount"] + MEASURES + ["is_weekend"]


def _describe_sql() -> str:
    def stat(name, fn):
        cols = ", ".join(f"CAST({fn.format(c=c)} AS DOUBLE) AS {c}" for c in _PROFILED)
        return f"SELECT '{name}' AS statistic, {cols} FROM cleansed"
    parts = [
        stat("count", "COUNT({c})"), stat("mean", "AVG({c})"), stat("std", "STDDEV_SAMP({c})"),
        stat("min", "MIN({c})"), stat("25%", "QUANTILE_CONT({c}, 0.25)"),
        stat("50%", "QUANTILE_CONT({c}, 0.5)"), stat("75%", "QUANTILE_CONT({c}, 0.75)"),
        stat("max", "MAX({c})"),
    ]
    return CLEANSED_CTES + "\n" + "\nUNION ALL ".join(parts)


DESCRIBE_CLEANSED_SQL = _describe_sql()
