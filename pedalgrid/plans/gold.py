"""The gold build: daily totals, site metadata, nearest cell and grid weather.

``build_gold`` is the lazy plan.  ``run_gold_build`` is the job around it:
it checks the monthly files, fails when no month or no weather is in range,
publishes the daily table as a checkpoint and then gold, each in place of an
earlier one.  ``plans.refresh`` goes on with the models and the analysis.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.config import CYCLISTS, END_DATE, GOLD_COLUMNS, START_DATE
from pedalgrid.operators.daily import as_date, build_daily
from pedalgrid.operators.spatial import nearest_pixel, site_cell_map
from pedalgrid.operators.weather_join import attach_pixel, join_weather
from pedalgrid.sources.counters import checked_manifest
from pedalgrid.sources.published import outputs_folder, publish
from pedalgrid.sources.tables import CounterTables
from pedalgrid.sources.weather import climate_in_range, require_rows

def gold_from_daily(
    daily: DataFrame,
    sites: DataFrame,
    pixels: DataFrame,
    climate: DataFrame,
    start=START_DATE,
    end=END_DATE,
    ties: str = "first",
) -> DataFrame:
    """Adds pixel_id and the nine measures to daily rows."""
    cells = site_cell_map(sites, pixels, ties=ties)
    rows = attach_pixel(daily, cells)
    return join_weather(rows, climate_in_range(climate, start, end), cells).select(*GOLD_COLUMNS)


def build_gold(
    t: CounterTables,
    start=START_DATE,
    end=END_DATE,
    kind: str = CYCLISTS,
    ties: str = "first",
) -> DataFrame:
    """The gold table as one lazy plan over the landed tables."""
    daily = build_daily(t.readings, t.sites, t.directions, start, end, kind)
    return gold_from_daily(daily, t.sites, t.pixels, t.climate, start, end, ties)


def run_gold_build(t: CounterTables, out_dir: str, start=START_DATE, end=END_DATE) -> DataFrame:
    """Publishes ``daily`` and ``gold`` under ``out_dir`` and returns the stored gold.

    Absent monthly files in range are logged and skipped; no file at all, or
    no grid weather in range, is an error.  Gold is built from the stored
    daily table, so the long aggregation is never recomputed.
    """
    start, end = as_date(start), as_date(end)
    checked_manifest(t.readings, start.strftime("%Y-%m"), end.strftime("%Y-%m"))
    require_rows(climate_in_range(t.climate, start, end), f"grid weather between {start} and {end}")
    daily = publish(build_daily(t.readings, t.sites, t.directions, start, end), f"{out_dir}/daily")
    gold = gold_from_daily(daily, t.sites, t.pixels, t.climate, start, end)
    return publish(gold.sortWithinPartitions("date"), f"{out_dir}/gold")


def gold_query(spark: SparkSession, root: str) -> DataFrame:
    """Gold over the landed tables under ``root``, default window."""
    return build_gold(CounterTables(spark, root))


def daily_query(spark: SparkSession, root: str) -> DataFrame:
    t = CounterTables(spark, root)
    return build_daily(t.readings, t.sites, t.directions)


def store_daily(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the daily table and returns the stored rows."""
    return publish(daily_query(spark, root), f"{out_dir or outputs_folder(spark, root)}/daily")


def store_gold(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the daily and the gold table and returns the stored gold."""
    return run_gold_build(CounterTables(spark, root), out_dir or outputs_folder(spark, root))


# Reference SQL of the gold table over the landed tables (registered as views
# under their table names).  Written independently of the DataFrame plan: a
# cross join ranks every cell per site, which is fine for a test oracle.
GOLD_CTES = """
WITH cyclist_readings AS (
  SELECT site_id, direction, CAST("from" AS DATE) AS date,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
  FROM counter_readings
  WHERE type = 'FIETSERS' AND direction IS NOT NULL
    AND CAST("from" AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
),
daily_sums AS (
  SELECT site_id, direction, date, COALESCE(SUM(amount), 0.0) AS amount
  FROM cyclist_readings GROUP BY site_id, direction, date
),
daily AS (
  SELECT d.site_id, d.direction, d.date, d.amount, sd.direction_name,
         s.site_nr, s.longitude, s.latitude, s.name_site, s.domain, s.path_nr,
         s.district, s.council, s."interval", s.installation_date
  FROM daily_sums d
  LEFT JOIN site_directions sd ON sd.site_id = d.site_id AND sd.direction = d.direction
  LEFT JOIN counter_sites s ON s.site_id = d.site_id
),
located AS (
  SELECT site_id,
         6378137.0 * radians(longitude) AS x,
         6378137.0 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y
  FROM counter_sites WHERE longitude IS NOT NULL AND latitude IS NOT NULL
),
cell_centres AS (
  SELECT PIXEL_ID AS pixel_id,
         6378137.0 * radians(PIXEL_LON_CENTER) AS px,
         6378137.0 * ln(tan(pi() / 4 + radians(PIXEL_LAT_CENTER) / 2)) AS py
  FROM grid_pixels
),
site_cell_distances AS (
  SELECT l.site_id, l.x, l.y, c.pixel_id,
         sqrt((l.x - c.px) * (l.x - c.px) + (l.y - c.py) * (l.y - c.py)) AS distance_m
  FROM located l CROSS JOIN cell_centres c
),
nearest AS (
  SELECT site_id, pixel_id, x, y, distance_m FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY distance_m, pixel_id) AS rn
    FROM site_cell_distances) WHERE rn = 1
),
gold AS (
  SELECT d.*, n.pixel_id,
         w.temp_max, w.temp_min, w.temp_avg, w.precip_quantity, w.humidity_relative,
         w.pressure, w.sun_duration, w.short_wave_from_sky, w.evapotrans_ref
  FROM daily d
  LEFT JOIN nearest n ON n.site_id = d.site_id
  LEFT JOIN (SELECT * FROM grid_weather
             WHERE day BETWEEN DATE '2024-01-01' AND DATE '2025-12-31') w
    ON w.pixel_id = n.pixel_id AND w.day = d.date
)"""

DAILY_SQL = GOLD_CTES + "\nSELECT * FROM daily"
GOLD_SQL = GOLD_CTES + "\nSELECT * FROM gold"
NEAREST_PIXEL_SQL = GOLD_CTES + "\nSELECT site_id, pixel_id, x, y, distance_m FROM nearest"
NEAREST_PIXEL_ALL_TIES_SQL = (
    GOLD_CTES
    + """
SELECT site_id, pixel_id, distance_m FROM site_cell_distances s
WHERE distance_m = (SELECT min(distance_m) FROM site_cell_distances t WHERE t.site_id = s.site_id)"""
)


def nearest_pixel_query(spark: SparkSession, root: str) -> DataFrame:
    """Nearest grid cell of every located site, lowest id on ties."""
    t = CounterTables(spark, root)
    return nearest_pixel(t.sites, t.pixels)


def nearest_pixel_all_ties_query(spark: SparkSession, root: str) -> DataFrame:
    """Every grid cell at the least distance of each located site."""
    t = CounterTables(spark, root)
    return nearest_pixel(t.sites, t.pixels, ties="all").select("site_id", "pixel_id", "distance_m")
