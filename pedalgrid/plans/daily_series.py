"""Daily series of counters over the landed tables, each taking (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.operators import daily_series
from pedalgrid.sources.tables import CounterTables


def fill_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """What would each counter have counted on the days that it missed?"""
    t = CounterTables(spark, root)
    return daily_series.fill_missing_days(t.readings, t.sites)


def annual_daily_average(spark: SparkSession, root: str) -> DataFrame:
    """How busy is each counter on an average day of the year, gaps or not?"""
    t = CounterTables(spark, root)
    return daily_series.annual_daily_average(t.readings, t.sites)


# Reference SQL (DuckDB dialect) over the landed tables.
COMPLETE_CTE = """
WITH days AS (
  SELECT site_id, direction, CAST("from" AS DATE) AS date, sum(amount) AS amount
  FROM counter_readings
  WHERE type = 'FIETSERS' AND direction IS NOT NULL AND NOT isnan(amount)
    AND CAST("from" AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
  GROUP BY ALL HAVING count(DISTINCT hour("from")) >= 20
)"""
FILL_MISSING_DAYS_SQL = COMPLETE_CTE + """,
levels AS (
  SELECT d.site_id, d.direction, any_value(s.district) AS district, avg(amount) AS level, min(date) AS a, max(date) AS b
  FROM days d LEFT JOIN counter_sites s ON s.site_id = d.site_id GROUP BY ALL
),
factors AS (
  SELECT l.district, d.date, sum(d.amount) / nullif(greatest(sum(l.level), 0), 0) AS factor
  FROM days d JOIN levels l ON l.site_id = d.site_id AND l.direction = d.direction GROUP BY ALL
),
calendar AS (SELECT l.*, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM levels l)
SELECT c.site_id, c.direction, c.date, coalesce(d.amount, c.level * f.factor) AS amount, d.amount IS NULL AS estimated
FROM calendar c
LEFT JOIN days d ON d.site_id = c.site_id AND d.direction = c.direction AND d.date = c.date
LEFT JOIN factors f ON f.district = c.district AND f.date = c.date"""
ANNUAL_DAILY_AVERAGE_SQL = COMPLETE_CTE + """,
cells AS (
  SELECT site_id, direction, year(date) AS year, dayofweek(date) AS w, month(date) AS m, avg(amount) AS mean, count(*) AS n
  FROM days GROUP BY ALL
),
weekdays AS (
  SELECT site_id, direction, year, w, avg(mean) AS mean, sum(n) AS n, count(*) AS cells FROM cells GROUP BY ALL
),
years AS (
  SELECT site_id, direction, year, avg(mean) AS mean, sum(n) AS n, sum(cells) AS cells FROM weekdays GROUP BY ALL
)
SELECT y.site_id, direction, year, name_site, mean, mean * CASE year WHEN 2024 THEN 366 ELSE 365 END,
       CAST(n AS BIGINT), CAST(cells AS BIGINT)
FROM years y LEFT JOIN counter_sites s ON s.site_id = y.site_id"""
