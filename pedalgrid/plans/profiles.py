"""Counter reports over the landed tables, each taking (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.operators import profiles
from pedalgrid.sources.tables import CounterTables


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """When do people cycle past each site, on weekdays and at weekends?"""
    return profiles.hourly_profile(CounterTables(spark, root).readings)


def counter_outages(spark: SparkSession, root: str) -> DataFrame:
    """Which days are missing because a counter was silent?"""
    return profiles.counter_outages(CounterTables(spark, root).readings)


def year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """How did cycling change from 2024 to 2025 at each site?"""
    t = CounterTables(spark, root)
    return profiles.year_over_year(t.readings, t.sites)


# Reference SQL (DuckDB dialect) over the landed tables.
USABLE_CTE = """
WITH usable AS (
  SELECT site_id, direction, "from", CAST("from" AS DATE) AS date, amount
  FROM counter_readings
  WHERE type = 'FIETSERS' AND direction IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
    AND CAST("from" AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
)
"""

HOURLY_PROFILE_SQL = USABLE_CTE + """
, hours AS (
  SELECT site_id, date, hour("from") AS hour, SUM(amount) AS amount FROM usable GROUP BY ALL
),
means AS (
  SELECT site_id, CASE WHEN isodow(date) > 5 THEN 'Weekend' ELSE 'Weekday' END AS day_type, hour,
         COUNT(*) AS days, AVG(amount) AS avg_cyclists
  FROM hours GROUP BY ALL
)
SELECT *, avg_cyclists / NULLIF(SUM(avg_cyclists) OVER (PARTITION BY site_id, day_type), 0) AS share FROM means
"""

COUNTER_OUTAGES_SQL = USABLE_CTE + """
, span AS (
  SELECT site_id, direction, unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY))::DATE AS date
  FROM usable GROUP BY site_id, direction
),
silent AS (
  SELECT site_id, direction, date,
         date - CAST(ROW_NUMBER() OVER (PARTITION BY site_id, direction ORDER BY date) AS INTEGER) AS run
  FROM span s
  WHERE NOT EXISTS (
    SELECT 1 FROM usable u
    WHERE u.site_id IS NOT DISTINCT FROM s.site_id AND u.direction = s.direction AND u.date = s.date)
)
SELECT site_id, direction, MIN(date) AS first_day, MAX(date) AS last_day, COUNT(*) AS days
FROM silent GROUP BY site_id, direction, run
"""

YEAR_OVER_YEAR_SQL = USABLE_CTE + """
, daily AS (SELECT site_id, direction, date, SUM(amount) AS amount FROM usable GROUP BY ALL),
totals AS (
  SELECT b.site_id, COUNT(*) AS pairs, SUM(a.amount) AS cyclists_2024, SUM(b.amount) AS cyclists_2025
  FROM daily a JOIN daily b
    ON a.site_id IS NOT DISTINCT FROM b.site_id AND a.direction = b.direction AND b.date = a.date + 364
  WHERE year(a.date) = 2024 AND year(b.date) = 2025
  GROUP BY b.site_id
)
SELECT t.site_id, s.name_site, s.district, pairs, cyclists_2024, cyclists_2025,
       CASE WHEN cyclists_2024 > 0 THEN 100 * (cyclists_2025 - cyclists_2024) / cyclists_2024 END AS change_pct
FROM totals t LEFT JOIN counter_sites s ON s.site_id = t.site_id
"""
