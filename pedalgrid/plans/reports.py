"""Report jobs over the landed tables, each taking (spark, root).

Each job builds gold as one lazy plan, derives the report rows and runs one
report.  Parameters default to the dashboard's defaults: no filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.operators import reports as R
from pedalgrid.plans.gold import GOLD_CTES, gold_query


def report_rows_for(spark: SparkSession, root: str, **filters) -> DataFrame:
    return R.report_rows(gold_query(spark, root), **filters)


def report_rows(spark: SparkSession, root: str, **filters) -> DataFrame:
    return report_rows_for(spark, root, **filters).select(*R.REPORT_COLUMNS)


def kpis(spark: SparkSession, root: str, **filters) -> DataFrame:
    return R.kpis(report_rows_for(spark, root, **filters))


def approx_kpis(spark: SparkSession, root: str, **filters) -> DataFrame:
    return R.approx_kpis(report_rows_for(spark, root, **filters))


def kpis_per_district(spark: SparkSession, root: str) -> DataFrame:
    return R.kpis_per_district(report_rows_for(spark, root))


def daily_traffic(spark: SparkSession, root: str, **filters) -> DataFrame:
    return R.daily_traffic(report_rows_for(spark, root, **filters))


def station_totals(spark: SparkSession, root: str, **filters) -> DataFrame:
    return R.station_totals(report_rows_for(spark, root, **filters))


def weather_impact(spark: SparkSession, root: str, measure: str = "temp_max", **filters) -> DataFrame:
    return R.weather_impact(report_rows_for(spark, root, **filters), measure)


def monthly_totals(spark: SparkSession, root: str, **filters) -> DataFrame:
    return R.monthly_totals(report_rows_for(spark, root, **filters))


def weekday_totals(spark: SparkSession, root: str, **filters) -> DataFrame:
    return R.weekday_totals(report_rows_for(spark, root, **filters))


def day_type_means(spark: SparkSession, root: str, **filters) -> DataFrame:
    return R.day_type_means(report_rows_for(spark, root, **filters))


def daily_weather(spark: SparkSession, root: str, **filters) -> DataFrame:
    return R.daily_weather(report_rows_for(spark, root, **filters))


def weather_correlations(spark: SparkSession, root: str, **filters) -> DataFrame:
    return R.weather_correlations(report_rows_for(spark, root, **filters))


def rain_bin_summary(spark: SparkSession, root: str, **filters) -> DataFrame:
    return R.rain_bin_summary(report_rows_for(spark, root, **filters))


def rain_bins_per_district(spark: SparkSession, root: str) -> DataFrame:
    return R.rain_bins_per_district(report_rows_for(spark, root))


def filter_options(spark: SparkSession, root: str, district=None, council=None) -> DataFrame:
    return R.filter_options(report_rows_for(spark, root), district, council)


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return R.date_bounds(report_rows_for(spark, root))


def top_directions(spark: SparkSession, root: str, k: int = 10, **filters) -> DataFrame:
    return R.top_directions(report_rows_for(spark, root, **filters), k)


# Reference SQL of the reports (DuckDB dialect), over the landed tables
# registered as views.  Each extends the gold CTEs with the unfiltered
# report rows.
REPORT_CTES = (
    GOLD_CTES
    + """,
report AS (
  SELECT site_id, direction, date,
         COALESCE(CASE WHEN isnan(amount) THEN NULL ELSE amount END, 0.0) AS amount,
         name_site, district, council, latitude, longitude, direction_name,
         temp_max, temp_min, temp_avg, precip_quantity, humidity_relative, pressure,
         sun_duration, short_wave_from_sky, evapotrans_ref,
         CAST(month(date) AS INTEGER) AS month, monthname(date) AS month_name,
         CAST(isodow(date) - 1 AS INTEGER) AS dow_num, dayname(date) AS day_of_week,
         CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN isodow(date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type
  FROM gold
)"""
)

REPORT_ROWS_SQL = REPORT_CTES + """
SELECT site_id, direction, date, amount, name_site, district, council, latitude, longitude,
       direction_name, temp_max, precip_quantity, month, month_name, dow_num, day_of_week,
       is_weekend, day_type
FROM report"""

KPIS_SQL = REPORT_CTES + """
SELECT CAST(trunc(COALESCE(SUM(amount), 0)) AS BIGINT) AS total_cyclists,
       COUNT(DISTINCT name_site) AS stations, COUNT(DISTINCT date) AS days,
       AVG(temp_max) AS avg_temp_max, AVG(precip_quantity) AS avg_precip
FROM report"""

KPIS_PER_DISTRICT_SQL = REPORT_CTES + """
SELECT district, CAST(trunc(COALESCE(SUM(amount), 0)) AS BIGINT) AS total_cyclists,
       COUNT(DISTINCT name_site) AS stations, COUNT(DISTINCT date) AS days,
       AVG(temp_max) AS avg_temp_max, AVG(precip_quantity) AS avg_precip
FROM report WHERE district IS NOT NULL GROUP BY district"""

DAILY_TRAFFIC_SQL = REPORT_CTES + """
SELECT date, SUM(amount) AS amount FROM report GROUP BY date"""

STATION_TOTALS_SQL = REPORT_CTES + """
SELECT name_site, latitude, longitude, SUM(amount) AS amount FROM report
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND name_site IS NOT NULL
GROUP BY name_site, latitude, longitude"""

WEATHER_IMPACT_SQL = REPORT_CTES + """,
per_date AS (
  SELECT date, SUM(amount) AS amount, AVG(temp_max) AS weather_value
  FROM report WHERE temp_max IS NOT NULL GROUP BY date
)
SELECT * FROM per_date WHERE (SELECT COUNT(*) FROM per_date) >= 2"""

MONTHLY_TOTALS_SQL = REPORT_CTES + """
SELECT month, month_name, SUM(amount) AS amount FROM report
GROUP BY month, month_name ORDER BY month"""

WEEKDAY_TOTALS_SQL = REPORT_CTES + """
SELECT dow_num, day_of_week, SUM(amount) AS amount FROM report
GROUP BY dow_num, day_of_week ORDER BY dow_num"""

DAY_TYPE_MEANS_SQL = REPORT_CTES + """
SELECT day_type, AVG(amount) AS amount FROM report GROUP BY day_type"""

_DAILY_WEATHER_CTE = """,
daily_weather AS (
  SELECT date, SUM(amount) AS amount,
         AVG(temp_max) AS temp_max, AVG(temp_min) AS temp_min, AVG(temp_avg) AS temp_avg,
         AVG(precip_quantity) AS precip_quantity, AVG(humidity_relative) AS humidity_relative,
         AVG(pressure) AS pressure, AVG(sun_duration) AS sun_duration,
         AVG(short_wave_from_sky) AS short_wave_from_sky, AVG(evapotrans_ref) AS evapotrans_ref
  FROM report GROUP BY date
  HAVING COUNT(temp_max) + COUNT(temp_min) + COUNT(temp_avg) + COUNT(precip_quantity)
       + COUNT(humidity_relative) + COUNT(pressure) + COUNT(sun_duration)
       + COUNT(short_wave_from_sky) + COUNT(evapotrans_ref) > 0
)"""

DAILY_WEATHER_SQL = REPORT_CTES + _DAILY_WEATHER_CTE + "\nSELECT * FROM daily_weather"

WEATHER_CORRELATIONS_SQL = REPORT_CTES + _DAILY_WEATHER_CTE + """,
long AS (
  UNPIVOT daily_weather ON temp_max, temp_min, temp_avg, precip_quantity, humidity_relative,
          pressure, sun_duration, short_wave_from_sky, evapotrans_ref
  INTO NAME weather_variable VALUE v
),
stats AS (
  SELECT weather_variable, COUNT(*) AS n, corr(v, amount) AS c,
         var_pop(v) AS vv, var_pop(amount) AS va
  FROM long WHERE v IS NOT NULL GROUP BY weather_variable
)
SELECT weather_variable, c AS correlation_with_cyclists FROM stats
WHERE n >= 2 AND vv > 0 AND va > 0 AND c IS NOT NULL AND NOT isnan(c)
ORDER BY c"""

_RAIN_BINS_CTE = """,
bins(bin_order, rain_bin) AS (
  VALUES (0, '0 mm'), (1, '0-1 mm'), (2, '1-5 mm'), (3, '5-10 mm'), (4, '10+ mm')
)"""

RAIN_BIN_SUMMARY_SQL = REPORT_CTES + _RAIN_BINS_CTE + """,
per_date AS (
  SELECT date, SUM(amount) AS amount, AVG(precip_quantity) AS rain FROM report GROUP BY date
),
binned AS (
  SELECT amount, CASE WHEN rain <= 0 THEN 0 WHEN rain <= 1 THEN 1 WHEN rain <= 5 THEN 2
                      WHEN rain <= 10 THEN 3 ELSE 4 END AS bin_order
  FROM per_date WHERE rain IS NOT NULL
)
SELECT b.bin_order, b.rain_bin, COUNT(x.amount) AS days, AVG(x.amount) AS avg_daily_cyclists
FROM bins b LEFT JOIN binned x ON x.bin_order = b.bin_order
GROUP BY b.bin_order, b.rain_bin ORDER BY b.bin_order"""

RAIN_BINS_PER_DISTRICT_SQL = REPORT_CTES + _RAIN_BINS_CTE + """,
per_date AS (
  SELECT district, date, SUM(amount) AS amount, AVG(precip_quantity) AS rain
  FROM report WHERE district IS NOT NULL GROUP BY district, date
),
binned AS (
  SELECT district, amount, CASE WHEN rain <= 0 THEN 0 WHEN rain <= 1 THEN 1 WHEN rain <= 5 THEN 2
                                WHEN rain <= 10 THEN 3 ELSE 4 END AS bin_order
  FROM per_date WHERE rain IS NOT NULL
),
districts AS (SELECT DISTINCT district FROM report WHERE district IS NOT NULL)
SELECT d.district, b.bin_order, b.rain_bin, COUNT(x.amount) AS days,
       AVG(x.amount) AS avg_daily_cyclists
FROM districts d CROSS JOIN bins b
LEFT JOIN binned x ON x.district = d.district AND x.bin_order = b.bin_order
GROUP BY d.district, b.bin_order, b.rain_bin"""

FILTER_OPTIONS_SQL = REPORT_CTES + """,
opts AS (
  SELECT DISTINCT 'district' AS level, district AS value FROM report WHERE district IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'council', council FROM report WHERE council IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'station', name_site FROM report WHERE name_site IS NOT NULL
)
SELECT level, value,
       CAST(row_number() OVER (PARTITION BY level ORDER BY value) AS INTEGER) AS position
FROM opts"""

DATE_BOUNDS_SQL = REPORT_CTES + """
SELECT MIN(date) AS first_date, MAX(date) AS last_date FROM report"""

TOP_DIRECTIONS_SQL = REPORT_CTES + """,
totals AS (
  SELECT direction_name, SUM(amount) AS amount FROM report
  WHERE direction_name IS NOT NULL GROUP BY direction_name
),
ranked AS (
  SELECT direction_name, amount,
         CAST(row_number() OVER (ORDER BY amount DESC, direction_name) AS INTEGER) AS rank
  FROM totals
)
SELECT * FROM ranked WHERE rank <= 10 ORDER BY amount, rank DESC"""
