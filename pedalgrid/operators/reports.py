"""Dashboard reports over the report rows.

Every report is one aggregation whose grouping key is small (a date, a
month, a weekday, a district, a rain class) and whose partial aggregates
are combined map-side, so the shuffle carries one row per key and task no
matter how many site-days feed it.  Reports that need a row count of their
own result (at most one row per calendar day) do so with a window over that
small result, never over the input rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.config import MEASURES
from pedalgrid.functions.calendar import with_calendar
from pedalgrid.functions.numeric import lenient_double, rain_bin_label, rain_bin_order, RAIN_BINS
from pedalgrid.operators.ranking import numbered
from pedalgrid.session import cut_lineage

REPORT_COLUMNS = [
    "site_id", "direction", "date", "amount", "name_site", "district", "council",
    "latitude", "longitude", "direction_name", "temp_max", "precip_quantity",
    "month", "month_name", "dow_num", "day_of_week", "is_weekend", "day_type",
]


def report_rows(
    gold: DataFrame,
    district: str | None = None,
    council: str | None = None,
    station: str | None = None,
    day_type: str | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Gold with lenient numbers, calendar columns and the shared filters.

    Missing or NaN amounts become 0 and negative ones stay; unparsable
    measures become null.  Each filter is optional (None means all) and
    matches exact text; a row whose filtered column is null fails it.  The
    date range defaults to the table's own first and last date, which keeps
    every row.
    """
    cols = {"amount": F.coalesce(lenient_double(F.col("amount")), F.lit(0.0))}
    cols.update({m: lenient_double(F.col(m)) for m in MEASURES if m in gold.columns})
    rows = with_calendar(gold.withColumns(cols))
    cond: Column = F.lit(True)
    for name, value in (("district", district), ("council", council),
                        ("name_site", station), ("day_type", day_type)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end).cast("date"))
    return rows.where(cond)


def _kpi_aggs(approx_rsd: float | None = None) -> list[Column]:
    if approx_rsd is None:
        stations, days = F.count_distinct("name_site"), F.count_distinct("date")
    else:
        stations = F.approx_count_distinct("name_site", approx_rsd)
        days = F.approx_count_distinct("date", approx_rsd)
    return [
        F.coalesce(F.sum("amount"), F.lit(0.0)).cast("long").alias("total_cyclists"),
        stations.cast("long").alias("stations"),
        days.cast("long").alias("days"),
        F.avg("temp_max").alias("avg_temp_max"),
        F.avg("precip_quantity").alias("avg_precip"),
    ]


def kpis(rows: DataFrame) -> DataFrame:
    """One row: total (truncated), distinct station names, distinct days and
    the row-weighted means of temp_max and precip_quantity."""
    return rows.agg(*_kpi_aggs())


def approx_kpis(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``kpis`` with HyperLogLog++ distinct counts.

    With a relative standard deviation of 1% a count is off by more than 5%
    only at five deviations; an empty input still counts 0.
    """
    return rows.agg(*_kpi_aggs(rsd))


def kpis_per_district(rows: DataFrame) -> DataFrame:
    """The kpis row of every non-null district in one aggregation."""
    return rows.where(F.col("district").isNotNull()).groupBy("district").agg(*_kpi_aggs())


def daily_traffic(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date").agg(F.sum("amount").alias("amount"))


def station_totals(rows: DataFrame) -> DataFrame:
    """Total per (name_site, latitude, longitude) of located, named rows."""
    located = rows.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("name_site").isNotNull()
    )
    return located.groupBy("name_site", "latitude", "longitude").agg(F.sum("amount").alias("amount"))


def _at_least_two(per_date: DataFrame) -> DataFrame:
    """Keeps a per-date result only when it has two or more dates."""
    n = F.count("*").over(Window.partitionBy())
    return per_date.withColumn("_n", n).where(F.col("_n") >= 2).drop("_n")


def weather_impact(rows: DataFrame, measure: str = "temp_max") -> DataFrame:
    """Daily total and daily mean of one measure over rows having the measure.

    Rows without the measure are dropped before summing, so their counts are
    not in the total.  Fewer than two dates give an empty result.  When the
    measure is absent from the table, the first present measure is used.
    """
    if measure not in rows.columns:
        present = [m for m in MEASURES if m in rows.columns]
        if not present:
            raise ValueError("no weather measure in the rows")
        measure = present[0]
    per_date = (
        rows.where(F.col(measure).isNotNull())
        .groupBy("date")
        .agg(F.sum("amount").alias("amount"), F.avg(measure).alias("weather_value"))
    )
    return _at_least_two(per_date)


def monthly_totals(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("month", "month_name")
        .agg(F.sum("amount").alias("amount"))
        .orderBy("month")
    )


def weekday_totals(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("dow_num", "day_of_week")
        .agg(F.sum("amount").alias("amount"))
        .orderBy("dow_num")
    )


def day_type_means(rows: DataFrame) -> DataFrame:
    """Mean amount per row (not per day) on weekdays and weekends."""
    return rows.groupBy("day_type").agg(F.avg("amount").alias("amount"))


def daily_weather(rows: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Daily total over all rows beside each measure's daily mean; days where
    every mean is missing are dropped after the totals are taken."""
    measures = [m for m in (measures or MEASURES) if m in rows.columns]
    per_date = rows.groupBy("date").agg(
        F.sum("amount").alias("amount"), *[F.avg(m).alias(m) for m in measures]
    )
    any_weather = F.lit(False)
    for m in measures:
        any_weather = any_weather | F.col(m).isNotNull()
    return per_date.where(any_weather)


def weather_correlations(rows: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Pearson correlation of the daily total with each daily mean measure.

    Computed from co-moments over the dates where the measure is present;
    a measure with fewer than two such dates or a constant series has no
    defined correlation and is left out.  Ordered weakest (most negative)
    first.
    """
    measures = [m for m in (measures or MEASURES) if m in rows.columns]
    days = daily_weather(rows, measures)
    long = days.unpivot("amount", measures, "weather_variable", "value").where(F.col("value").isNotNull())
    stats = long.groupBy("weather_variable").agg(
        F.count("*").alias("n"),
        F.regr_sxy("value", "amount").alias("sxy"),
        F.regr_sxx("value", "amount").alias("sxx"),
        F.regr_syy("value", "amount").alias("syy"),
    )
    corr = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    return (
        stats.where((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0))
        .select("weather_variable", corr.alias("correlation_with_cyclists"))
        .where(F.col("correlation_with_cyclists").isNotNull())
        .orderBy("correlation_with_cyclists", "weather_variable")
    )


def _rain_days(rows: DataFrame, by: list[str]) -> DataFrame:
    """Total and mean rain per day, with the day's rain class, which is null if the rain is missing."""
    per_date = rows.groupBy(*by, "date").agg(
        F.sum("amount").alias("amount"), F.avg("precip_quantity").alias("rain")
    )
    return per_date.withColumn("bin_order", rain_bin_order(F.col("rain")))


def _bin_stats(days: DataFrame, by: list[str]) -> DataFrame:
    return days.groupBy(*by, "bin_order").agg(
        F.count("*").alias("days"), F.avg("amount").alias("avg_daily_cyclists")
    )


def _all_bins(keys: DataFrame) -> DataFrame:
    """Every key row repeated once per rain class."""
    return keys.select(*keys.columns, F.explode(F.sequence(F.lit(0), F.lit(len(RAIN_BINS) - 1))).alias("bin_order"))


def rain_bin_summary(rows: DataFrame) -> DataFrame:
    """Days and mean daily total per right-closed rain class, all five listed.

    Daily totals cover all rows of a day; days whose mean rain is missing are
    dropped.  An empty class keeps its row with 0 days and no mean.
    """
    stats = _bin_stats(_rain_days(rows, []), [])
    bins = _all_bins(rows.sparkSession.range(1).select())
    out = bins.join(stats, "bin_order", "left")
    return out.select(
        F.col("bin_order").cast("int").alias("bin_order"),
        rain_bin_label(F.col("bin_order")).alias("rain_bin"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        "avg_daily_cyclists",
    ).orderBy("bin_order")


def rain_bins_per_district(rows: DataFrame) -> DataFrame:
    """The rain-class summary of every non-null district in one pass."""
    # One row per district and day, so stored and read twice instead of the rows behind it.
    days = cut_lineage(_rain_days(rows.where(F.col("district").isNotNull()), ["district"]))
    stats = _bin_stats(days, ["district"])
    bins = _all_bins(days.select("district").distinct())
    out = bins.join(stats, ["district", "bin_order"], "left")
    return out.select(
        "district",
        F.col("bin_order").cast("int").alias("bin_order"),
        rain_bin_label(F.col("bin_order")).alias("rain_bin"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        "avg_daily_cyclists",
    )


def filter_options(rows: DataFrame, district: str | None = None, council: str | None = None) -> DataFrame:
    """Cascading filter choices: level, value and 1-based position.

    Districts come from all rows, councils from rows of the chosen district,
    stations from rows of both choices; dates and day type never narrow them.
    The values per level are distinct names, bounded by the site registry.
    """
    def level(name: str, column: str, cond: Column) -> DataFrame:
        return (
            rows.where(cond & F.col(column).isNotNull())
            .select(F.lit(name).alias("level"), F.col(column).alias("value"))
            .distinct()
        )

    by_district = F.lit(True) if district is None else F.col("district") == F.lit(district)
    by_council = F.lit(True) if council is None else F.col("council") == F.lit(council)
    opts = (
        level("district", "district", F.lit(True))
        .unionByName(level("council", "council", by_district))
        .unionByName(level("station", "name_site", by_district & by_council))
    )
    # A level can hold as many stations as there are, so it is sorted in ranges.
    ranked = numbered(opts, ["level", "value"])
    starts = ranked.groupBy("level").agg(F.min("row_number").alias("start"))
    position = (F.col("row_number") - F.col("start") + 1).cast("int")
    return ranked.join(F.broadcast(starts), "level").select("level", "value", position.alias("position"))


def date_bounds(rows: DataFrame) -> DataFrame:
    return rows.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def top_directions(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k direction names with the largest totals, listed smallest first.

    Ties at the cut keep the name first in binary order.  The top-k is taken
    per task before the final merge, so only k rows per task are shuffled.
    """
    totals = (
        rows.where(F.col("direction_name").isNotNull())
        .groupBy("direction_name")
        .agg(F.sum("amount").alias("amount"))
    )
    top = totals.orderBy(F.desc("amount"), F.asc("direction_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("amount"), F.asc("direction_name")))
    return top.withColumn("rank", rank.cast("int")).orderBy(F.asc("amount"), F.desc("rank"))
