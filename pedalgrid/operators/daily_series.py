"""Complete days of counters: averages that gaps don't distort, and estimates for missing days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions.numeric import nan_to_null
from pedalgrid.operators.daily import readings_in_range
from pedalgrid.session import cut_lineage

MIN_HOURS = 20
COUNTER = ["site_id", "direction"]


def complete_days(readings: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Daily totals of each site and direction on days with an amount in at least ``min_hours`` clock hours."""
    amount = nan_to_null(F.col("amount"))
    # One bit per clock hour, so that a task keeps a row for each day and not for each hour.
    hour = F.when(amount.isNotNull(), F.call_function("shiftleft", F.lit(1), F.hour("from")))
    days = readings_in_range(readings).groupBy(*COUNTER, F.to_date("from").alias("date")).agg(
        F.sum(amount).alias("amount"), F.bit_count(F.bit_or(hour)).alias("hours")
    )
    return days.where(F.col("hours") >= min_hours).drop("hours")


def fill_missing_days(readings: DataFrame, sites: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Every day between a counter's first and last complete one, with its amount or an estimate.

    The estimate is the counter's mean day times how busy the day was at the
    complete counters of its district; null where there are none.
    """
    days = cut_lineage(complete_days(readings, min_hours))
    counters = days.groupBy(*COUNTER).agg(F.avg("amount").alias("level"), F.min("date").alias("first"), F.max("date").alias("last"))
    counters = cut_lineage(counters.join(sites.select("site_id", "district"), "site_id", "left"))
    busy = (
        days.join(counters, COUNTER)
        .groupBy("district", "date")
        .agg(F.sum("amount").alias("counted"), F.sum("level").alias("usual"))
        .select("district", "date", F.when(F.col("usual") > 0, F.col("counted") / F.col("usual")).alias("factor"))
    )
    calendar = counters.select(*COUNTER, "district", "level", F.explode(F.sequence("first", "last")).alias("date"))
    filled = calendar.join(days, [*COUNTER, "date"], "left").join(busy, ["district", "date"], "left")
    return filled.select(
        *COUNTER, "date",
        F.coalesce("amount", F.col("level") * F.col("factor")).alias("amount"),
        F.isnull("amount").alias("estimated"),
    )


def annual_daily_average(readings: DataFrame, sites: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Average day per counter and year in which every weekday, and every month in it, weighs the same."""
    year, weekday = F.year("date").alias("year"), F.dayofweek("date").alias("weekday")
    cells = complete_days(readings, min_hours).groupBy(*COUNTER, year, weekday, F.month("date").alias("month")).agg(
        F.avg("amount").alias("mean"), F.count("*").alias("days")
    )
    weekdays = cells.groupBy(*COUNTER, "year", "weekday").agg(
        F.avg("mean").alias("mean"), F.sum("days").alias("days"), F.count("*").alias("cells")
    )
    years = weekdays.groupBy(*COUNTER, "year").agg(
        F.avg("mean").alias("avg_daily"), F.sum("days").alias("days"), F.sum("cells").alias("cells")
    )
    length = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    return years.join(sites.select("site_id", "name_site"), "site_id", "left").select(
        *COUNTER, "year", "name_site", "avg_daily", (F.col("avg_daily") * length).alias("yearly_cyclists"), "days", "cells"
    )
