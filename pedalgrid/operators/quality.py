"""Data-quality summaries of raw counter files and of a gold build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.config import CYCLISTS
from pedalgrid.functions.calendar import month_of_file
from pedalgrid.sources.counters import COUNTER_COLUMNS


def reading_quality(readings: DataFrame, sites: DataFrame, kind: str = CYCLISTS) -> DataFrame:
    """Per monthly file: rows and the counts of each kind of dirty row.

    Identical rows are first collapsed per file (nulls equal to nulls), with
    their multiplicity; every count is then a weighted sum over the distinct
    rows, and ``repeated_rows`` is rows minus distinct rows.  The first
    aggregation is keyed by all columns, so a hub site spreads over many
    keys.
    """
    distinct_rows = readings.groupBy("source_file", *COUNTER_COLUMNS).agg(F.count("*").alias("m"))
    known = sites.select("site_id", F.lit(True).alias("_known")).distinct()
    rows = distinct_rows.join(known, "site_id", "left")
    amount = F.col("amount")

    def weighted(cond):
        return F.sum(F.when(cond, F.col("m")).otherwise(F.lit(0))).cast("long")

    late = F.date_format(F.col("from"), "yyyy-MM") != month_of_file(F.col("source_file"))
    return rows.groupBy("source_file").agg(
        F.sum("m").cast("long").alias("rows"),
        weighted(F.col("type") == F.lit(kind)).alias("cyclist_rows"),
        weighted(F.col("type").isNull() | (F.col("type") != F.lit(kind))).alias("other_type_rows"),
        weighted(F.col("direction").isNull()).alias("null_direction"),
        weighted(amount.isNull() | F.isnan(amount)).alias("missing_amount"),
        weighted(amount < 0).alias("negative_amount"),
        weighted(F.col("_known").isNull()).alias("unknown_site"),
        weighted(F.coalesce(late, F.lit(False))).alias("late_rows"),
        (F.sum("m") - F.count("*")).cast("long").alias("repeated_rows"),
    )


def weather_match_flags(gold: DataFrame, climate_in_range: DataFrame) -> DataFrame:
    """Adds ``has_weather``: whether the row's cell and day had a weather row."""
    keys = climate_in_range.select("pixel_id", F.col("day").alias("date")).distinct()
    keys = keys.withColumn("has_weather", F.lit(True))
    flagged = gold.join(keys, ["pixel_id", "date"], "left")
    return flagged.withColumn("has_weather", F.coalesce("has_weather", F.lit(False)))


def gold_quality(gold: DataFrame, climate_in_range: DataFrame, eligible_count: int) -> DataFrame:
    """One row: gold rows, total, rows without weather, zero rows, located
    sites and the number of districts eligible for modelling."""
    flagged = weather_match_flags(gold, climate_in_range)
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return flagged.agg(
        F.count("*").cast("long").alias("gold_rows"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.count_if(~F.col("has_weather")).cast("long").alias("rows_without_weather"),
        F.count_if(F.col("amount") == 0).cast("long").alias("zero_rows"),
        F.count_distinct(F.when(located, F.col("site_id"))).cast("long").alias("located_sites"),
        F.lit(int(eligible_count)).cast("long").alias("eligible_districts"),
    )
