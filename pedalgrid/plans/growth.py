"""Growth reports over the landed tables, each taking (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.operators import growth
from pedalgrid.operators.daily_series import complete_days
from pedalgrid.plans.models import cleansed_rows
from pedalgrid.sources.tables import CounterTables


def weather_adjusted_growth(spark: SparkSession, root: str, min_rows: int = growth.MIN_COUNTER_ROWS) -> DataFrame:
    """Did cycling grow at a counter, or was it only a sunnier year?"""
    t = CounterTables(spark, root)
    return growth.weather_adjusted_growth(cleansed_rows(spark, root), complete_days(t.readings), t.sites, min_rows)
