"""Attaching the grid cell and its daily weather to site-day rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.sources.weather import CLIMATE_COLUMNS


def attach_pixel(daily: DataFrame, site_cells: DataFrame) -> DataFrame:
    """Left join adding pixel_id by site_id; unlocated sites get null."""
    return daily.join(site_cells.select("site_id", "pixel_id"), "site_id", "left")


def join_weather(rows: DataFrame, climate: DataFrame, site_cells: DataFrame) -> DataFrame:
    """Left join of grid weather on (pixel_id, date), exact day, no gap filling.

    The weather side is first reduced to the cells some site uses.  Each
    weather row that matches yields its own output row, so a cell-day written
    twice doubles the site-day, as a plain left join does.
    """
    used = site_cells.select("pixel_id").where(F.col("pixel_id").isNotNull()).distinct()
    weather = (
        climate.select(*CLIMATE_COLUMNS)
        .withColumnRenamed("day", "date")
        .join(used, "pixel_id", "left_semi")
    )
    return rows.join(weather, ["pixel_id", "date"], "left")
