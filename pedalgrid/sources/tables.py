"""The landed tables of one data folder, read with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.sources import schemas


class CounterTables:
    """Lazy access to the seven landed tables under one folder.

    ``root`` holds ``counter_readings``, ``counter_sites``, ``site_directions``,
    ``grid_pixels``, ``grid_weather``, ``site_weather`` and its later delivery
    ``site_weather_backfill`` as Parquet.  Each
    table is read with its declared schema, so a type change in the files
    fails loudly instead of being silently re-inferred.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}.parquet")

    @cached_property
    def readings(self) -> DataFrame:
        return self._read("counter_readings", schemas.COUNTER_TABLE)

    @cached_property
    def sites(self) -> DataFrame:
        return self._read("counter_sites", schemas.SITES)

    @cached_property
    def directions(self) -> DataFrame:
        return self._read("site_directions", schemas.DIRECTIONS)

    @cached_property
    def pixels(self) -> DataFrame:
        return self._read("grid_pixels", schemas.PIXELS)

    @cached_property
    def climate(self) -> DataFrame:
        return self._read("grid_weather", schemas.CLIMATE)

    @cached_property
    def site_weather(self) -> DataFrame:
        return self._read("site_weather", schemas.SITE_WEATHER_TABLE)

    @cached_property
    def site_weather_backfill(self) -> DataFrame:
        return self._read("site_weather_backfill", schemas.SITE_WEATHER_TABLE)
