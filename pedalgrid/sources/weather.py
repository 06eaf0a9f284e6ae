"""Climate-grid and per-site weather readers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pedalgrid.config import END_DATE, MEASURES, START_DATE
from pedalgrid.operators.daily import as_date
from pedalgrid.sources import schemas

log = logging.getLogger(__name__)

CLIMATE_COLUMNS = ["pixel_id", "day"] + MEASURES


def climate_in_range(climate: DataFrame, start=START_DATE, end=END_DATE) -> DataFrame:
    """Grid weather rows whose day is in the inclusive range, unchanged."""
    start, end = as_date(start), as_date(end)
    return climate.where(F.col("day").between(F.lit(start), F.lit(end))).select(*CLIMATE_COLUMNS)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fails when ``df`` holds no row; stops reading at the first row."""
    if df.isEmpty():
        raise ValueError(f"no {what}")
    return df


def read_climate_range(climate: DataFrame, start=START_DATE, end=END_DATE) -> DataFrame:
    """Grid weather of a day range; an empty range is an error."""
    return require_rows(climate_in_range(climate, start, end), f"grid weather between {start} and {end}")


def _header_groups(spark: SparkSession, path: str, sep: str, marker: str) -> dict[str, list[str]]:
    """Files under ``path`` grouped by their header line.

    Header lines are recognised by a field named ``marker``; one distributed
    pass over the text finds them, so files whose columns come in another
    order are read with their own header and aligned by name.
    """
    field = rf"(^|{sep})\s*\"?{marker}\"?\s*({sep}|$)"
    heads = (
        spark.read.text(path)
        .where(F.col("value").rlike(field))
        .select(F.col("_metadata.file_path").alias("f"), F.col("value").alias("h"))
        .distinct()
        .collect()
    )
    groups: dict[str, list[str]] = {}
    for row in heads:
        groups.setdefault(row.h, []).append(row.f)
    return groups


def _read_by_header(spark: SparkSession, path: str, sep: str, marker: str, types: dict) -> DataFrame:
    frames = []
    for header, files in sorted(_header_groups(spark, path, sep, marker).items()):
        names = [h.strip().strip('"') for h in header.split(sep)]
        df = spark.read.option("header", True).option("sep", sep).csv(sorted(files))
        df = df.select("*", F.col("_metadata.file_name").alias("file_name")).toDF(*names, "source_file")
        frames.append(
            df.select(*[F.col(n).cast(t).alias(n) if n in df.columns else F.lit(None).cast(t).alias(n)
                        for n, t in types.items()])
        )
    if not frames:
        raise FileNotFoundError(f"no readable files under {path}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_climate_csv(spark: SparkSession, path: str, start=START_DATE, end=END_DATE) -> DataFrame:
    """``;``-separated grid weather files with headers, aligned by column name."""
    types = {f.name: f.dataType for f in schemas.CLIMATE.fields}
    return read_climate_range(_read_by_header(spark, path, ";", "day", types), start, end)


def read_pixels_csv(spark: SparkSession, path: str) -> DataFrame:
    """``;``-separated grid-cell centres with a header; extra columns ignored."""
    types = {f.name: f.dataType for f in schemas.PIXELS.fields}
    return _read_by_header(spark, path, ";", "PIXEL_ID", types)


def site_from_file():
    """The integer after the last underscore of the file name stem."""
    return F.regexp_extract(F.col("source_file"), r"_(\d+)\.csv$", 1).cast("long")


def all_site_weather(site_weather: DataFrame) -> DataFrame:
    """Every hourly row, with the site id taken from the file name."""
    return site_weather.select(
        site_from_file().alias("site_id"), "time", *schemas.SITE_WEATHER_MEASURES
    )


def site_weather_for(site_weather: DataFrame, site_id: int) -> DataFrame:
    """The hourly rows of one site's file; a site without a file is an error."""
    name = f"weather_site_{int(site_id)}.csv"
    rows = site_weather.where(F.col("source_file") == F.lit(name)).select(
        "time", *schemas.SITE_WEATHER_MEASURES
    )
    return require_rows(rows, f"weather file {name}")


def read_site_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Per-site hourly files ``weather_site_<id>.csv`` with headers.

    The file name is kept as ``source_file`` so that the site id can be
    taken from it as for the landed table.
    """
    types = {f.name: f.dataType for f in schemas.SITE_WEATHER_CSV.fields}
    return _read_by_header(spark, path, ",", "time", {"source_file": StringType()} | types)
