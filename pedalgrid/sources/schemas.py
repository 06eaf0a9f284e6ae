"""Declared schemas of every input, so no reader infers types."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pedalgrid.config import MEASURES

# The six columns of a headerless monthly counter file.  `amount` is a double:
# a long schema would silently turn "4.0" into null.
COUNTER_FIELDS = [
    StructField("site_id", LongType()),
    StructField("direction", StringType()),
    StructField("type", StringType()),
    StructField("from", TimestampNTZType()),
    StructField("to", TimestampNTZType()),
    StructField("amount", DoubleType()),
]
COUNTER_CSV = StructType(COUNTER_FIELDS)
# The landed table carries the name of the monthly file each row came from.
COUNTER_TABLE = StructType(COUNTER_FIELDS + [StructField("source_file", StringType())])

SITES = StructType(
    [
        StructField("site_id", LongType()),
        StructField("site_nr", LongType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("name_site", StringType()),
        StructField("domain", StringType()),
        StructField("path_nr", StringType()),
        StructField("district", StringType()),
        StructField("council", StringType()),
        StructField("interval", IntegerType()),
        StructField("installation_date", DateType()),
    ]
)

DIRECTIONS = StructType(
    [
        StructField("site_id", LongType()),
        StructField("direction", StringType()),
        StructField("direction_name", StringType()),
    ]
)

PIXELS = StructType(
    [
        StructField("PIXEL_ID", LongType()),
        StructField("PIXEL_LON_CENTER", DoubleType()),
        StructField("PIXEL_LAT_CENTER", DoubleType()),
        StructField("PIXEL_ALTITUDE", DoubleType()),
    ]
)

CLIMATE = StructType(
    [StructField("pixel_id", LongType()), StructField("day", DateType())]
    + [StructField(m, DoubleType()) for m in MEASURES]
)

SITE_WEATHER_MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
]
SITE_WEATHER_CSV = StructType(
    [StructField("time", TimestampNTZType())]
    + [StructField(m, DoubleType()) for m in SITE_WEATHER_MEASURES]
)
SITE_WEATHER_TABLE = StructType(
    [StructField("source_file", StringType())] + list(SITE_WEATHER_CSV.fields)
)
