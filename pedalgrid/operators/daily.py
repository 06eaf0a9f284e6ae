"""Daily roll-up of raw counter readings and the metadata joins.

The roll-up runs before any join, so the joins see one row per site,
direction and day instead of one per reading.  Spark aggregates partially
inside each scan task before the shuffle, so a hub site with many lanes
never sends its raw rows through the network.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.config import CYCLISTS, DAILY_COLUMNS, END_DATE, SITE_COLUMNS, START_DATE
from pedalgrid.functions.numeric import nan_to_null


def ntz(moment: _dt.datetime | _dt.date) -> Column:
    """A timestamp-without-zone literal, so the session zone never shifts it."""
    if not isinstance(moment, _dt.datetime):
        moment = _dt.datetime.combine(moment, _dt.time())
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def as_date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def readings_in_range(
    readings: DataFrame,
    start=START_DATE,
    end=END_DATE,
    kind: str | None = CYCLISTS,
) -> DataFrame:
    """Readings of one exact count type whose day of ``from`` is in range.

    The range is written on ``from`` itself so Parquet row groups outside it
    are skipped; ``to`` plays no part, so a 23:45-00:00 reading stays on its
    first day.  Type matching is exact: ``fietsers`` or a trailing blank is
    another type.  Rows without a direction cannot be keyed and are left out.
    """
    start, end = as_date(start), as_date(end)
    cond = (
        F.col("direction").isNotNull()
        & (F.col("from") >= ntz(start))
        & (F.col("from") < ntz(end + _dt.timedelta(days=1)))
    )
    if kind is not None:
        cond = (F.col("type") == F.lit(kind)) & cond
    return readings.where(cond)


def daily_counts(readings: DataFrame) -> DataFrame:
    """Sum of non-missing amounts per (site_id, direction, date).

    Null and NaN amounts are skipped; a group whose amounts are all missing
    sums to 0.  Repeated and negative readings are summed as they come.
    """
    return readings.groupBy(
        "site_id", "direction", F.to_date("from").alias("date")
    ).agg(F.coalesce(F.sum(nan_to_null(F.col("amount"))), F.lit(0.0)).alias("amount"))


def join_directions(df: DataFrame, directions: DataFrame) -> DataFrame:
    """Left join adding ``direction_name`` on (site_id, direction)."""
    d = directions.select("site_id", "direction", "direction_name")
    return df.join(d, ["site_id", "direction"], "left")


def join_sites(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Left join adding the ten registry columns on site_id."""
    s = sites.select("site_id", *SITE_COLUMNS)
    return df.join(s, "site_id", "left")


def build_daily(
    readings: DataFrame,
    sites: DataFrame,
    directions: DataFrame,
    start=START_DATE,
    end=END_DATE,
    kind: str = CYCLISTS,
) -> DataFrame:
    """Daily cyclist totals with direction name and site metadata."""
    daily = daily_counts(readings_in_range(readings, start, end, kind))
    out = join_sites(join_directions(daily, directions), sites)
    return out.select(*DAILY_COLUMNS)


def enrich_readings(readings: DataFrame, sites: DataFrame, directions: DataFrame) -> DataFrame:
    """Raw-grain enrichment: every reading keeps its row, all count types.

    A null direction never matches a direction name.
    """
    return join_sites(join_directions(readings, directions), sites)
