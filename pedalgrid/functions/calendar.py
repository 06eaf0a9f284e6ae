"""Calendar columns derived from a date, in English and Monday-first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_of(ts: Column) -> Column:
    """Calendar day of a naive timestamp (no time-zone shift)."""
    return F.to_date(ts)


def month_number(d: Column) -> Column:
    return F.month(d)


def month_name(d: Column) -> Column:
    """Full English month name, January..December."""
    return F.date_format(d, "MMMM")


def dow_number(d: Column) -> Column:
    """Weekday number with Monday 0 and Sunday 6."""
    return F.weekday(d)


def day_name(d: Column) -> Column:
    """Full English weekday name, Monday..Sunday."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """1 on Saturday or Sunday, else 0."""
    return F.when(F.weekday(d) >= 5, F.lit(1)).otherwise(F.lit(0))


def day_type(d: Column) -> Column:
    return F.when(F.weekday(d) >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday"))


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Adds month, month_name, dow_num, day_of_week, is_weekend and day_type."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "month": month_number(d),
            "month_name": month_name(d),
            "dow_num": dow_number(d),
            "day_of_week": day_name(d),
            "is_weekend": is_weekend(d),
            "day_type": day_type(d),
        }
    )


def month_of_file(file_name: Column) -> Column:
    """``YYYY-MM`` of a monthly file named ``data-YYYY-MM.csv``; null otherwise."""
    m = F.regexp_extract(file_name, r"^data-(\d{4}-\d{2})\.csv$", 1)
    return F.when(m != "", m)
