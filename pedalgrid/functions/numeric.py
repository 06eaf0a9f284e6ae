"""Null, NaN and class expressions shared by the reports and models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rain classes of the daily mean rainfall (mm), right-closed: the label, and
# the upper edge of each class; the last class is open.
RAIN_BINS = [
    ("0 mm", 0.0),
    ("0-1 mm", 1.0),
    ("1-5 mm", 5.0),
    ("5-10 mm", 10.0),
    ("10+ mm", None),
]


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so that sums, means and null tests treat it as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def lenient_double(c: Column) -> Column:
    """Unparsable text and NaN become null; numbers pass unchanged."""
    return nan_to_null(c.try_cast("double"))


def present(c: Column) -> Column:
    """True when a double is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def rain_bin_order(rain: Column) -> Column:
    """0..4 for the right-closed rain classes; null rain stays null."""
    expr = None
    for i, (_, edge) in enumerate(RAIN_BINS):
        cond = rain <= F.lit(edge) if edge is not None else rain.isNotNull()
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def rain_bin_label(order: Column) -> Column:
    expr = None
    for i, (label, _) in enumerate(RAIN_BINS):
        expr = F.when(order == i, F.lit(label)) if expr is None else expr.when(order == i, F.lit(label))
    return expr


def anomaly_label(flag: Column) -> Column:
    """1 is 'Normal', -1 is 'Anomaly', anything else missing."""
    return F.when(flag == 1, F.lit("Normal")).when(flag == -1, F.lit("Anomaly"))


def floor_at(c: Column, lower: float) -> Column:
    """Floors a score for display; a missing score stays missing."""
    return F.when(c < F.lit(lower), F.lit(lower)).otherwise(c)
