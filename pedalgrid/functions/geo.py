"""Spherical Web-Mercator projection (EPSG:3857) and planar distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalgrid.config import MERCATOR_RADIUS


def mercator_x(lon: Column) -> Column:
    """Easting in metres: R * lon (radians)."""
    return F.lit(MERCATOR_RADIUS) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    """Northing in metres: R * ln(tan(pi/4 + lat/2)), lat in radians."""
    return F.lit(MERCATOR_RADIUS) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    dx, dy = x1 - x2, y1 - y2
    return F.sqrt(dx * dx + dy * dy)
