"""Defaults shared by the jobs: analysis window, measures and labels."""

from __future__ import annotations

import datetime as _dt

# Analysis window of the daily and gold tables (both ends included).
START_DATE = _dt.date(2024, 1, 1)
END_DATE = _dt.date(2025, 12, 31)

# Model windows: train on the first year, test on the second.
TRAIN_START, TRAIN_END = _dt.date(2024, 1, 1), _dt.date(2024, 12, 31)
TEST_START, TEST_END = _dt.date(2025, 1, 1), _dt.date(2025, 12, 31)

# The count type that the daily build keeps, matched exactly.
CYCLISTS = "FIETSERS"

# The nine daily climate-grid measures, in reporting order.
MEASURES = [
    "temp_max",
    "temp_min",
    "temp_avg",
    "precip_quantity",
    "humidity_relative",
    "pressure",
    "sun_duration",
    "short_wave_from_sky",
    "evapotrans_ref",
]

# Site registry columns after site_id, in table order.
SITE_COLUMNS = [
    "site_nr",
    "longitude",
    "latitude",
    "name_site",
    "domain",
    "path_nr",
    "district",
    "council",
    "interval",
    "installation_date",
]

DAILY_COLUMNS = ["site_id", "direction", "date", "amount", "direction_name"] + SITE_COLUMNS
GOLD_COLUMNS = DAILY_COLUMNS + ["pixel_id"] + MEASURES

# Earth radius of the spherical Web-Mercator projection (EPSG:3857), metres.
MERCATOR_RADIUS = 6378137.0

# Minimum cleansed rows per district in each model window.
MIN_DISTRICT_ROWS = 500

# Model names written to the comparison table.
LINEAR, RIDGE, POISSON = "Linear_Regression", "Ridge_Regression", "Poisson_Regression"
FOREST, BOOSTING, TRAINING_MEAN = "Random_Forest", "Gradient_Boosting", "Training_Mean"
