"""Reports: DuckDB oracle on the landed tables and a hand-worked gold table."""

from __future__ import annotations

import datetime as dt

import pytest

from pedalgrid.config import GOLD_COLUMNS, MEASURES
from pedalgrid.operators import reports as R
from pedalgrid.plans import reports as P
from tests.oracle import assert_matches_sql

NAMES = [
    "report_rows", "kpis", "kpis_per_district", "daily_traffic", "station_totals", "weather_impact",
    "monthly_totals", "weekday_totals", "day_type_means", "daily_weather", "weather_correlations",
    "rain_bin_summary", "rain_bins_per_district", "filter_options", "date_bounds", "top_directions",
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, dataset, name):
    root = f"{data_dir}/{dataset}"
    assert_matches_sql(getattr(P, name)(spark, root), getattr(P, name.upper() + "_SQL"), root)


@pytest.fixture()
def hand_gold(spark):
    """Six site-days; 2024-01-05 is a Friday, site 3 has no coordinates."""
    d = dt.date
    rows = [
        (1, "IN", d(2024, 1, 5), 10.0, 8.0, 0.0, 4.0, 51.0, "S1"),
        (1, "OUT", d(2024, 1, 5), 0.0, 8.0, 0.0, 4.0, 51.0, "S1"),
        (2, "IN", d(2024, 1, 5), 20.0, 6.0, 2.0, 4.1, 51.0, "S2"),
        (3, "IN", d(2024, 1, 5), 7.0, None, None, None, None, "S3"),
        (1, "IN", d(2024, 1, 6), 5.0, 4.0, 0.0, 4.0, 51.0, "S1"),
        (2, "IN", d(2024, 1, 7), 2.0, 2.0, 10.0, 4.1, 51.0, "S2"),
    ]
    full = []
    for site, direction, day, amount, tmax, rain, lon, lat, name in rows:
        rec = dict.fromkeys(GOLD_COLUMNS)
        rec.update(site_id=site, direction=direction, date=day, amount=amount, longitude=lon,
                   latitude=lat, name_site=name, district="D", council="C", direction_name=direction)
        for i, m in enumerate(MEASURES):
            rec[m] = None if tmax is None else (tmax if m == "temp_max" else rain if m == "precip_quantity" else 1.0 + i)
        full.append(tuple(rec[c] for c in GOLD_COLUMNS))
    schema = ("site_id long, direction string, date date, amount double, direction_name string, "
              "site_nr long, longitude double, latitude double, name_site string, domain string, "
              "path_nr string, district string, council string, interval int, installation_date date, "
              "pixel_id long, " + ", ".join(f"{m} double" for m in MEASURES))
    return spark.createDataFrame(full, schema)


def test_hand_worked_reports(hand_gold):
    rows = R.report_rows(hand_gold)
    k = R.kpis(rows).first()
    assert (k.total_cyclists, k.stations, k.days) == (44, 3, 3)
    assert k.avg_temp_max == pytest.approx(5.6) and k.avg_precip == pytest.approx(2.4)
    assert {r.date.day: r.amount for r in R.daily_traffic(rows).collect()} == {5: 37, 6: 5, 7: 2}
    impact = {r.date.day: (r.amount, r.weather_value) for r in R.weather_impact(rows).collect()}
    assert impact[5][0] == 30 and impact[5][1] == pytest.approx(22 / 3)
    assert impact[6] == (5, 4) and impact[7] == (2, 2)
    means = {r.day_type: r.amount for r in R.day_type_means(rows).collect()}
    assert means == {"Weekday": 9.25, "Weekend": 3.5}
    corr = {r.weather_variable: r.correlation_with_cyclists for r in R.weather_correlations(rows).collect()}
    assert corr["precip_quantity"] == pytest.approx(-0.515288, abs=1e-6)
    assert corr["temp_max"] == pytest.approx(0.954490, abs=1e-6)
    assert "temp_min" not in corr  # constant measure: undefined, left out
    bins = [(r.rain_bin, r.days, r.avg_daily_cyclists) for r in R.rain_bin_summary(rows).collect()]
    assert bins == [("0 mm", 1, 5.0), ("0-1 mm", 1, 37.0), ("1-5 mm", 0, None),
                    ("5-10 mm", 1, 2.0), ("10+ mm", 0, None)]


def test_empty_selection_keeps_shapes(hand_gold):
    rows = R.report_rows(hand_gold, district="nowhere")
    k = R.kpis(rows).first()
    assert (k.total_cyclists, k.stations, k.days, k.avg_temp_max) == (0, 0, 0, None)
    assert [r.days for r in R.rain_bin_summary(rows).collect()] == [0] * 5
    assert R.weather_impact(rows).count() == 0
    assert R.date_bounds(rows).first() == (None, None)


def test_filters_are_exact_and_cascade(hand_gold):
    rows = R.report_rows(hand_gold, station="S1", day_type="Weekday", start="2024-01-05", end="2024-01-05")
    assert rows.count() == 2
    opts = R.filter_options(R.report_rows(hand_gold), district="D", council="c").collect()
    assert {(o.level, o.value) for o in opts} == {("district", "D"), ("council", "C")}
