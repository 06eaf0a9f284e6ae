"""Complete, estimated and average days against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from pedalgrid.operators.daily_series import complete_days, fill_missing_days
from pedalgrid.plans import daily_series
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["fill_missing_days", "annual_daily_average"])
def test_matches_reference_sql(spark, data_dir, dataset, name):
    root = f"{data_dir}/{dataset}"
    found = getattr(daily_series, name)(spark, root)
    assert_matches_sql(found, getattr(daily_series, name.upper() + "_SQL"), root)


def _hourly(spark, day, hours, amount):
    """Made-up readings of one counter, one per clock hour."""
    rows = [(1, "1", "FIETSERS", dt.datetime(2024, 5, day, hour), amount) for hour in hours]
    return spark.createDataFrame(rows, "site_id long, direction string, type string, from timestamp_ntz, amount double")


def test_readings_are_summed_per_day_before_they_are_shuffled(spark):
    readings = _hourly(spark, 1, [*range(20), 3], 2.0).union(_hourly(spark, 2, [*range(19), 3], 2.0)).union(_hourly(spark, 2, [22], None))
    days = complete_days(readings)
    assert [(r.date.day, r.amount) for r in days.collect()] == [(1, 42.0)]
    plan = complete_days(readings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_hours_without_an_amount_leave_a_day_to_be_estimated(spark):
    readings = _hourly(spark, 1, range(24), 1.0).union(_hourly(spark, 2, range(19), 1.0)).union(_hourly(spark, 2, range(19, 24), float("nan")))
    sites = spark.createDataFrame([(1, "North")], "site_id long, district string")
    filled = fill_missing_days(readings.union(_hourly(spark, 3, range(24), 3.0)), sites).orderBy("date").collect()
    assert [(r.amount, r.estimated) for r in filled] == [(24.0, False), (None, True), (72.0, False)]
