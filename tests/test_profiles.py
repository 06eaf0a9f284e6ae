"""Counter reports against their reference SQL."""

from __future__ import annotations

import pytest

from pedalgrid.plans import profiles
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["hourly_profile", "counter_outages", "year_over_year"])
def test_matches_reference_sql(spark, data_dir, dataset, name):
    root = f"{data_dir}/{dataset}"
    assert_matches_sql(getattr(profiles, name)(spark, root), getattr(profiles, name.upper() + "_SQL"), root)
