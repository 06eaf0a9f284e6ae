"""Clean readings against their reference SQL, and nothing lost on the way."""

from __future__ import annotations

import pytest

from pedalgrid.plans.clean import CLEAN_READINGS_SQL, clean_readings
from pedalgrid.sources.published import published
from tests.oracle import assert_matches_sql, duck


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_clean_readings_match_sql_and_others_have_a_reason(spark, data_dir, scratch, dataset):
    root = f"{data_dir}/{dataset}"
    assert_matches_sql(clean_readings(spark, root, scratch), CLEAN_READINGS_SQL, root)
    reasons = {r.reason: r["count"] for r in published(spark, f"{scratch}/unusable_readings").groupBy("reason").count().collect()}
    usable = "direction IS NOT NULL AND amount >= 0 AND NOT isnan(amount)"
    rows = duck(root).execute(f"SELECT count(*) FROM counter_readings WHERE ({usable}) IS NOT TRUE").fetchone()[0]
    assert sum(reasons.values()) == rows > 0 and set(reasons) <= {"no direction", "no amount", "negative amount"}
