"""Stored coefficients give the published scores again and predict new days."""

from __future__ import annotations

import numpy as np
import pytest

from pedalgrid.config import MEASURES
from pedalgrid.operators.cleanse import cleanse
from pedalgrid.plans import forecasts
from pedalgrid.plans.gold import build_gold, gold_query
from pedalgrid.sources.tables import CounterTables

MODELS = ["Linear_Regression", "Ridge_Regression", "Poisson_Regression"]


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("outputs"))
    return out_dir, forecasts.district_model_coefficients(spark, f"{data_dir}/sf0.01", out_dir).cache()


def test_new_days_match_numpy_and_fit_nothing(spark, data_dir, stored, monkeypatch):
    monkeypatch.setattr(forecasts, "fitted_coefficients", lambda *_: pytest.fail("fitted again"))
    root, (out_dir, table) = f"{data_dir}/sf0.01", stored
    coefficients = {}
    for r in table.collect():
        coefficients.setdefault((r.District, r.Model), {})[r.feature] = (r.coefficient, r.center, r.scale)
    days = cleanse(build_gold(CounterTables(spark, root), "2026-01-01", "2026-01-31")).toPandas()
    for model in MODELS:
        want = []
        for row in days.to_dict("records"):
            fit = coefficients.get((row["district"], model))
            if fit:
                values = {f"z_{c}": row[c] for c in [*MEASURES, "is_weekend", "month"]} | {f"dow_{row['day_of_week']}": 1}
                eta = fit["(Intercept)"][0]
                eta += sum(b * (values.get(f, 0) - m) / s for f, (b, m, s) in fit.items() if f != "(Intercept)")
                want.append((row["site_id"], row["direction"], row["date"], row["amount"], np.exp(eta) if "Poisson" in model else eta))
        found = forecasts.predict_new_days(spark, root, model=model, out_dir=out_dir).collect()
        found = [(r.site_id, r.direction, r.date, r.amount, r.predicted) for r in found]
        assert len(found) == len(want) > 0
        for a, b in zip(sorted(found), sorted(want)):
            assert a[:4] == b[:4] and a[4] == pytest.approx(b[4])
    assert forecasts.predict_new_days(spark, root, "2031-01-01", "2031-01-31", out_dir=out_dir).collect() == []
