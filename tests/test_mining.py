"""PCA, k-means, isolation forest, LOWESS and exact quantiles."""

from __future__ import annotations

import numpy as np
import pytest
from pedalgrid.operators.smoothing import lowess, lowess_fit


def _lowess_reference(x, y, frac=2 / 3, iters=3):
    """Direct transcription of the smoothing rules, one point at a time."""
    n = len(x)
    k = int(np.floor(n * frac))
    r = np.ones(n)

    def once(r):
        out = np.zeros(n)
        for i in range(n):
            dist = np.abs(x - x[i])
            h = np.sort(dist)[k - 1]
            w = r * ((dist == 0) if h == 0 else np.clip(1 - (dist / h) ** 3, 0, None) ** 3 * (dist < h))
            W = np.diag(w)
            A = np.c_[np.ones(n), x]
            if np.ptp(x[w > 0]) == 0:
                out[i] = (w @ y) / w.sum()
            else:
                b = np.linalg.solve(A.T @ W @ A, A.T @ W @ y)
                out[i] = b[0] + b[1] * x[i]
        return out

    fit = once(r)
    for _ in range(iters):
        e = y - fit
        m = np.median(np.abs(e))
        if m == 0:
            break
        r = np.where(np.abs(e / (6 * m)) < 1, (1 - (e / (6 * m)) ** 2) ** 2, 0)
        fit = once(r)
    return fit


def test_lowess_matches_direct_rules():
    rng = np.random.default_rng(5)
    x = np.round(rng.uniform(-5, 30, 80), 1)
    x[:10] = 3.0  # tied x values
    y = 100 + 5 * x + rng.normal(0, 10, 80)
    y[3] = 900  # an outlier the robust passes down-weight
    assert np.allclose(lowess_fit(x, y), _lowess_reference(x, y), atol=1e-8)
    assert np.allclose(lowess_fit(x, y, iters=0), _lowess_reference(x, y, iters=0), atol=1e-8)


def test_lowess_per_group(spark):
    import datetime as dt
    rows = [("A" if i % 2 else "B", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i % 7), float(i))
            for i in range(40)]
    df = spark.createDataFrame(rows, "district string, date date, temp_max double, amount double")
    out = lowess(df).collect()
    assert len(out) == 40 and {r.district for r in out} == {"A", "B"}
