"""Robust LOWESS trend (Cleveland, 1979) of daily totals, one series per group.

The daily series are built by a distributed aggregation.  A series has at
most one point per calendar day, so its length is bounded by the calendar
and not by the data volume; each series is smoothed in one Arrow batch,
with the series of different groups spread over the cluster.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The smoother runs in Python workers; ship this module's code with the task
# so that workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lowess_fit(x: np.ndarray, y: np.ndarray, frac: float = 2.0 / 3.0, iters: int = 3) -> np.ndarray:
    """Fitted values of a robust locally weighted linear regression.

    For each point the window holds its k = floor(frac * n) nearest x (itself
    included); weights are tricube in distance / h, h the k-th nearest
    distance (all points at x_i weigh fully when h = 0), multiplied by the
    robustness weights.  Then ``iters`` times the robustness weights become
    bisquare in e / (6 m), m the median absolute residual (stop when m = 0).
    """
    n = len(x)
    if n == 0:
        return np.zeros(0)
    k = max(1, min(n, int(np.floor(n * frac))))
    d = np.abs(x[None, :] - x[:, None])
    h = np.sort(d, axis=1)[:, k - 1]
    r = np.ones(n)
    fitted = y.astype(float).copy()

    def fit(r):
        out = np.empty(n)
        for i in range(n):
            if h[i] > 0:
                u = d[i] / h[i]
                w = np.where(u < 1, (1 - u**3) ** 3, 0.0) * r
            else:
                w = np.where(d[i] == 0, 1.0, 0.0) * r
            sw = w.sum()
            if sw <= 0:
                out[i] = fitted[i]
                continue
            mx, my = (w @ x) / sw, (w @ y) / sw
            sxx = w @ ((x - mx) ** 2)
            if sxx > 0:
                beta = (w @ ((x - mx) * (y - my))) / sxx
                out[i] = my + beta * (x[i] - mx)
            else:
                out[i] = my
        return out

    fitted = fit(r)
    for _ in range(iters):
        e = y - fitted
        m = np.median(np.abs(e))
        if m == 0:
            break
        u = e / (6 * m)
        r = np.where(np.abs(u) < 1, (1 - u**2) ** 2, 0.0)
        fitted = fit(r)
    return fitted


def daily_series(rows: DataFrame, by: str = "district", measure: str = "temp_max") -> DataFrame:
    """Per group and date: x the mean measure, y the total amount, over rows
    that have the measure and a group."""
    kept = rows.where(F.col(by).isNotNull() & F.col(measure).isNotNull())
    return kept.groupBy(by, "date").agg(F.avg(measure).alias("x"), F.sum("amount").alias("y"))


def lowess(rows: DataFrame, by: str = "district", measure: str = "temp_max",
           frac: float = 2.0 / 3.0, iters: int = 3) -> DataFrame:
    """One row per group and date: the point and its LOWESS fit."""
    series = daily_series(rows, by, measure)

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["x", "date"]).reset_index(drop=True)
        pdf["fitted"] = lowess_fit(pdf["x"].to_numpy(float), pdf["y"].to_numpy(float), frac, iters)
        return pdf

    schema = f"{by} string, date date, x double, y double, fitted double"
    return series.groupBy(by).applyInPandas(smooth, schema)
