"""Model coefficients as a table, and predictions from that table alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.config import POISSON
from pedalgrid.operators.features import DOW_FEATURES, FEATURES, SCALED, WEEKDAYS

INTERCEPT = "(Intercept)"


def coefficient_rows(fitted: DataFrame, training: DataFrame) -> DataFrame:
    """One row per district, model and feature: coefficient, center and scale.

    ``fitted`` holds one row per district and model, ``training`` the means and
    deviations that the features were standardised with.  The prediction is
    intercept + sum of coefficient * (value - center) / scale, or its exponential
    for the Poisson model, whose intercept is null if it predicts 0.
    """

    def entry(feature: str, coefficient: Column, center: Column = F.lit(0.0), scale: Column = F.lit(1.0)) -> Column:
        return F.struct(
            F.lit(feature).alias("feature"), coefficient.alias("coefficient"), center.alias("center"), scale.alias("scale")
        )

    entries = [entry(INTERCEPT, F.col("b0"))]
    entries += [entry(f, F.col("b")[i]) for i, f in enumerate(DOW_FEATURES)]
    for i, c in enumerate(SCALED, len(DOW_FEATURES)):
        scale = F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}"))
        entries.append(entry(f"z_{c}", F.col("b")[i], F.col(f"m_{c}"), scale))
    return fitted.join(training, "district").select(
        F.col("district").alias("District"), F.col("model").alias("Model"), F.inline(F.array(*entries))
    )


def _by_feature(coefficients: DataFrame, model: str) -> DataFrame:
    """One row per district with a map from feature to its coefficient, center and scale."""
    entry = F.struct("feature", F.struct("coefficient", "center", "scale"))
    rows = coefficients.where(F.col("Model") == model).groupBy(F.col("District").alias("district"))
    return rows.agg(F.map_from_entries(F.collect_list(entry)).alias("fit"))


def predict_amounts(rows: DataFrame, coefficients: DataFrame, model: str) -> DataFrame:
    """Cleansed rows of the districts that ``coefficients`` holds, with ``predicted``."""
    values = {f"dow_{d}": (F.col("day_of_week") == d).cast("double") for d in WEEKDAYS}
    values |= {f"z_{c}": F.col(c).cast("double") for c in SCALED}
    predicted = F.col("fit")[INTERCEPT]["coefficient"]
    for feature in FEATURES:
        fit = F.col("fit")[feature]
        predicted = predicted + fit["coefficient"] * (values[feature] - fit["center"]) / fit["scale"]
    if model == POISSON:
        predicted = F.coalesce(F.exp(predicted), F.lit(0.0))
    return rows.join(_by_feature(coefficients, model), "district").withColumn("predicted", predicted).drop("fit")
