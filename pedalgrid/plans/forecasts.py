"""Stored coefficients of the district models, and predictions of new days from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.config import MIN_DISTRICT_ROWS, RIDGE
from pedalgrid.operators.cleanse import CLEANSED_COLUMNS, cleanse, eligible_districts
from pedalgrid.operators.features import design_matrix, model_rows, training_stats
from pedalgrid.operators.forecasts import coefficient_rows, predict_amounts
from pedalgrid.operators.regression import coefficient_table, exact_models
from pedalgrid.plans.gold import build_gold, gold_query
from pedalgrid.session import cut_lineage
from pedalgrid.sources.published import outputs_folder, publish, published_or
from pedalgrid.sources.tables import CounterTables


def fitted_coefficients(cleansed: DataFrame, min_rows: int = MIN_DISTRICT_ROWS) -> DataFrame:
    """Coefficients of the linear, ridge and Poisson model of every eligible district."""
    rows = cut_lineage(cleansed.select(*CLEANSED_COLUMNS))
    districts = cut_lineage(eligible_districts(rows, min_rows))
    fitted = exact_models(cut_lineage(design_matrix(rows, districts)))
    return coefficient_rows(coefficient_table(rows.sparkSession, fitted), training_stats(model_rows(rows, districts)))


def district_model_coefficients(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fits the models and publishes their coefficients; returns the stored table."""
    coefficients = fitted_coefficients(cleanse(gold_query(spark, root)))
    return publish(coefficients, f"{out_dir or outputs_folder(spark, root)}/coefficients")


def predict_new_days(
    spark: SparkSession, root: str, start="2026-01-01", end="2026-01-31", model: str = RIDGE, out_dir: str | None = None
) -> DataFrame:
    """Counted and predicted cyclists of the days from ``start`` to ``end``.

    The stored coefficients are used as they are; models are fitted only if
    none have ever been stored.
    """
    out_dir = out_dir or outputs_folder(spark, root)
    coefficients = published_or(
        spark, f"{out_dir}/coefficients", lambda: district_model_coefficients(spark, root, out_dir)
    )
    rows = cleanse(build_gold(CounterTables(spark, root), start, end))
    return predict_amounts(rows, coefficients, model).select(
        "site_id", "direction", "date", "district", "amount", "predicted"
    )
