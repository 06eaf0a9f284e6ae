"""Growth of single counters that weather and calendar don't explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.operators.cleanse import CLEANSED_COLUMNS, eligible_districts
from pedalgrid.operators.daily_series import COUNTER
from pedalgrid.operators.features import design_matrix
from pedalgrid.operators.regression import predict, ridge_coefficients
from pedalgrid.session import cut_lineage

MIN_COUNTER_ROWS = 100


def weather_adjusted_growth(
    cleansed: DataFrame, complete: DataFrame, sites: DataFrame, min_rows: int = MIN_COUNTER_ROWS
) -> DataFrame:
    """What each counter counted in 2025 against what its own model of 2024 expects of that year's days.

    Only the days in ``complete`` (site, direction, date) count, and only
    counters with ``min_rows`` rows in both years.  The models are those of the
    districts, with one district per counter.  ``change_pct`` is null if
    nothing is expected.
    """
    rows = cleansed.select(*CLEANSED_COLUMNS).join(complete, [*COUNTER, "date"], "left_semi")
    rows = cut_lineage(rows.withColumn("district", F.struct(*COUNTER)))
    counters = cut_lineage(eligible_districts(rows, min_rows))
    design = cut_lineage(design_matrix(rows, counters))
    expected = predict(design.where("split = 'test'"), ridge_coefficients(design))
    sums = expected.groupBy("district").agg(F.sum("label").alias("counted"), F.sum("prediction").alias("expected"))
    change = F.when(F.col("expected") > 0, 100 * (F.col("counted") - F.col("expected")) / F.col("expected"))
    found = counters.join(sums, "district").select(
        "district.*", F.col("train_rows").alias("rows_2024"), F.col("test_rows").alias("rows_2025"), "counted", "expected"
    )
    return found.join(sites.select("site_id", "name_site", "district"), "site_id", "left").select(
        *COUNTER, "name_site", "district", "rows_2024", "rows_2025", "counted", "expected", change.alias("change_pct")
    )
