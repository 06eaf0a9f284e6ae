"""Rows fit for modelling and profiling, and the district gate of the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.config import MEASURES, MIN_DISTRICT_ROWS, TEST_END, TEST_START, TRAIN_END, TRAIN_START
from pedalgrid.functions.calendar import day_name, is_weekend
from pedalgrid.functions.numeric import present

CLEANSED_COLUMNS = (
    ["site_id", "direction", "date", "amount", "district", "name_site", "council"]
    + MEASURES
    + ["month", "day_of_week", "is_weekend"]
)


def available_measures(df: DataFrame, wanted: list[str] | None = None, required: bool = True) -> list[str]:
    """The wanted measures that exist in ``df``, in the wanted order.

    Models need at least one; reports tolerate none.
    """
    found = [m for m in (wanted or MEASURES) if m in df.columns]
    if required and not found:
        raise ValueError("no weather measure found in the table")
    return found


def cleanse(gold: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Drops rows missing amount, date, district or any measure (NaN counts as
    missing), then rows with a negative amount; adds month, day_of_week and
    is_weekend.  Repeated rows stay."""
    measures = available_measures(gold, measures)
    cond = present(F.col("amount")) & F.col("date").isNotNull() & F.col("district").isNotNull()
    for m in measures:
        cond = cond & present(F.col(m))
    kept = gold.where(cond & (F.col("amount") >= 0))
    return kept.withColumns(
        {
            "month": F.month("date"),
            "day_of_week": day_name(F.col("date")),
            "is_weekend": is_weekend(F.col("date")),
        }
    )


def with_split(df: DataFrame) -> DataFrame:
    """Adds ``split``: 'train' for the training year, 'test' for the test
    year, null otherwise."""
    d = F.col("date")
    return df.withColumn(
        "split",
        F.when(d.between(F.lit(TRAIN_START), F.lit(TRAIN_END)), F.lit("train")).when(
            d.between(F.lit(TEST_START), F.lit(TEST_END)), F.lit("test")
        ),
    )


def eligible_districts(cleansed: DataFrame, min_rows: int = MIN_DISTRICT_ROWS) -> DataFrame:
    """Districts with at least ``min_rows`` rows in each model window."""
    split = with_split(cleansed)
    counts = split.groupBy("district").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    return counts.where((F.col("train_rows") >= min_rows) & (F.col("test_rows") >= min_rows))
