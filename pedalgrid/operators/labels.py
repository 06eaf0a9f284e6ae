"""Reports over labelled rows: cluster means, flag counts, top anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions.numeric import anomaly_label


def cluster_summary(labelled: DataFrame) -> DataFrame:
    """Mean amount and row count per cluster label, highest mean first.

    ``rows`` counts every row of the label, also rows whose amount is null.
    """
    return (
        labelled.groupBy("cluster_label")
        .agg(F.avg("amount").alias("avg_cyclists"), F.count("*").alias("rows"))
        .orderBy(F.desc_nulls_last("avg_cyclists"), "cluster_label")
    )


def cluster_report(labelled: DataFrame) -> DataFrame:
    """Mean amount, rows and flagged rows per cluster label, highest mean first."""
    return (
        labelled.groupBy("cluster_label")
        .agg(
            F.avg("amount").alias("avg_cyclists"),
            F.count("*").alias("rows"),
            F.count_if(F.col("anomaly_flag") == -1).alias("anomalies"),
        )
        .orderBy(F.desc_nulls_last("avg_cyclists"), "cluster_label")
    )


def anomaly_counts(labelled: DataFrame) -> DataFrame:
    """Rows per anomaly flag value, largest first, with the flag's label."""
    return (
        labelled.groupBy("anomaly_flag")
        .agg(F.count("*").alias("rows"))
        .select("anomaly_flag", anomaly_label(F.col("anomaly_flag")).alias("anomaly_label"), "rows")
        .orderBy(F.desc("rows"), "anomaly_flag")
    )


def top_anomalies(labelled: DataFrame, measure: str = "temp_max", k: int = 25) -> DataFrame:
    """The k flagged rows with the largest amount, ties by key ascending.

    Spark takes the top k per task before merging, so only k rows per task
    move, however many rows are flagged.
    """
    flagged = labelled.where(F.col("anomaly_flag") == -1)
    top = flagged.orderBy(F.desc("amount"), "site_id", "direction", "date").limit(k)
    return top.select(
        "site_id", "direction", "date", "name_site", "council", "amount",
        F.col(measure).alias("weather_value"), "cluster_label",
        anomaly_label(F.col("anomaly_flag")).alias("anomaly_label"),
    ).orderBy(F.desc("amount"), "site_id", "direction", "date")
