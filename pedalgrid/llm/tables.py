"""Reading the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.session import stored

__all__ = ["read_table", "stored"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")
