"""The clean readings table and the readings set aside, taking (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.operators import clean
from pedalgrid.sources.published import outputs_folder, publish
from pedalgrid.sources.tables import CounterTables


def clean_readings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publishes unusable readings with their reason, then the clean readings; returns the latter."""
    readings = CounterTables(spark, root).readings
    out_dir = out_dir or outputs_folder(spark, root)
    publish(clean.with_reason(readings).where("reason is not null"), f"{out_dir}/unusable_readings")
    return publish(clean.clean_readings(readings), f"{out_dir}/clean_readings")


# Reference SQL (DuckDB dialect) over the landed tables.
CLEAN_READINGS_SQL = """
SELECT site_id, direction, type, "from", "to", amount, source_file
FROM counter_readings
WHERE direction IS NOT NULL AND amount >= 0 AND NOT isnan(amount)
QUALIFY row_number() OVER (
  PARTITION BY site_id, direction, type, "from" ORDER BY source_file DESC, amount DESC, "to" DESC NULLS LAST) = 1"""
