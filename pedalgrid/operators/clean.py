"""One reading per measured interval, and the reasons why others are unusable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions.numeric import present
from pedalgrid.sources.schemas import COUNTER_TABLE

READING = ["site_id", "direction", "type", "from"]


def with_reason(readings: DataFrame) -> DataFrame:
    """Adds ``reason``, null for usable readings."""
    reason = (
        F.when(F.isnull("direction"), "no direction")
        .when(~present(F.col("amount")), "no amount")
        .when(F.col("amount") < 0, "negative amount")
    )
    return readings.withColumn("reason", reason)


def clean_readings(readings: DataFrame) -> DataFrame:
    """Each usable reading once, as the last file delivered it.

    Within a file the largest amount counts, then the latest end.
    """
    usable = with_reason(readings).where(F.isnull("reason"))
    last = usable.groupBy(*READING).agg(F.max(F.struct("source_file", "amount", "to")).alias("last"))
    return last.select(*READING, "last.*").select(*COUNTER_TABLE.names)
