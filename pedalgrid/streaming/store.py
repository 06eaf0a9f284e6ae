"""A daily (and optionally gold) table kept current file by file.

Each monthly file contributes *partial* daily sums, stored under
``partials/`` partitioned by the day's month, the file name and the part of
the file.  A part is the physical file that a stream found, or the whole
monthly file.  Merging a part overwrites exactly its own partitions there, so
merging it again, also from a stream that starts anew, changes nothing.  Once
a file was merged as a whole, its other parts no longer count.  The months a
file touched are then recomputed from all partials of those months and
overwritten in ``daily/`` (and ``gold/``), again partition by partition.  A
ledger records whole files so a rerun skips them; because every write replaces
whole partitions, a stop between the writes and the ledger entry is repaired by
merging the file again.  Late readings simply land in an earlier month's
partitions.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.config import CYCLISTS, DAILY_COLUMNS, END_DATE, GOLD_COLUMNS, START_DATE
from pedalgrid.operators.daily import join_directions, join_sites, readings_in_range
from pedalgrid.functions.numeric import nan_to_null
from pedalgrid.operators.spatial import site_cell_map
from pedalgrid.operators.weather_join import attach_pixel, join_weather
from pedalgrid.session import cut_lineage
from pedalgrid.sources.weather import climate_in_range

log = logging.getLogger(__name__)

MONTH = "year_month"
PART = "file_part"
WHOLE = "whole"
# Where a batch of readings names the physical file of each row.
FILE_PATH = "file_path"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def _overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


class DailyStore:
    """Stored partial sums, daily totals and (with weather inputs) gold."""

    def __init__(self, spark: SparkSession, path: str, sites: DataFrame, directions: DataFrame,
                 pixels: DataFrame | None = None, climate: DataFrame | None = None,
                 start=START_DATE, end=END_DATE, kind: str = CYCLISTS):
        self.spark, self.path = spark, path.rstrip("/")
        self.sites, self.directions = sites, directions
        self.start, self.end, self.kind = start, end, kind
        self.with_gold = pixels is not None and climate is not None
        if self.with_gold:
            self.cells = cut_lineage(site_cell_map(sites, pixels))
            self.climate = climate_in_range(climate, start, end)

    @property
    def partials_path(self) -> str:
        return f"{self.path}/partials"

    @property
    def daily_path(self) -> str:
        return f"{self.path}/daily"

    @property
    def gold_path(self) -> str:
        return f"{self.path}/gold"

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/ledger"

    def merged_files(self) -> set[str]:
        """Names of the monthly files that were merged as a whole."""
        if not _exists(self.spark, self.ledger_path):
            return set()
        return {r[0] for r in self.spark.read.parquet(self.ledger_path).select("source_file").distinct().collect()}

    def merge(self, readings: DataFrame) -> list[str]:
        """Merges a batch of readings; returns the months it touched.

        The batch holds whole monthly files, unless its column ``file_path``
        names the physical file of each row: then it holds whole physical files.
        """
        whole = FILE_PATH not in readings.columns
        part = F.lit(WHOLE) if whole else F.sha1(FILE_PATH)
        rows = readings_in_range(readings, self.start, self.end, self.kind).withColumn(PART, part)
        partial = rows.groupBy("source_file", PART, "site_id", "direction", F.to_date("from").alias("date")).agg(
            F.coalesce(F.sum(nan_to_null(F.col("amount"))), F.lit(0.0)).alias("amount")
        )
        partial = cut_lineage(partial.withColumn(MONTH, F.date_format("date", "yyyy-MM")))
        files = {r[0] for r in readings.select("source_file").distinct().collect()} if whole else set()
        months = sorted(r[0] for r in partial.select(MONTH).distinct().collect())
        if months:
            _overwrite_partitions(partial, self.partials_path, [MONTH, "source_file", PART])
            self._refresh(months, self.merged_files() | files)
        self.record(sorted(files))
        return months

    def record(self, files: list[str]) -> None:
        """Appends whole monthly files to the ledger."""
        if files:
            ledger = self.spark.createDataFrame([(f,) for f in files], "source_file string")
            ledger.write.mode("append").parquet(self.ledger_path)

    def _refresh(self, months: list[str], whole_files: set[str]) -> None:
        """Recomputes the given months; of ``whole_files`` only the whole counts, not its parts."""
        counts = (F.col(PART) == WHOLE) | ~F.col("source_file").isin(sorted(whole_files))
        parts = self.spark.read.parquet(self.partials_path).where(F.col(MONTH).isin(months) & counts)
        totals = parts.groupBy("site_id", "direction", "date").agg(F.sum("amount").alias("amount"))
        daily = join_sites(join_directions(totals, self.directions), self.sites).select(*DAILY_COLUMNS)
        daily = cut_lineage(daily.withColumn(MONTH, F.date_format("date", "yyyy-MM")))
        _overwrite_partitions(daily, self.daily_path, [MONTH])
        if self.with_gold:
            # The range of days lets Parquet skip the weather of all other months.
            weather = self.climate.where(
                F.col("day").between(F.to_date(F.lit(f"{months[0]}-01")), F.last_day(F.lit(f"{months[-1]}-01")))
            )
            gold = join_weather(attach_pixel(daily.drop(MONTH), self.cells), weather, self.cells)
            gold = gold.select(*GOLD_COLUMNS).withColumn(MONTH, F.date_format("date", "yyyy-MM"))
            _overwrite_partitions(gold, self.gold_path, [MONTH])

    def daily(self) -> DataFrame:
        return self.spark.read.parquet(self.daily_path).select(*DAILY_COLUMNS)

    def gold(self) -> DataFrame:
        return self.spark.read.parquet(self.gold_path).select(*GOLD_COLUMNS)


def upsert_files(readings: DataFrame, store: DailyStore, files: list[str] | None = None) -> list[str]:
    """Merges monthly files into the store in file-name order, one batch per
    file, skipping files the ledger already lists.  Returns the merged files."""
    if files is None:
        files = [r[0] for r in readings.select("source_file").distinct().collect()]
    done = store.merged_files()
    # One aggregation finds the files holding any reading the store keeps;
    # the others change no total, so they are only entered in the ledger.
    useful = {
        r[0]
        for r in readings_in_range(readings, store.start, store.end, store.kind)
        .select("source_file").distinct().collect()
    }
    todo = [f for f in sorted(files) if f not in done]
    store.record([f for f in todo if f not in useful])
    for f in todo:
        if f in useful:
            store.merge(readings.where(F.col("source_file") == F.lit(f)))
    return todo
