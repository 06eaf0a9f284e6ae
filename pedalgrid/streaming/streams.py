"""Structured Streaming of monthly counter files into the stored tables.

The landing folder receives one file per month.  The stream reads at most
one new file per micro-batch; ``foreachBatch`` merges it into a
``DailyStore``.  Progress lives in the stream's checkpoint folder, and the
store knows each physical file, so neither a restart after a stop nor a new
checkpoint counts any file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.sources import schemas
from pedalgrid.streaming.store import FILE_PATH, DailyStore


def counter_stream(spark: SparkSession, landing: str, fmt: str = "parquet") -> DataFrame:
    """Monthly files as a stream, one file per micro-batch.

    Parquet files carry ``source_file``; raw CSV files get it from the file
    name.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", 1)
    if fmt == "parquet":
        df = reader.schema(schemas.COUNTER_TABLE).parquet(landing)
        return df.withColumn(FILE_PATH, F.col("_metadata.file_path"))
    df = reader.schema(schemas.COUNTER_CSV).option("header", False).csv(landing)
    return df.withColumns({"source_file": F.col("_metadata.file_name"), FILE_PATH: F.col("_metadata.file_path")})


def run_stream(spark: SparkSession, landing: str, store: DailyStore, checkpoint: str,
               fmt: str = "parquet", until_done: bool = True):
    """Starts the stream; with ``until_done`` it processes every file that
    has landed and stops (``availableNow``), otherwise it keeps running."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    writer = counter_stream(spark, landing, fmt).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint
    )
    if until_done:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()
