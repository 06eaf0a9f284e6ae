"""Tables that a job replaces as a whole while others read them.

A published table keeps two copies, ``a`` and ``b``, and a log of the runs that
finished.  A run writes the copy that the log does not name and then adds its
line to the log, so a reader gets either the old table or the new one, and a
run that breaks off changes nothing.  The replaced copy stays whole until the
run after the next one begins.  One job writes a table at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalgrid.session import shared_dir

# Blanks at the edges of a value are part of it; Spark's default strips them.
# Times keep their microseconds.
CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# Text of readings packs to about a tenth.  A packed file is read by one task, so none holds more rows than this.
PACKED_CSV = {"compression": "gzip", "maxRecordsPerFile": 2_000_000}
LOG_SCHEMA = "run long, copy string, format string, columns string, written timestamp"


def outputs_folder(spark: SparkSession, root: str) -> str:
    """Where jobs over the tables under ``root`` publish their outputs unless told otherwise.

    It is the same for every run, so that a later run replaces what an earlier
    one stored and other jobs find it.
    """
    return f"{shared_dir(spark)}/pedalgrid/outputs-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def _last_run(spark: SparkSession, path: str):
    """The newest line of the log, or None if nothing was published at ``path``."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.desc("run")).first()


def published(spark: SparkSession, path: str) -> DataFrame:
    """The table last published at ``path``; an error if there is none."""
    run = _last_run(spark, path)
    if run is None:
        raise FileNotFoundError(f"no published table at {path}")
    schema = StructType.fromDDL(run["columns"])
    options = CSV_OPTIONS if run["format"] == "csv" else {}
    return spark.read.format(run["format"]).schema(schema).options(**options).load(f"{path}/{run['copy']}").select(*schema.names)


def published_or(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table last published at ``path``; ``make`` publishes it first if there is none."""
    return make() if _last_run(spark, path) is None else published(spark, path)


def publish(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None, packed: bool = False
) -> DataFrame:
    """Replaces the table at ``path`` by ``df`` and returns the stored rows.

    ``fmt`` is ``parquet`` or ``csv``, the latter with a header.  ``packed``
    stores the text files of a large table with gzip.
    """
    spark = df.sparkSession
    last = _last_run(spark, path)
    run, copy = (1, "a") if last is None else (last["run"] + 1, "b" if last["copy"] == "a" else "a")
    writer = df.write.format(fmt).mode("overwrite").options(**(CSV_OPTIONS if fmt == "csv" else {}))
    if packed:
        writer = writer.options(**PACKED_CSV)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path}/{copy}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    line = spark.createDataFrame([(run, copy, fmt, columns)], "run long, copy string, format string, columns string")
    line.coalesce(1).withColumn("written", F.current_timestamp()).write.mode("append").json(f"{path}/log")
    return published(spark, path)
