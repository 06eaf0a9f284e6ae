"""Row numbers over a table sorted across the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.session import stored

# monotonically_increasing_id keeps the partition above this many bits of the place in it.
PLACE_BITS = 33


def numbered(rows: DataFrame, order: list, name: str = "row_number") -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2, ... in the order of the columns ``order``.

    Rows are sorted in ranges, one per task, and a range starts where the rows
    before it end.  Rows equal in all of ``order`` are numbered as they stand
    in the input, so that any number of them spreads over several ranges.  A
    column called ``name`` is replaced.  An empty table stays empty.
    """
    order = [*order, "_input_row"]
    ranges = rows.withColumn("_input_row", F.monotonically_increasing_id()).repartitionByRange(*order)
    ranges = ranges.sortWithinPartitions(*order).drop("_input_row", name)
    ranges = stored(ranges.withColumn("_place", F.monotonically_increasing_id()), "sorted")
    ranges = ranges.withColumn("_range", F.shiftrightunsigned("_place", PLACE_BITS))
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_rows"))
    # One row per range, so this window and the broadcast are as small as the number of tasks.
    earlier = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    starts = sizes.select("_range", earlier.alias("_start"))
    place = F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)
    return (
        ranges.join(F.broadcast(starts), "_range")
        .withColumn(name, F.col("_start") + place)
        .drop("_range", "_place", "_start")
    )
