"""Published tables: replacement, running readers and broken runs."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pedalgrid.sources.published import publish, published, published_or


def test_a_reader_keeps_its_table_while_the_next_one_is_published(spark, scratch):
    path = f"{scratch}/t"
    with pytest.raises(FileNotFoundError):
        published(spark, path)
    first = publish(spark.range(5), path)
    second = publish(spark.range(3), path)
    assert published_or(spark, path, lambda: pytest.fail("stored already")).count() == 3
    assert published_or(spark, f"{scratch}/u", lambda: publish(spark.range(2), f"{scratch}/u")).count() == 2
    assert (first.count(), second.count(), published(spark, path).count()) == (5, 3, 3)
    publish(spark.range(0), path)
    assert published(spark, path).count() == 0


def test_a_run_that_breaks_off_leaves_the_earlier_table(spark, scratch):
    path = f"{scratch}/t"
    publish(spark.range(5), path)
    broken = spark.range(100).select(F.when(F.col("id") > 90, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        publish(broken, path)
    assert published(spark, path).count() == 5
    assert publish(spark.range(2), path).count() == 2


def test_headed_text_tables_keep_types_blanks_and_partitions(spark, scratch):
    rows = spark.createDataFrame([(1, " a, ", None, "x"), (2, "é", 0.1, "y")], "id long, `name of` string, v double, part string")
    back = publish(rows, f"{scratch}/t", "csv", ["part"])
    assert back.schema.simpleString() == rows.schema.simpleString()
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_packed_text_tables_hold_the_same_rows_on_less_disk(spark, scratch):
    rows = spark.range(20_000).select("id", F.lit(" Brug, noord ").alias("place"), (F.col("id") % 2).alias("part"))
    sizes = {}
    for packed in (False, True):
        path = f"{scratch}/{packed}"
        back = publish(rows, path, "csv", ["part"], packed=packed)
        assert back.exceptAll(rows).isEmpty() and back.count() == 20_000
        sizes[packed] = sum(f.stat().st_size for f in Path(path).rglob("part-*") if f.is_file())
    assert sizes[True] < sizes[False] / 4
