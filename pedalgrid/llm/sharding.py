"""Reproducible shuffle of documents into shards of equal row counts.

A Feistel network permutes the row numbers, so the new place of a row follows
from its number, the number of rows and a seed; nothing is drawn or sorted at
random.  Place p is slot p div n of shard p mod n.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm.tables import read_table
from pedalgrid.operators.ranking import numbered

SHARDS = 8
SEED = 42
ROUNDS = 4


def _feistel(number: Column, width: int, height: int, seed: int) -> Column:
    """A permutation of the numbers below ``width * height``.

    The number is a cell of a grid; its row and column are shifted in turns by a hash of the other.
    """
    row, column = ((number - number % height) / height).cast("long"), number % height
    for i in range(0, ROUNDS, 2):
        row = (row + F.pmod(F.xxhash64(column, F.lit(seed), F.lit(i)), F.lit(width))) % width
        column = (column + F.pmod(F.xxhash64(row, F.lit(seed), F.lit(i + 1)), F.lit(height))) % height
    return row * height + column


def shuffled_place(rows: DataFrame, number: str, total: int, seed: int = SEED) -> DataFrame:
    """``rows`` with ``place``, a permutation of the numbers 0 to ``total`` - 1 in column ``number``.

    The grid has fewer than sqrt(total) cells too many.  A number that lands on
    one of them walks on through the permutation until it is back in range.  It
    meets each surplus cell once at most, so that many steps are always enough,
    and so few numbers walk at all that the walks cost no more than the first step.
    """
    width = max(1, math.isqrt(max(0, total - 1)) + 1)
    height = max(1, -(-total // width))
    rows = rows.withColumn("place", _feistel(F.col(number), width, height, seed))
    surplus = width * height - total
    if not total or not surplus:
        return rows

    def step(place: Column, _: Column) -> Column:
        return F.when(place < total, place).otherwise(_feistel(place, width, height, seed))

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(surplus)), F.col("place"), step)
    return rows.withColumn("place", F.when(F.col("place") < total, F.col("place")).otherwise(walked))


def shard_rows(rows: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2, ... in each shard).

    Shards differ by one row at most.  Rows are numbered in the order of the
    columns ``order`` first, so the result depends neither on files nor on
    partitions; rows equal in all of them (nulls included) take each other's
    places.  Columns called ``shard``, ``slot``, ``place`` or ``row_number`` are
    replaced.  An empty table stays empty.
    """
    rows = numbered(rows.drop("shard", "slot", "place"), order)
    placed = shuffled_place(rows, "row_number", rows.count(), seed)
    place = F.col("place")
    return placed.select(
        *[c for c in rows.columns if c != "row_number"],
        (place % shards).cast("int").alias("shard"),
        ((place - place % shards) / shards).cast("long").alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write whole documents as Parquet, one folder per shard, files in the order of their slots."""
    placed = shard_rows(docs, ["doc_id", "text"], shards, seed)
    placed = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    placed.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_rows(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
