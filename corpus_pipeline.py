"""From raw documents to packed training sequences, one stored stage after the other.

Each stage takes (spark, docs, root), where ``docs`` is all that the stage
before kept and ``root`` the folder of the input tables.  All but the last
return the columns of ``documents`` and ``row_id``, which the first stage gives
to every row: ids of documents can be missing or stand twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm.contamination import contaminated_documents
from pedalgrid.llm.language import UNKNOWN, held_out, identify_languages, train_language_model
from pedalgrid.llm.near_duplicates import near_duplicate_groups
from pedalgrid.llm.packing import pack_documents
from pedalgrid.llm.repeated_lines import repeated_lines, without_lines
from pedalgrid.llm.tables import read_table, stored
from pedalgrid.llm.tokenizing import tokenizer_path


def by_row(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` with ``row_id`` as their id."""
    return docs.select(F.col("row_id").alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Number the rows and drop those without a recognisable language: null, blank or without a letter."""
    model = train_language_model(docs.where(~held_out()))
    docs = docs.withColumn("row_id", F.monotonically_increasing_id())
    return identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that stand in an earlier place, and documents that had no other text."""
    # Ordered by document id, so that the copy in the lowest one stays.
    rows = docs.select(F.struct("doc_id", "row_id").alias("doc_id"), "text")
    cut = without_lines(docs, repeated_lines(rows).select("doc_id.row_id", "repeated"), "row_id")
    return cut.where(F.length(F.trim("text")) > 0).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, one without an id only if none has any."""
    groups = near_duplicate_groups(by_row(docs)).select(F.col("doc_id").alias("row_id"), "component_id")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_id")
    kept = docs.select("row_id", "doc_id").join(groups, "row_id").groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(kept.select("first.row_id"), "row_id", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = contaminated_documents(by_row(docs), read_table(spark, root, "benchmark"))
    found = found.select(F.col("doc_id").alias("row_id")).distinct()
    return docs.join(stored(found, "contaminated"), "row_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in training sequences."""
    packed = pack_documents(by_row(docs), tokenizer_path("byte_bpe_50k.json")).withColumnRenamed("doc_id", "row_id")
    return docs.select("row_id", "doc_id").join(packed, "row_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result before the next one reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
