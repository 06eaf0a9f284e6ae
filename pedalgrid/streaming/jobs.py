"""Upsert jobs over the landed readings, taking (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.sources.published import outputs_folder
from pedalgrid.sources.tables import CounterTables
from pedalgrid.streaming.store import DailyStore, upsert_files


def gold_store(spark: SparkSession, root: str, path: str) -> DailyStore:
    t = CounterTables(spark, root)
    return DailyStore(spark, path, t.sites, t.directions, t.pixels, t.climate)


def gold_upsert_month(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merges every landed monthly file that is new, in name order, into the
    gold store at ``path`` or, by default, beside the other outputs."""
    t = CounterTables(spark, root)
    store = gold_store(spark, root, path or f"{outputs_folder(spark, root)}/gold_store")
    upsert_files(t.readings, store)
    return store.gold()
