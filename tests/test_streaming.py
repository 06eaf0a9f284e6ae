"""Upserts and streams equal the batch build; replays change nothing."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from pedalgrid.operators.daily import build_daily
from pedalgrid.plans import gold
from pedalgrid.sources.tables import CounterTables
from pedalgrid.streaming.store import DailyStore, upsert_files
from pedalgrid.streaming.streams import run_stream
from tests.oracle import normalised


def test_upsert_in_file_order_equals_batch_and_replay_is_idempotent(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    t = CounterTables(spark, root)
    store = DailyStore(spark, f"{scratch}/store", t.sites, t.directions, t.pixels, t.climate)
    files = sorted(r[0] for r in t.readings.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    upsert_files(t.readings, store, half)
    upsert_files(t.readings, store)  # the first half is skipped by the ledger
    want = normalised(gold.gold_query(spark, root).collect())
    assert normalised(store.gold().collect()) == want
    # merging a file again, as after a stop before its ledger entry, changes nothing
    store.merge(t.readings.where(F.col("source_file") == files[-3]))
    assert normalised(store.gold().collect()) == want


def test_stream_of_monthly_files_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    t = CounterTables(spark, root)
    landing = f"{scratch}/landing"
    months = t.readings.where(F.col("source_file").between("data-2024-10.csv", "data-2025-03.csv"))
    months.withColumn("k", F.col("source_file")).repartition("k").write.partitionBy("k").parquet(landing)
    for i, f in enumerate(sorted(glob.glob(f"{landing}/k=*/*.parquet"))):
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    store = DailyStore(spark, f"{scratch}/store", t.sites, t.directions)
    run_stream(spark, f"{landing}/*/*.parquet", store, f"{scratch}/checkpoint")
    want = normalised(build_daily(months, t.sites, t.directions).collect())
    assert normalised(store.daily().collect()) == want
    # a restart finds nothing new and leaves the table as it is
    run_stream(spark, f"{landing}/*/*.parquet", store, f"{scratch}/checkpoint")
    assert normalised(store.daily().collect()) == want
    # neither a stream that starts anew nor merging whole files counts anything twice
    run_stream(spark, f"{landing}/k=data-2024-1*/*.parquet", store, f"{scratch}/another")
    assert normalised(store.daily().collect()) == want
    assert upsert_files(months, store, ["data-2024-12.csv", "data-2025-01.csv"]) == ["data-2024-12.csv", "data-2025-01.csv"]
    assert normalised(store.daily().collect()) == want
    run_stream(spark, f"{landing}/k=data-2024-12*/*.parquet", store, f"{scratch}/third")
    assert normalised(store.daily().collect()) == want


def test_file_in_two_batches_keeps_both_and_replay_changes_nothing(spark, data_dir, scratch):
    t = CounterTables(spark, f"{data_dir}/sf0.001")
    month = t.readings.where("source_file = 'data-2024-06.csv'")
    first_half = F.pmod(F.hash("site_id", "direction", "from"), F.lit(2)) == 0
    parts = month.withColumn("file_path", F.when(first_half, F.lit("first.parquet")).otherwise(F.lit("second.parquet")))
    store = DailyStore(spark, f"{scratch}/store", t.sites, t.directions)
    for path in ("first.parquet", "second.parquet", "first.parquet"):
        store.merge(parts.where(F.col("file_path") == path))
        if path == "second.parquet":
            want = normalised(build_daily(month, t.sites, t.directions).collect())
            assert normalised(store.daily().collect()) == want
    assert normalised(store.daily().collect()) == want
