"""Gold build: DuckDB oracle, row and total invariants, written checkpoints."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pedalgrid.config import GOLD_COLUMNS
from pedalgrid.plans import gold
from pedalgrid.sources.published import published
from pedalgrid.sources.tables import CounterTables
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (gold.daily_query, gold.DAILY_SQL),
        (gold.gold_query, gold.GOLD_SQL),
        (gold.nearest_pixel_query, gold.NEAREST_PIXEL_SQL),
        (gold.nearest_pixel_all_ties_query, gold.NEAREST_PIXEL_ALL_TIES_SQL),
    ],
)
def test_matches_reference_sql(spark, data_dir, dataset, query, sql):
    root = f"{data_dir}/{dataset}"
    assert_matches_sql(query(spark, root), sql, root)


def test_gold_keeps_daily_rows_and_total_without_weather_repeats(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    daily = gold.daily_query(spark, root)
    g = gold.gold_query(spark, root)
    d = daily.agg(F.count("*"), F.sum("amount")).first()
    k = g.dropDuplicates(["site_id", "direction", "date"]).agg(F.count("*"), F.sum("amount")).first()
    assert (d[0], d[1]) == (k[0], k[1])
    assert g.columns == GOLD_COLUMNS


def test_run_gold_build_publishes_daily_and_gold(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    t = CounterTables(spark, root)
    out = gold.run_gold_build(t, scratch)
    assert published(spark, f"{scratch}/daily").count() == gold.daily_query(spark, root).count()
    first = out.count()
    assert first == gold.gold_query(spark, root).count()
    # rerunning replaces the earlier tables instead of appending
    assert gold.run_gold_build(t, scratch).count() == published(spark, f"{scratch}/gold").count() == first


def test_range_with_counter_files_but_no_weather_fails(spark, data_dir, scratch):
    t = CounterTables(spark, f"{data_dir}/sf0.001")
    with pytest.raises(ValueError):
        gold.run_gold_build(t, scratch, start="2020-01-01", end="2020-12-31")
