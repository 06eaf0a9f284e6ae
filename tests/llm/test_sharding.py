"""Sharding: equal counts, gapless slots and the same places however the rows are stored."""

from collections import defaultdict

import pytest

from pedalgrid.llm import sharding

SCHEMA = "doc_id long, text string, shard string"


@pytest.mark.parametrize("total", [1, 2, 3, 10, 37, 1000])
def test_places_are_a_permutation(spark, total):
    places = [r.place for r in sharding.shuffled_place(spark.range(total), "id", total).orderBy("id").collect()]
    assert sorted(places) == list(range(total))
    assert total < 30 or places != sorted(places)


def test_another_seed_gives_another_order(spark):
    first, second = (
        [r.place for r in sharding.shuffled_place(spark.range(100), "id", 100, seed).orderBy("id").collect()] for seed in (1, 2)
    )
    assert first != second


def test_shards_are_even_gapless_and_independent_of_partitions(spark):
    rows = [(i, f"text {i}", "old") for i in range(203)] + [(None, None, None)] * 90 + [(5, "text 5", "old")] * 4
    results = []
    for parts in (1, 7):
        found = sharding.shard_rows(spark.createDataFrame(rows, SCHEMA).repartition(parts), ["doc_id", "text"], 8)
        results.append(sorted(map(repr, found.collect())))
        slots = defaultdict(list)
        for r in found.collect():
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert sorted(len(s) for s in slots.values()) == [37] * 7 + [38]
    assert results[0] == results[1]


def test_more_shards_than_rows_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, "a", ""), (2, "b", "")], SCHEMA)
    assert sorted(r.slot for r in sharding.shard_rows(rows, ["doc_id"], 8).collect()) == [0, 0]
    assert sharding.shard_rows(rows.where("doc_id > 9"), ["doc_id"]).collect() == []


def test_written_shards_hold_every_document_in_order_of_slots(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", None) for i in range(50)], SCHEMA)
    sharding.write_shards(docs, f"{tmp_path}/shards", 3)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(r.text for r in back.collect()) == sorted(f"text {i}" for i in range(50))
    assert {r.shard: r["count"] for r in back.groupBy("shard").count().collect()} == {0: 17, 1: 17, 2: 16}


def test_sizes_and_checksums_of_whole_texts(spark, tmp_path):
    docs = spark.createDataFrame([(1, "é", None), (2, None, None), (3, "123456789", None)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(sharding.document_shards(spark, str(tmp_path)).collect())
    assert [(r.doc_id, r.size, r.law, r.grown_shard) for r in rows] == [(1, 3, "rows", None), (2, 1, "rows", None), (3, 10, "rows", None)]
    assert [r.text_crc32 for r in rows][1:] == [0, 0xCBF43926]
