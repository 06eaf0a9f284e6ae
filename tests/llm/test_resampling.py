"""Importance resampling against a plain recomputation on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from pedalgrid.llm import resampling

SCHEMA = "doc_id long, text string, weight string"
ODD = [None, "", " \n", "Ünï-CÖDÉ x2 ... Y", "same words " * 30_000]


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain(docs, target):
    source, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in docs], target))
    s_all, t_all = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, n, len(found), weight, score, None])
    eligible = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(eligible[: len(eligible) * 5 // 100], 1):
        row[5] = rank
    return rows


@pytest.mark.parametrize("few", [2_000, 3])
def test_resample_equals_plain_recomputation(spark, monkeypatch, few):
    monkeypatch.setattr(resampling, "FEW_KEYS", few)  # 3: the cutoff is found by medians alone
    rng = random.Random(few)
    texts = [" ".join(f"W{rng.randrange(400)}" for _ in range(rng.randint(1, 60))) for _ in range(500)] + ODD
    docs, target = list(enumerate(texts)), [*texts[:9], None, "w1 w2 w3"]
    table = spark.createDataFrame([(*d, "x") for d in docs], SCHEMA).repartition(7)
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(list, found.collect())) == plain(docs, target)


def test_cutoff_among_many_equal_scores(spark, monkeypatch):
    monkeypatch.setattr(resampling, "FEW_KEYS", 2)
    rng = random.Random(5)
    keys = [(rng.choice([-3, 0, 0, 0, 8]), rng.randrange(20), i) for i in range(400)]
    table = spark.createDataFrame(keys, "high long, id long, row long").repartition(5)
    for wanted in (1, 2, 199, 400):
        assert resampling.cutoff_key(table, wanted) == sorted(keys)[wanted - 1]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "one two " * 10, "x") for i in [None, None, 7, 7] * 10], SCHEMA)
    none = spark.createDataFrame([], SCHEMA)
    ranks = [(r.rank, r.score) for r in resampling.resample(docs, none).collect()]
    assert len(ranks) == 40 and sorted(r for r, _ in ranks if r) == [1, 2]
    assert {s for r, s in ranks if r} == {max(s for _, s in ranks)}
    assert resampling.resample(none, docs).collect() == []
