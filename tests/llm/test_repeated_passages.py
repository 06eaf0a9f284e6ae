"""Passage removal against a plain search for every repeated string."""

import random
from collections import Counter

import pytest

from pedalgrid.llm import repeated_passages
from pedalgrid.llm.repeated_passages import suffix_ranks, without_passages


def plain(texts: list[bytes], size: int) -> list[bytes]:
    times = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    kept = []
    for t in texts:
        gone = {j for i in range(len(t) - size + 1) if times[t[i : i + size]] > 1 for j in range(i, i + size)}
        kept.append(bytes(c for j, c in enumerate(t) if j not in gone))
    return kept


def plain_after_first(docs: dict[tuple, bytes], size: int) -> dict[tuple, bytes]:
    seen, kept = set(), {}
    for key, t in docs.items():
        gone = set()
        for i in range(len(t) - size + 1):
            if t[i : i + size] in seen:
                gone.update(range(i, i + size))
            seen.add(t[i : i + size])
        kept[key] = bytes(c for j, c in enumerate(t) if j not in gone)
    return kept


@pytest.mark.parametrize("at_once", [4096, 1])
def test_removed_bytes_equal_plain_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeated_passages, "COMPARED_AT_ONCE", at_once)
    rng = random.Random(9)
    word = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [word(rng.randint(40, 120)) for _ in range(6)]
    texts = [word(rng.randint(0, 60)) + rng.choice(shared)[rng.randint(0, 9) :] + word(rng.randint(0, 60)) + rng.choice(shared) for _ in range(60)]
    texts += ["", None, "ab" * 60, texts[0], "x" * 47, "x" * 48, "y" * 49, word(48)]
    docs = [(i, t, "other") for i, t in enumerate(texts)] + [(None, texts[1], "other"), (3, texts[3], "other")]
    df = spark.createDataFrame(docs, "doc_id long, text string, spans string").repartition(3)
    found = without_passages(df, 48, keep_first=False).collect()
    data = [(t or "").encode() for _, t, _ in docs]
    expected = Counter((d[0], len(b), k) for d, b, k in zip(docs, data, plain(data, 48)))
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == expected
    for r in found:
        assert sum(s.end - s.first for s in r.spans) == r.n_bytes - len(r.kept)

    # A null id comes first; rows that repeat id and text are one text.
    ordered = {d[:2]: (d[1] or "").encode() for d in sorted(docs, key=lambda d: -1 if d[0] is None else d[0])}
    first_kept = plain_after_first(ordered, 48)
    found = without_passages(df, 48).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == Counter((d[0], first_kept[d[:2]]) for d in docs)


def test_suffix_ranks_are_the_order_of_suffixes():
    data = bytes(random.Random(4).choices(b"ab\xff", k=500))
    strings = [data[i : i + 37] for i in range(len(data) - 36)]
    order = {s: i for i, s in enumerate(sorted(set(strings)))}
    assert suffix_ranks(data, 37).tolist() == [order[s] for s in strings]


def test_empty_table(spark):
    assert without_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
