"""Draw documents that resemble a target corpus, by importance resampling.

Words and short phrases are hashed into buckets.  A bucket gains what its share
of the target exceeds its share of the documents (as a logarithm); the weight of
a document is the sum of its gains.  Noise from a hash of the id turns the
highest scores into a random draw by weight, without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm.tables import read_table, stored
from pedalgrid.operators.ranking import numbered

BUCKETS = 10_000
LONGEST = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
# So many keys around the cutoff are sorted on the driver; more are narrowed down first.
FEW_KEYS = 2_000
KEY = ["high", "id", "row"]
# Letters of ASCII become lower case; what is neither a letter, a digit nor beyond ASCII parts words.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to 3 words, repeats included."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    hashes = found = list(map(crc32, words))
    # The checksum of a run goes on from that of the run without its last word.
    following = [b" " + w for w in words]
    for length in range(1, LONGEST):
        hashes = list(map(crc32, following[length:], hashes))
        found = found + hashes
    return len(words), np.array(found, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text)[1], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    parts = texts.select("text").mapInPandas(count, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of target share over source share, both smoothed by one, rounded down."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs], np.int64)


def _noise(seed: int) -> Column:
    """Gumbel noise from a hash of the document id, times 1000 and rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def scored_documents(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = [(n, len(b), gains[b].sum()) for n, b in map(feature_buckets, texts)]
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    weighed = docs.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")
    return weighed.withColumn("score", F.col("weight") + _noise(seed))


def _behind(pivot: tuple) -> Column:
    """Whether a key comes after ``pivot``."""
    return F.struct(*KEY) > F.struct(*(F.lit(v).cast("long").alias(c) for c, v in zip(KEY, pivot)))


def _medians(keys: DataFrame, pivot: tuple) -> pd.DataFrame:
    """Per task, number and median of the keys up to ``pivot`` and of those behind it."""

    def halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = list(batches)
        if batches:
            for _, half in pd.concat(batches).sort_values(KEY).groupby("behind"):
                yield half.iloc[[(len(half) - 1) // 2]].assign(n=len(half))

    schema = "high long, id long, row long, behind boolean, n long"
    return keys.select(*KEY, _behind(pivot).alias("behind")).mapInPandas(halves, schema).toPandas()


def cutoff_key(keys: DataFrame, wanted: int) -> tuple:
    """The key at place ``wanted`` (from 1) of the distinct keys in ``keys``.

    Every task names the median of its remaining keys.  The median of these,
    weighted by the keys they stand for, has at least a quarter of the remaining
    keys on either side, so every pass rules out a quarter or more for certain.
    """
    pivot, stored_keys = (np.iinfo(np.int64).max,) * len(KEY), None
    while True:
        medians = _medians(keys, pivot)
        behind = medians["behind"].astype(bool)
        before = int(medians.loc[~behind, "n"].sum())
        if wanted <= before:
            keys, medians = keys.where(~_behind(pivot)), medians[~behind]
        else:
            keys, medians, wanted = keys.where(_behind(pivot)), medians[behind], wanted - before
        remaining = int(medians["n"].sum())
        if remaining <= FEW_KEYS:
            return tuple(sorted(map(tuple, keys.select(*KEY).collect()))[wanted - 1])
        stored_keys = stored_keys or remaining
        if remaining * 4 < stored_keys:  # keeps what all passes read together in proportion to the input
            keys, stored_keys = stored(keys.select(*KEY), "keys"), remaining
        medians = medians.sort_values(KEY)
        middle = medians.iloc[int(np.searchsorted(medians["n"].cumsum(), remaining / 2))]
        pivot = tuple(int(middle[c]) for c in KEY)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``rank`` counts the drawn documents from the highest score on, ties by the
    smaller id; it is null for the others.  Drawn are ``percent`` of those with
    ``least_words`` words or more, rounded down.  ``target`` has a column
    ``text``.  A null text has no words.  A missing id is hashed as an empty
    one and comes last in ties.  Repeated rows are drawn one by one.  An
    empty table gives no rows, an empty target is one that favours nothing.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = scored_documents(docs, gains, seed).withColumn("row", F.monotonically_increasing_id())
    scored = scored.withColumns(
        {"high": -F.col("score"), "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max).cast("long"))}
    )
    scored = stored(scored, "scored")
    eligible = F.col("n_words") >= least_words
    wanted = scored.where(eligible).count() * percent // 100
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = cutoff_key(scored.where(eligible), wanted)
    drawn = eligible & ~_behind(last)
    winners = numbered(scored.where(drawn), KEY).withColumn("rank", F.col("row_number") + 1)
    others = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return winners.select(*columns, "rank").unionByName(others.select(*columns, "rank"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents weighed against the benchmark texts, with the rank of those drawn."""
    found = resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
