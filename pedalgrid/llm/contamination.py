"""Benchmark passages in documents, by fingerprints of item-sized windows.

Everything here is a DataFrame expression, so all work stays in the JVM.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm.tables import read_table, stored

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# Fingerprint bits in which a window may differ from an item, and blocks of the index.
MAX_BITS = 23
BLOCKS = 8
# Item shingles that are broadcast at a time; more are looked up in several passes.
BROADCAST_SHINGLES = 1_000_000


def _words() -> Column:
    return F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")


def _shingles(step: int = 1) -> Column:
    """Hashes of the shingles that begin at every ``step``-th word of ``words``."""
    last = F.size("words") - SHINGLE_WORDS
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step)))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(SHINGLE_WORDS))))


def _numbered(shingles: str) -> Column:
    """``shingles`` with repeats told apart, so that set operations count them all."""
    ordered = F.array_sort(shingles)
    return F.transform(ordered, lambda x, i: F.xxhash64(x, i - F.array_position(ordered, x)))


def _most_different(size: int, least: float) -> int:
    """Shingles of a window that can differ from an item of the same size at this similarity."""
    return size - math.ceil(2 * size * least / (1 + least) - 1e-9)


def _sampling_step(sizes: list[int], least: float) -> int:
    """The widest step at which every similar window still holds a shingle of its item."""
    return min(size // (_most_different(size, least) + 1) for size in sizes)


def with_fingerprint(table: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the SimHash ``fingerprint`` of ``shingles``; two bits are counted in one number."""
    counted = table.select(*keys, F.explode("shingles").alias("h")).groupBy(*keys).agg(
        F.count("*").alias("total"),
        *(F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(0x1_0000_0001))).alias(f"bits{k}") for k in range(32)),
    )
    bits = []
    for k in range(32):
        for high in (0, 32):
            ones = F.shiftrightunsigned(f"bits{k}", high).bitwiseAND(F.lit(0xFFFF_FFFF))
            bit = 1 << k + high
            bits.append(F.when(2 * ones > F.col("total"), F.lit(bit - (1 << 64) if bit >> 63 else bit)).otherwise(F.lit(0)))
    return counted.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def _block(i: int) -> Column:
    width = 64 // BLOCKS
    return F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit((1 << width) - 1)).cast("int")


def _index_keys(max_bits: int) -> Column:
    """Blocks of an item's fingerprint with up to as many changed bits as one of them must allow."""
    width = 64 // BLOCKS
    changes = [sum(1 << b for b in some) for k in range(max_bits // BLOCKS + 1) for some in combinations(range(width), k)]
    return F.array(*(F.struct(F.lit(i).alias("block"), _block(i).bitwiseXOR(F.lit(c)).alias("bits")) for i in range(BLOCKS) for c in changes))


def _shared_shingles(docs: DataFrame, items: DataFrame, step: int) -> DataFrame:
    """``doc_id``, ``place`` and ``h`` of the sampled document shingles that items have too."""
    wanted = stored(items.select(F.explode("shingles").alias("h")).distinct(), "item_shingles")
    parts = 1 + wanted.count() // BROADCAST_SHINGLES
    sampled = docs.select("doc_id", _words().alias("words")).select("doc_id", F.posexplode(_shingles(step)).alias("place", "h"))
    found = [
        sampled.join(F.broadcast(wanted.where(F.pmod("h", F.lit(parts)) == part)), "h") for part in range(parts)
    ]
    return reduce(DataFrame.unionByName, found).select("doc_id", (F.col("place") * step).alias("place"), "h")


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SIMILARITY, max_bits: int = MAX_BITS
) -> DataFrame:
    """Documents with a passage nearly equal to a benchmark item.

    Returns ``doc_id``, ``item_id``, ``similarity``, ``first_word`` and
    ``n_words`` of the most similar window.  Texts are compared as lower-case
    words without punctuation.  A window as long as the item matches if their
    fingerprints differ in at most ``max_bits`` bits and their shared five-word
    shingles, repeats counted, are at least the share ``least`` of all.  Only
    windows that hold enough sampled shingles of an item are looked at, which
    no similar window can lack.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``.  Items under five words (null and empty ones too) are too
    short to prove anything and match nothing; documents under five words
    match nothing.  Equal items are each reported.  Repeated rows of a
    document count once.
    """
    items = stored(
        benchmark.select("item_id", _words().alias("words")).select("item_id", _shingles().alias("shingles"))
        .where("shingles is not null").withColumn("n", F.size("shingles")),
        "benchmark_items",
    )
    sizes = [r.n for r in items.select("n").distinct().collect()]
    if not sizes:
        return docs.limit(0).join(benchmark.select("item_id").limit(0)).select(
            "doc_id", "item_id", F.lit(0.0).alias("similarity"), F.lit(0).alias("first_word"), F.lit(0).alias("n_words")
        )
    step = _sampling_step(sizes, least)
    needed = F.create_map(*(F.lit(x) for n in sizes for x in (n, n // step - _most_different(n, least))))
    shared = stored(_shared_shingles(docs, items, step), "shared_shingles").distinct()
    item_shingles = items.select("item_id", "n", F.explode(F.array_distinct("shingles")).alias("h"))
    starts = F.sequence(F.greatest(F.col("place") - F.col("n") + 1, F.lit(0)), F.col("place"))
    windows = (
        shared.join(item_shingles, "h")
        .select("doc_id", "item_id", "n", F.explode(starts).alias("start"))
        .groupBy("doc_id", "item_id", "n", "start")
        .count()
        .where(F.col("count") >= needed[F.col("n")])
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("n", "start")).alias("windows"))
    )
    windows = stored(windows, "window_places")
    # The ids alone are small enough to be broadcast far longer than the windows.
    found = stored(windows.select("doc_id"), "documents_with_windows")
    texts = docs.join(found, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    cut = (
        texts.select("doc_id", _words().alias("words")).select("doc_id", _shingles().alias("all"))
        .join(windows, "doc_id")
        .select("doc_id", "all", F.explode("windows").alias("w"))
        .where(F.col("w.start") + F.col("w.n") <= F.size("all"))
        .select("doc_id", "w.n", "w.start", F.slice("all", F.col("w.start") + 1, F.col("w.n")).alias("shingles"))
    )
    cut = stored(cut, "windows")
    key = ["doc_id", "n", "start"]
    item_prints = with_fingerprint(items, ["item_id", "n"]).withColumnRenamed("fingerprint", "item_print")
    index = item_prints.withColumn("fingerprint", F.col("item_print")).select(
        "item_id", "n", "item_print", F.explode(_index_keys(max_bits)).alias("k")
    )
    probes = with_fingerprint(cut, key).select(
        *key, "fingerprint", F.explode(F.array(*(F.struct(F.lit(i).alias("block"), _block(i).alias("bits")) for i in range(BLOCKS)))).alias("k")
    )
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= max_bits
    candidates = probes.join(index, ["n", "k"]).where(near).select(*key, "item_id").distinct()
    common = F.size(F.array_intersect("window_set", "item_set"))
    similarity = common / (2 * F.col("n") - common)
    return (
        candidates.join(cut.select(*key, _numbered("shingles").alias("window_set")), key)
        .join(items.select("item_id", "n", _numbered("shingles").alias("item_set")), ["item_id", "n"])
        .select("doc_id", "item_id", "n", "start", similarity.alias("similarity"))
        .where(F.col("similarity") >= least)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"), "n")).alias("best"))
        .select(
            "doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"),
            (F.col("best.n") + SHINGLE_WORDS - 1).alias("n_words"),
        )
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
