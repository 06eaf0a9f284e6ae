"""Near-duplicate documents by SimHash fingerprints at a small bit distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm.components import connected_components
from pedalgrid.llm.tables import read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints compared inside one task.  Larger groups are split by further
# bits until they fit, so this bounds memory and never drops a comparison.
GROUP_ROWS = 4096
# Bits are counted in 16 columns of four 16-bit counters, which hold so many hashes.
COUNTED_AT_ONCE = 65_535
SHIFTS = np.arange(16, dtype=np.uint64)
EVERY_16TH_BIT = np.uint64(0x0001_0001_0001_0001)


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 if it has no word.

    ASCII letters count as lower case and words are divided by ASCII white
    space.  A bit is set if more than half of the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    n = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, n)
    ones = np.zeros((4, 16), np.int64)
    for i in range(0, n, COUNTED_AT_ONCE):
        bits = hashes[i : i + COUNTED_AT_ONCE, None] >> SHIFTS & EVERY_16TH_BIT
        ones += bits.sum(axis=0).view(np.uint16).reshape(16, 4).T
    return int(np.packbits(2 * ones.ravel() > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed bigint) of every document."""

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of_text("text").alias("fingerprint"))


def _bit_blocks(known: int, blocks: int) -> list[int]:
    """``known`` extended by each of ``blocks`` shares of the other bits, as signed masks."""
    free = [i for i in range(64) if not known >> i & 1]
    masks = [known | sum(1 << int(i) for i in share) for share in np.array_split(free, blocks)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links_in_groups(
    batches: Iterator[pa.RecordBatch], max_bits: int
) -> Iterator[pa.RecordBatch]:
    """Links that join all fingerprints within ``max_bits`` inside each group.

    Every pair is compared, but a link is only returned between fingerprints
    not yet joined by earlier links, so a dense group returns few links.
    """
    for batch in batches:
        lists = batch.column(0)
        members = lists.flatten()
        # Unsigned, as numpy counts the bits of a negative number's absolute value.
        prints = members.field("fingerprint").to_numpy().view(np.uint64)
        nodes = members.field("node").to_numpy()
        ends = np.repeat(lists.offsets.to_numpy()[1:], lists.value_lengths().to_numpy())
        ends = ends - lists.offsets[0].as_py()
        joined = np.arange(len(nodes))
        left, shift, found = np.arange(len(nodes)), 1, []
        while len(left := left[left + shift < ends[left]]):
            near = np.bitwise_count(prints[left] ^ prints[left + shift]) <= max_bits
            a, b = left[near], left[near] + shift
            new = joined[a] != joined[b]
            a, b = a[new], b[new]
            if len(a):
                found.append((nodes[a], nodes[b]))
                onto = np.arange(len(nodes))
                onto[np.maximum(joined[a], joined[b])] = np.minimum(joined[a], joined[b])
                while not np.array_equal(onto, onto[onto]):
                    onto = onto[onto]
                joined = onto[joined]
            shift += 1
        if found:
            src, dst = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints within ``max_bits``.

    ``prints`` has distinct ``fingerprint`` values, each with a ``node``
    number.  Two fingerprints that differ in at most d bits agree on one of
    d + 1 blocks, so only those with an equal block are compared.  A group too
    large for one task is divided again by d + 1 blocks of its remaining bits,
    which by the same argument loses no pair; as fingerprints are distinct,
    groups become small at the latest when few bits remain.
    """
    known, rows, links = [0], prints.select("fingerprint", "node", F.lit(0).cast("long").alias("mask")), None
    while True:
        finer = {m: _bit_blocks(m % (1 << 64), max_bits + 1) for m in known}
        masks = F.create_map(*(F.lit(x) for m, to in finer.items() for x in (m, to)))
        rows = rows.select("fingerprint", "node", F.explode(masks[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask")))
        large = stored(rows.groupBy("mask", "block").count().where(F.col("count") > GROUP_ROWS), "large_blocks")
        split = bool(large.head(1))
        small = rows.join(large, ["mask", "block"], "left_anti") if split else rows
        found = (
            small.groupBy("mask", "block")
            .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
            .where(F.size("members") > 1)
            .select("members")
            .mapInArrow(lambda batches: _links_in_groups(batches, max_bits), "src long, dst long")
        )
        links = found if links is None else links.unionByName(found)
        if not split:
            return links
        rows = stored(rows.join(large, ["mask", "block"], "left_semi"), "large_block_rows")
        known = sorted({m for to in finer.values() for m in to})


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest document id reachable over links.
    Only ``doc_id`` and ``text`` are read.  A null or blank text has
    fingerprint 0, so all of those are linked.  Repeated rows return one row
    each.  A row without an id gets its group's ``component_id``, or null if
    no row of the same fingerprint has an id.  An empty table returns no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = fingerprint_links(nodes.where("node is not null"), max_bits)
    groups = nodes.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicate_groups(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
