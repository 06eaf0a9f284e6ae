"""Long passages that stand more than once in the corpus, to the byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm.tables import read_table, stored

PASSAGE_BYTES = 400
# Length of the strings that anchor a passage, a power of two.
ANCHOR_BYTES = 32
# Different surroundings of one anchor that a task puts in a suffix array; with
# more of them every string is counted by Spark instead.
COMPARED_AT_ONCE = 4096
# Bytes of text looked at together.
PART_BYTES = 1 << 22

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * _FACTOR) ^ (b + (a >> np.uint64(32)))
    return (x ^ (x >> np.uint64(29))) * _FACTOR


def string_hashes(data: bytes, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes that begin at each place."""
    found, size = np.frombuffer(data, np.uint8).astype(np.uint64) + _FACTOR, 1
    while 2 * size <= length:
        found, size = _mixed(found[:-size], found[size:]), 2 * size
    return found if size == length else _mixed(found[: size - length], found[length - size :])


def anchored_runs(data: bytes, passage: int) -> Iterator[tuple[int, int, int]]:
    """First start, number of starts and anchor of the passages that share an anchor.

    A passage is anchored at its least string of ``ANCHOR_BYTES`` by hash, the
    first one if several are equal, so equal passages have equal anchors.
    """
    for begin in range(0, len(data) - passage + 1, PART_BYTES):
        part = data[begin : begin + PART_BYTES + passage - 1]
        anchors = string_hashes(part, ANCHOR_BYTES)
        place = np.arange(len(anchors), dtype=np.uint64)
        least, size, inside = anchors >> np.uint64(24) << np.uint64(24) | place, 1, passage - ANCHOR_BYTES + 1
        while 2 * size <= inside:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < inside:
            least = np.minimum(least[: size - inside], least[inside - size :])
        at = (least & np.uint64(0xFF_FFFF)).astype(np.int64)
        firsts = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
        sizes = np.diff(np.append(firsts, len(at)))
        yield from zip((firsts + begin).tolist(), sizes.tolist(), anchors[at[firsts]].view(np.int64).tolist())


def suffix_ranks(data: bytes, length: int) -> np.ndarray:
    """The place of each suffix in suffix order, looking at its first ``length`` bytes (4 or more).

    Equal strings, and only those, have equal ranks.  Ranks of longer strings
    come from the ranks of their two halves, which may overlap.
    """
    fours = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), 4)
    ranks, size = np.ascontiguousarray(fours).view(">u4").ravel().astype(np.uint64), 4
    while size < length:
        step = min(size, length - size)
        halves = ranks[:-step] << np.uint64(32) | ranks[step:]
        ranks, size = np.unique(halves, return_inverse=True)[1].astype(np.uint64), size + step
    return ranks


def previous_factors(ranks: np.ndarray) -> np.ndarray:
    """The nearest earlier place with the same rank, or -1.

    Suffixes of equal rank are put in the order of their places.  The previous
    smaller place in suffix order is then the neighbour before, and a next
    smaller place never has the same rank, so the longest previous factor
    reaches the ranked length exactly if that neighbour has the same rank.
    """
    order = np.argsort(ranks, kind="stable")
    same = np.flatnonzero(ranks[order[1:]] == ranks[order[:-1]])
    previous = np.full(len(ranks), -1)
    previous[order[same + 1]] = order[same]
    return previous


def _with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key`` for each text of each id, which also tells rows without an id apart."""
    text = F.coalesce("text", F.lit(""))
    key = F.struct("doc_id", F.xxhash64(text).alias("hash"), F.octet_length(text).alias("size"))
    return docs.select("doc_id", text.alias("text"), key.alias("key"))


def _whole_groups(lists: pa.ListArray) -> Iterator[pa.StructArray]:
    """The members of ``lists``, several groups at a time, up to about ``PART_BYTES`` of text."""
    sizes = pc.binary_length(lists.flatten().field("text")).to_numpy()
    ends = np.cumsum(np.append(0, sizes))[lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()]
    cuts = np.flatnonzero(np.diff(ends // PART_BYTES)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(lists)]):
        yield lists.slice(a, b - a).flatten()


def _repeats(batches: Iterator[pa.RecordBatch], passage: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Runs of passage starts that a suffix array of their group finds elsewhere in it."""
    for batch in batches:
        for members in _whole_groups(batch.column(0)):
            texts = members.field("text").to_pylist()
            starts = np.array([len(t) - passage + 1 for t in texts])
            owner = np.repeat(np.arange(len(texts)), starts)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
            ranks = suffix_ranks(b"".join(texts), passage)[np.arange(len(owner)) + owner * (passage - 1)]
            previous = previous_factors(ranks)
            again = previous >= 0
            if not keep_first:
                again[previous[again]] = True
            goes_on = again[1:] & again[:-1] & (owner[1:] == owner[:-1])
            first = np.flatnonzero(again & ~np.append(False, goes_on))
            last = np.flatnonzero(again & ~np.append(goes_on, False))
            chosen = members.take(pa.array(owner[first]))
            at = chosen.field("first").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [chosen.field("key"), pa.array(at + inside[first]), pa.array(at + inside[last] + 1)], ["key", "first", "end"]
            )


def repeated_passages(docs: DataFrame, passage: int = PASSAGE_BYTES, keep_first: bool = True) -> DataFrame:
    """``key`` and ``runs`` of passage starts that stand earlier in ``docs`` too.

    The order is that of ``key``, then of places.  Without ``keep_first``, the
    first copy of a passage is listed as well.

    One suffix array of all texts would have to be built in one place.  Here
    equal passages meet at their common anchor, and each anchor gets a suffix
    array of its own.  All passages of a text with one anchor form a
    surrounding; of equal surroundings only the first is compared, as the
    others are repeated as a whole.
    """
    key = docs.schema["key"].dataType

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                data = text.as_py().encode()
                if len(data) >= passage:
                    first, n, anchor = zip(*anchored_runs(data, passage))
                    around = [xxhash.xxh3_64_intdigest(data[a : a + k + passage - 1]) for a, k in zip(first, n)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key.as_py()] * len(first), key.type), pa.array(first), pa.array(n), pa.array(anchor), pa.array(np.array(around, np.uint64).view(np.int64))],
                        ["key", "first", "n", "anchor", "around"],
                    )

    schema = f"key {key.simpleString()}, first long, n long, anchor long, around long"
    places = stored(docs.select("key", "text").mapInArrow(find, schema), "anchors")
    classes = places.groupBy("anchor", "around").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "first", "n")).alias("at")
    )
    classes = stored(classes, "surroundings")
    copies = places.join(classes.where("times > 1").select("anchor", "around", "at"), ["anchor", "around"])
    if keep_first:
        copies = copies.where(F.struct("key", "first") != F.struct("at.key", "at.first"))
    copies = copies.select("key", "first", (F.col("first") + F.col("n")).alias("end"))

    anchors = classes.groupBy("anchor").agg(F.count("*").alias("different")).where("different > 1")
    sent = classes.join(anchors, "anchor").groupBy("at.key").agg(
        F.collect_list(F.struct("anchor", "different", "at.first", "at.n")).alias("wanted")
    )
    one_each = docs.join(sent, "key").select("key", "text", "wanted").dropDuplicates(["key"])
    part = F.substring(F.col("text").cast("binary"), F.col("w.first").cast("int") + 1, (F.col("w.n") + passage - 1).cast("int"))
    texts = stored(
        one_each.select("key", "text", F.explode("wanted").alias("w")).select("key", "w.first", "w.anchor", "w.different", part.alias("text")),
        "surrounding_texts",
    )
    compared = (
        texts.where(F.col("different") <= COMPARED_AT_ONCE)
        .groupBy("anchor")
        .agg(F.array_sort(F.collect_list(F.struct("key", "first", "text"))).alias("members"))
        .select("members")
        .mapInArrow(lambda batches: _repeats(batches, passage, keep_first), f"key {key.simpleString()}, first long, end long")
    )

    @F.pandas_udf("array<long>")
    def all_hashes(found: pd.Series) -> pd.Series:
        return pd.Series([string_hashes(t, passage).view(np.int64) for t in found])

    frequent = texts.where(F.col("different") > COMPARED_AT_ONCE).select(
        "key", "first", F.posexplode(all_hashes("text")).alias("inside", "h")
    ).select("key", (F.col("first") + F.col("inside")).alias("first"), "h")
    again = frequent.groupBy("h").agg(F.count("*").alias("times"), F.min(F.struct("key", "first")).alias("at")).where("times > 1")
    counted = frequent.join(again, "h")
    if keep_first:
        counted = counted.where(F.struct("key", "first") != F.col("at"))
    counted = counted.select("key", "first", (F.col("first") + 1).alias("end"))
    runs = copies.unionByName(compared).unionByName(counted)
    return runs.groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("runs"))


def without_passages(docs: DataFrame, passage: int = PASSAGE_BYTES, keep_first: bool = True) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of every text.

    Every byte of a ``passage``-byte string that also starts at an earlier
    place, in the same text or one of a smaller ``doc_id``, is removed; without
    ``keep_first``, the first copy is removed too.  Only ``doc_id`` and ``text`` are
    read.  Null, empty and shorter texts stay whole.  A null id comes first.
    Rows that repeat both id and text are treated alike: as copies of each
    other without ``keep_first``, as one text with it.
    """
    docs = _with_key(docs)

    @F.pandas_udf("spans array<struct<first: long, end: long>>, kept binary")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, runs):
            data, spans, kept, at = text.encode(), [], [], 0
            for first, end in sorted((r["first"], r["end"] + passage - 1) for r in (found if found is not None else ())):
                if spans and first <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"first": first, "end": end})
            for span in spans:
                kept.append(data[at : span["first"]])
                at = span["end"]
            rows.append((spans, b"".join([*kept, data[at:]])))
        return pd.DataFrame(rows, columns=["spans", "kept"])

    return (
        docs.join(repeated_passages(docs, passage, keep_first), "key", "left")
        .select("doc_id", F.col("key.size").cast("long").alias("n_bytes"), cut("text", "runs").alias("c"))
        .select("doc_id", "n_bytes", "c.*")
    )


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated passages, as a checksum."""
    return without_passages(read_table(spark, root, "documents"), keep_first=False).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
