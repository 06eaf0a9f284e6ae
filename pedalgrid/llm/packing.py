"""Packing documents into fixed-length training sequences with little padding."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalgrid.llm.tables import read_table, stored
from pedalgrid.llm.tokenizing import encode_bytes, tokenizer_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Pieces ranked in one task.
RANKED_ROWS = 100_000
# Token bytes gathered before a task passes them on.
BATCH_BYTES = 8 << 20


def token_pieces(
    docs: DataFrame, path: str, sequence_tokens: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT
) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``sequence_tokens``.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers, as training
    files hold them) and ``doc_tokens``.  Each document ends with the id
    ``end``; a null or empty text has only that one.  Null ids and repeated
    rows are cut like any other.  The tokenizer must be one that
    ``load_byte_encoder`` can read.
    """
    step = 4 * sequence_tokens
    last = np.array([end], "<u4").tobytes()
    schema = pa.schema(
        {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64()}
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode_bytes(path, text.as_py() or ""), "<u4").tobytes() + last
                for i in range(0, len(ids), step):
                    piece = ids[i : i + step]
                    rows.append((doc_id, i // 4, len(piece) // 4, piece, len(ids) // 4))
                size += len(ids)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )


def packing_patterns(
    lengths: dict[int, int], sequence_tokens: int = SEQUENCE_TOKENS
) -> list[tuple[int, tuple[int, ...]]]:
    """How often to use which combination of lengths, from the length histogram.

    Lengths are placed longest first, each into the sequences that are
    shortest so far if it fits there, else into new ones.  Work and result
    depend on the number of distinct lengths, not on the number of pieces.
    """
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        placed = []
        for room in sorted((r for r in by_room if r >= length), reverse=True):
            while left and by_room[room]:
                count, pattern = by_room[room].pop()
                used = min(left, count)
                if used < count:
                    by_room[room].append((count - used, pattern))
                placed.append((room - length, (used, (*pattern, length))))
                left -= used
            if not by_room[room]:
                del by_room[room]
            if not left:
                break
        while left:
            each = min(sequence_tokens // length, left)
            used = left // each
            placed.append((sequence_tokens - each * length, (used, (length,) * each)))
            left -= used * each
        for room, group in placed:
            by_room[room].append(group)
    return [group for room in sorted(by_room) for group in by_room[room]]


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """For ranks ``first`` to ``last`` of a length: the sequence of the first one, and the offset."""
    slots, ranked, sequence = [], defaultdict(int), 0
    for count, pattern in patterns:
        offset = 0
        for length in pattern:
            first = ranked[length]
            slots.append((length, first, first + count - 1, sequence, offset))
            ranked[length] += count
            offset += length
        sequence += count
    return slots


def _ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, counted from 0 within each length.

    A frequent length is ranked in several tasks: rows are dealt out by hash
    and the counts of the shares before are added.
    """
    shares = 1 + pieces.count() // RANKED_ROWS
    share = F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(shares))
    pieces = pieces.withColumn("share", share)
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "share").count()
    counts = counts.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "start"))
    return (
        pieces.withColumn("rank", inside - 1)
        .join(counts, ["length", "share"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("share", "before")
    )


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece is placed.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to
    ``sequence_tokens``); other columns pass through.  It is read several
    times, so pass a stored table.  Pieces lie in their sequence without gaps
    from offset 0.  Only the histogram of lengths reaches the driver.  Null
    ids and repeated rows are placed like any other; an empty table returns
    no rows.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(
        _slots(packing_patterns(histogram, sequence_tokens)),
        "length long, first long, last long, sequence long, offset long",
    )
    # The slots are bounded by the combinations of at most sequence_tokens lengths.
    placed = _ranked(pieces).join(F.broadcast(slots), "length").where("rank between first and last")
    return placed.select(
        *pieces.columns, (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )


def pack_documents(docs: DataFrame, path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of ``docs`` with a checksum of its ids and its place in a sequence.

    The ids themselves come from ``token_pieces``; they are left out here so
    that ranking moves only numbers.
    """
    pieces = token_pieces(docs, path, sequence_tokens)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(stored(digests, "token_pieces"), sequence_tokens)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
