"""Token counts per document by looking up the lengths of words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm.tables import read_table
from pedalgrid.llm.tokenizing import Remembered, find_words, load_tokenizer, tokenizer_path

CONTEXT_TOKENS = 2048
# Words in the broadcast table, words each task nominates for it, and words a
# task counts before it sheds its rare ones.
FREQUENT_WORDS = 50_000
NOMINATED_WORDS = 20_000
COUNTED_WORDS = 500_000


def _n_tokens(path: str, word: str) -> int:
    return len(load_tokenizer(path).encode(word, add_special_tokens=False))


@cache
def _worker_lengths(path: str) -> Remembered:
    """Lengths of the words that a worker met outside the frequent ones."""
    return Remembered(lambda word: _n_tokens(path, word))


def _nominate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(find_words(text.as_py() or ""))
            if len(counts) > COUNTED_WORDS:
                counts = Counter(dict(counts.most_common(COUNTED_WORDS // 2)))
    words, n = zip(*counts.most_common(NOMINATED_WORDS)) if counts else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], ["word", "n"])


def frequent_words(docs: DataFrame, size: int = FREQUENT_WORDS) -> list[str]:
    """At most ``size`` of the most frequent words, counted over all texts.

    Each task sends only its own most frequent words, so what is shuffled is
    bounded per task.  The list only decides what is looked up fastest.
    """
    nominated = docs.select("text").mapInArrow(_nominate, "word string, n long")
    top = nominated.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r.word for r in top.collect()]


def token_counts(docs: DataFrame, path: str, size: int = FREQUENT_WORDS) -> DataFrame:
    """``docs`` with ``n_tokens``, as the tokenizer at ``path`` counts each whole text.

    For tokenizers that drop white space, so that the tokens of a text are
    those of its words.  The lengths of frequent words are broadcast in a
    table of at most ``size`` entries; a worker encodes any other word once
    and remembers its length, so no word is shuffled.  Begin, end and padding
    tokens are not counted; special tokens written in a text count as the
    tokenizer reads them.  A null or blank text has 0 tokens.  Other columns,
    null ids and repeated rows pass through; an ``n_tokens`` column of the
    input is replaced.
    """
    lengths = docs.sparkSession.sparkContext.broadcast(
        {word: _n_tokens(path, word) for word in frequent_words(docs, size)}
    )

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        frequent, other = lengths.value.get, _worker_lengths(path)
        return pd.Series(
            [sum(frequent(w) or other[w] for w in find_words(t or "")) for t in texts], dtype="int64"
        )

    return docs.withColumn("n_tokens", n_tokens("text"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_counts(docs, tokenizer_path("word_bpe_49k.json")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
