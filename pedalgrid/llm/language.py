"""Language identification by known words, backing off to character n-grams."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalgrid.llm.tables import read_table

UNKNOWN = "und"
# Texts per language, about, that the model learns from; entries it keeps per language and length.
TRAINING_TEXTS = 2_000
MODEL_WORDS = 20_000
MODEL_GRAMS = 5_000
LONGEST_GRAM = 4
# Words a worker remembers the scores of, besides those of the text at hand.  Most words of a
# corpus are rare, so more would take memory in every worker and save less and less work.
REMEMBERED_WORDS = 150_000

find_words = re.compile(r"[^\W\d_]+").findall


def _grams(word: str, size: int) -> list[str]:
    edged = f" {word} "
    return [edged[i : i + size] for i in range(len(edged) - size + 1)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter[str]] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts[lang].update(find_words((text.as_py() or "").lower()))
    for lang, words in counts.items():
        terms = {0: words} | {size: Counter() for size in range(1, LONGEST_GRAM + 1)}
        for word, n in words.items():
            for size in range(1, LONGEST_GRAM + 1):
                for gram in _grams(word, size):
                    terms[size][gram] += n
        for size, found in terms.items():
            if found:
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(found), "size": [size] * len(found), "term": list(found), "n": list(found.values())}
                )


class LanguageModel:
    """Log frequencies of words (length 0) and character n-grams per language."""

    def __init__(self, languages: list[str], terms: list[tuple[str, int, str, int]]):
        self.languages = languages
        counts: dict[int, dict[str, np.ndarray]] = defaultdict(lambda: defaultdict(lambda: np.full(len(languages), 0.5)))
        for lang, size, term, n in terms:
            counts[size][term][languages.index(lang)] += n
        self.scores = {
            size: {t: row for t, row in zip(found, np.log(table / table.sum(axis=0)))}
            for size, found in counts.items()
            for table in [np.array(list(found.values()))]
        }

    def score_word(self, word: str) -> np.ndarray:
        """Log frequency per language: the word's own, or else the mean of its longest known n-grams."""
        if (known := self.scores.get(0, {}).get(word)) is not None:
            return known
        for size in range(LONGEST_GRAM, 0, -1):
            table = self.scores.get(size, {})
            if known := [table[g] for g in _grams(word, size) if g in table]:
                return np.mean(known, axis=0)
        return np.zeros(len(self.languages))


class WordScores(dict):
    """The row that holds each word's scores, filled as words are met."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.rows = np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[row] = self.model.score_word(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        words = find_words((text or "").lower())
        # Fractions and Roman numerals of one character are found as words, but have no letter.
        if not self.model.languages or not any(map(str.isalpha, chain.from_iterable(words))):
            return UNKNOWN, 0.0
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        total = self.rows[rows].sum(axis=0, dtype=np.float64)
        likely = np.exp(total - total.max())
        return self.model.languages[int(total.argmax())], float(likely.max() / likely.sum())


def train_language_model(docs: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of about ``texts`` rows per language.

    The rows are chosen by a hash of ``doc_id``.  The model holds at most
    ``MODEL_WORDS`` words and ``MODEL_GRAMS`` n-grams of each length per
    language.
    """
    docs = docs.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [])
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts / n))))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    terms = (
        docs.where(chosen)
        .select("lang", "text")
        .mapInArrow(_count_terms, "lang string, size long, term string, n long")
        .groupBy("lang", "size", "term")
        .agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "term"))
    kept = F.when(F.col("size") == 0, MODEL_WORDS).otherwise(MODEL_GRAMS)
    top = terms.withColumn("place", place).where(F.col("place") <= kept)
    return LanguageModel(sorted(sizes), [tuple(r) for r in top.select("lang", "size", "term", "n").toLocalIterator()])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of each whole text.

    Only ``text`` is looked at.  A null text, or one without a letter, is
    ``und`` with score 0, and so is every text if the model knows no language.
    Other columns, null ids and repeated rows pass through; columns of the
    same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(shared.value)
        for texts in batches:
            # One text at a time becomes a Python string.
            found = [scores.predict(text.as_py()) for text in texts]
            columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, predict("text").alias("p")).select(*others, "p.lang_pred", "p.score")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """The third of documents that the model never learns from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt from the two thirds not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
