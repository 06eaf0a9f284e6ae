"""Quality filtering by weakly supervised rules instead of all-must-pass thresholds."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm.tables import read_table, stored

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
WINDOW_WORDS = 3
EM_ROUNDS = 100
# Rates of bad, no and good votes expected on bad and on good text, which count
# like this share of all texts.
EXPECTED_VOTES = np.array([[1 / 3, 1 / 3, 1 / 3], [0.01, 0.29, 0.7]])
EXPECTATION_SHARE = 0.05
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower", "n_marks")


def measure_text(text: str | None) -> tuple[int, ...]:
    """The numbers in ``MEASURES`` for one whole text; all 0 for a null or blank one.

    Words are divided by ASCII white space.  ``n_repeat_words`` counts words
    in windows of three words found twice or more, ``n_dup_lines`` lines with
    a word that equal an earlier line, ``n_marks`` the characters ``!?``.
    """
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0,) * len(MEASURES)
    bytes_of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    found = Counter(windows)
    repeated = set()
    if len(found) < len(windows):
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated.update(range(i, i + WINDOW_WORDS))
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    count = lambda chars: int(bytes_of[list(chars)].sum())
    characters = len(data) - int(bytes_of[0x80:0xC0].sum())
    return (
        len(words),
        characters - count(WHITE_SPACE),
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
        int(bytes_of[65:91].sum()),
        int(bytes_of[97:123].sum()),
        count(b"!?"),
    )


@dataclass(frozen=True)
class Rule:
    """Votes for bad text from ``bad`` on, for good text up to ``good``, and abstains elsewhere."""

    name: str
    value: Column
    bad: float = float("inf")
    good: float = float("-inf")

    def vote(self) -> Column:
        return F.when(self.value >= self.bad, -1).when(self.value <= self.good, 1).otherwise(0)


def _share(part: str, *whole: str) -> Column:
    """A ratio of two measures, 0 where there is nothing to divide by."""
    total = sum(F.col(name) for name in whole)
    return F.when(total > 0, F.col(part) / total).otherwise(0.0)


def default_rules() -> list[Rule]:
    """One rule for each kind of defect, and one that recognises text without any trace of them."""
    symbols, repeats = _share("n_symbols", "n_words"), _share("n_repeat_words", "n_words")
    lines, marks = _share("n_dup_lines", "n_lines"), _share("n_marks", "n_words")
    capitals = _share("n_upper", "n_upper", "n_lower")
    return [
        Rule("symbols per word", symbols, bad=0.1),
        Rule("repeated windows", repeats, bad=0.3),
        Rule("repeated lines", lines, bad=0.5),
        Rule("capitals", capitals, bad=0.5),
        Rule("exclamations", marks, bad=0.3),
        Rule("word length", F.abs(_share("word_chars", "n_words") - 6.5), bad=6.0),
        Rule("plain prose", F.greatest(symbols / 0.02, repeats / 0.1, lines / 0.1, capitals / 0.15, marks / 0.05), good=1.0),
    ]


def vote_weights(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """What each vote says about quality, learnt by expectation-maximisation.

    ``patterns`` has a row of votes (-1, 0, 1) for each combination found and
    ``counts`` how many texts have it.  Returns the log odds of good text for
    each rule and vote, and those before any vote.  A rule has an accuracy of
    its own on good and on bad text, as a rule for one kind of junk rightly
    finds nothing in other kinds.  It starts from texts without a bad vote
    being good.  ``EXPECTED_VOTES`` keep good and bad from changing places.
    """
    expected = EXPECTED_VOTES[:, None, :] * EXPECTATION_SHARE * counts.sum()
    cast = patterns[:, :, None] == np.array([-1, 0, 1])
    quality = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    for _ in range(EM_ROUNDS):
        texts = np.stack([1 - quality, quality]) * counts
        rates = np.einsum("qp,prv->qrv", texts, cast) + expected
        rates /= rates.sum(axis=2, keepdims=True)
        weights = np.log(rates[1] / rates[0])
        prior = float(np.log((texts[1].sum() + 1) / (texts[0].sum() + 1)))
        quality = 1 / (1 + np.exp(-prior - np.einsum("prv,rv->p", cast, weights)))
    return weights, prior


def quality_scores(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``doc_id``, the measures of its text and ``quality``, the probability of good text.

    Every rule votes or abstains on every document; accuracies are estimated
    from the votes on all documents, without labels.  Only the
    counts of vote combinations reach the driver, at most 3 to the number of
    rules.  Only ``doc_id`` and ``text`` are read.  Null ids and repeated rows
    are scored like any other; a text without words gets the votes its zero
    measures give; an empty table returns no rows.
    """
    rules = default_rules() if rules is None else rules

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure_text(t) for t in texts], columns=MEASURES, dtype="int64")

    measured = stored(docs.select("doc_id", measures("text").alias("m")).select("doc_id", "m.*"), "measures")
    voted = measured.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    found = voted.groupBy("votes").count().collect()
    if not found:
        return voted.select("doc_id", *MEASURES, F.lit(0.0).alias("quality"))
    weights, prior = vote_weights(np.array([r.votes for r in found]), np.array([r["count"] for r in found]))
    odds = F.lit(prior)
    for i, rule_weights in enumerate(weights.tolist()):
        odds = odds + F.array(*map(F.lit, rule_weights))[F.col("votes")[i] + 1]
    return voted.select("doc_id", *MEASURES, (1 / (1 + F.exp(-odds))).alias("quality"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its measures and whether it is kept for training."""
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return quality_scores(read_table(spark, root, "documents")).select(
        "doc_id", *MEASURES[:5], failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality"
    )
