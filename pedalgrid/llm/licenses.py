"""Licence notices in documents, found as near-complete templates."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm.tables import read_table

# Phrases that name a licence wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Common notices; a line, or a passage over several lines, counts as one if it
# has nearly all of its distinct words.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("reserved", "Copyright. All rights reserved"),
)
LEAST_CONTAINMENT = 0.9

# ASCII letters to lower case, all other ASCII but digits to blanks.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of ``words`` stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class TemplateIndex:
    """Templates as word sets in order of global frequency, indexed by their rarest words.

    A block that holds a share t of a template's n words holds one of its
    n - ceil(t n) + 1 rarest, so no other block needs a look.
    """

    def __init__(self, templates: tuple[tuple[str, str], ...], frequency: dict[bytes, int], least: float):
        self.by_word: dict[bytes, list[tuple[int, str, list[bytes], int]]] = defaultdict(list)
        self.longest: dict[tuple[bytes, ...], int] = {}
        for label, text in templates:
            words = sorted(set(words_of(text)), key=lambda w: (frequency.get(w, 0), w))
            needed = math.ceil(least * len(words) - 1e-9)
            self.longest[tuple(words)] = math.ceil(len(words_of(text)) / least)
            for place, word in enumerate(words[: len(words) - needed + 1]):
                self.by_word[word].append((place, label, words, needed))
        self.rare = frozenset(self.by_word)

    def matches(self, block: set[bytes]) -> list[tuple[str, float, list[bytes], int]]:
        """Label, containment, words and needed words of every template that ``block`` holds."""
        found = []
        for rare in self.rare & block:
            for place, label, words, needed in self.by_word[rare]:
                # By length the block can't hold enough words; by position too few are left,
                # or a rarer word has already led here.
                if len(block) < needed or len(words) - place < needed or not block.isdisjoint(words[:place]):
                    continue
                held = len(block.intersection(words))
                if held >= needed:
                    found.append((label, held / len(words), words, needed))
        return found

    def passages(self, text: list[bytes], words: list[bytes], needed: int) -> list[tuple[int, int, float]]:
        """First word, number of words and containment of passages that hold a template, over one or more lines.

        A passage is at most as long as the template, with room for the share
        of other words that may be missing from it.
        """
        wanted, longest = frozenset(words), self.longest[tuple(words)]
        places = [i for i, word in enumerate(text) if word in wanted]
        found: list[tuple[int, int, float]] = []
        held: Counter[bytes] = Counter()
        first = 0
        for last in places:
            held[text[last]] += 1
            while last - places[first] >= longest or held[text[places[first]]] > 1:
                held[text[places[first]]] -= 1
                held += Counter()
                first += 1
            start = places[first]
            if len(held) < needed:
                continue
            passage = (start, last - start + 1, len(held) / len(words))
            if not found or start >= found[-1][0] + found[-1][1]:
                found.append(passage)
            elif passage[2] > found[-1][2]:
                found[-1] = passage
        return found


def _phrase_places(words: list[bytes], phrases: list[tuple[list[bytes], str]]) -> list[tuple[str, int]]:
    places = []
    for phrase, label in phrases:
        start = -1
        for _ in range(words.count(phrase[0])):
            start = words.index(phrase[0], start + 1)
            if words[start : start + len(phrase)] == phrase:
                places.append((label, start))
    return places


def scan_licenses(
    docs: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    least: float = LEAST_CONTAINMENT,
) -> DataFrame:
    """``doc_id``, ``n_words``, ``places`` of phrases and ``notices`` in every whole text.

    ``places`` lists label and first word (from 0) of every phrase;
    ``notices`` lists label, first word, number of words and containment of
    every line, and of every other passage, that is about as long as the
    template and holds at least the share ``least`` of its distinct words.  Word frequencies are counted over all documents.  Only
    ``doc_id`` and ``text`` are read; a null or blank text has empty lists;
    null ids and repeated rows are scanned like any other.
    """
    frequency = word_frequencies(docs, {w for _, text in templates for w in words_of(text)})
    index = TemplateIndex(templates, frequency, least)
    listed = [(words_of(phrase), label) for phrase, label in phrases.items()]
    firsts = frozenset(phrase[0] for phrase, _ in listed)

    def scan_text(text: str | None) -> tuple[int, list[tuple], list[tuple]]:
        words = words_of(text)
        held = set(words)
        places = _phrase_places(words, listed) if held & firsts else []
        notices, start = [], 0
        # No part of the text holds a template that the whole text does not hold.
        if possible := index.matches(held):
            line_of, whole = [], set()
            for number, line in enumerate(text.split("\n")):
                block = words_of(line)
                for label, share, template, _ in index.matches(set(block)):
                    if len(block) <= index.longest[tuple(template)]:
                        notices.append((label, start, len(block), share))
                        whole.add((number, tuple(template)))
                start += len(block)
                line_of += [number] * len(block)
            for label, _, template, needed in possible:
                for first, length, share in index.passages(words, template, needed):
                    lines = range(line_of[first], line_of[first + length - 1] + 1)
                    if not any((number, tuple(template)) in whole for number in lines):
                        notices.append((label, first, length, share))
        return len(words), places, notices

    @F.pandas_udf(
        "n_words long, places array<struct<label string, start long>>,"
        " notices array<struct<label string, start long, length long, containment double>>"
    )
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for n, places, notices in map(scan_text, texts):
            rows.append((
                n,
                [dict(zip(("label", "start"), p)) for p in places],
                [dict(zip(("label", "start", "length", "containment"), p)) for p in notices],
            ))
        return pd.DataFrame(rows, columns=["n_words", "places", "notices"])

    return docs.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with the places of the phrases that name one."""
    found = scan_licenses(read_table(spark, root, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.col("places.start")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0)))
        .alias("score"),
    )
