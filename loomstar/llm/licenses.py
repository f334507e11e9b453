"""License scan with a positional index of rare words, in DataFrame functions only.

The index is small: for each template, a licence phrase or sentence, it holds those
words of its key phrase that fewest documents contain and their places in the
template. Other words may differ, so a text can do without them. A document
is looked at closely only if it has all of these words of a template. Where their
places, each less its place in the template, meet in one start, the template may
stand; its key phrase is then compared word by word at that start.

Document frequencies are counted over all documents. Words are runs of ASCII
letters, digits and characters outside ASCII, with A-Z in lower case.

Edge cases: a null text has no words, no labels and score 0. Places may overlap
and all count. Repeated rows are scanned one by one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_documents

# Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words of a template that the index holds.
INDEXED = 2


class Template(NamedTuple):
    """``words`` name a licence if ``key``, a part of them, stands in its place and ``share`` of them agree."""

    label: str
    words: str
    key: str
    share: float = 1.0


# Phrases that name a licence outright.
NAMES = [Template(label, words, words) for label, words in [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]]
# Other names, and sentences of the licence texts, which may differ in some words.
TEXTS = [
    Template("gpl", "gnu general public license", "gnu general public license"),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("mpl-2", "mozilla public license version 2", "mozilla public license version 2"),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files", "permission is hereby granted free of charge", 0.7),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met", "source and binary forms", 0.7),
    Template("apache-2", "you may not use this file except in compliance with the license", "except in compliance with",
             0.7),
]


def document_frequency(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows of ``words`` (an array column) each word of the vocabulary occurs."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    counted = words.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").count()
    return {r["word"]: r["count"] for r in counted.collect()}


def key_place(template: Template) -> int:
    """How many words of the template come before its key."""
    return template.words[:template.words.index(template.key)].count(" ")


def rare_words(template: Template, frequency: dict[str, int]) -> list[tuple[str, int]]:
    """The rarest words of the template's key, rarest first, with their places in it; of equally rare ones, the longest."""
    key = template.key.split()
    at = key_place(template)
    ranked = sorted(set(key), key=lambda w: (frequency.get(w, 0), -len(w), w))
    return [(w, at + key.index(w)) for w in ranked[:INDEXED]]


def relative_places(words: Column, word: str, place: int) -> Column:
    """Where a template would start if this word of it, ``place`` words in, stands in the text."""
    return F.array_compact(F.transform(words, lambda w, i: F.when(w == word, i - place)))


def starts(words: Column, template: Template, index: list[tuple[str, int]]) -> Column:
    """All places, from 0, where the template stands in an array of words."""
    text, key = template.words.split(), template.key.split()
    at = key_place(template)
    meeting = relative_places(words, *index[0])
    for rare, place in index[1:]:
        meeting = F.array_intersect(meeting, relative_places(words, rare, place))

    def stands(start: Column) -> Column:
        # try_element_at gives null beyond the end; places before the first word are ruled out first.
        agree = sum((F.coalesce(F.try_element_at(words, start + i + 1) == w, F.lit(False)).cast("int")
                     for i, w in enumerate(text)), F.lit(0))
        return F.when(start >= 0, (F.slice(words, start + at + 1, len(key)) == F.array(*map(F.lit, key)))
                      & (agree >= template.share * len(text))).otherwise(False)

    possible = F.lit(True)
    for word, _ in index:
        possible = possible & F.array_contains(words, word)
    return F.when(possible, F.filter(meeting, stands)).otherwise(F.array().cast("array<int>"))


def scan(docs: DataFrame, text: str = "text", names: list[Template] = NAMES, texts: list[Template] = TEXTS) -> DataFrame:
    """Add the licences found in each text, replacing columns that are named like the results.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where the
    names stand; ``labels`` and ``score``, the surest match's share of agreeing
    words at least, count the licence texts too.
    """
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    own = [c for c in docs.columns if c not in added]
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    worded = docs.select(*own, F.array_remove(F.split(lowered, SEPARATORS), "").alias("_words"))

    templates = [*names, *texts]
    frequency = document_frequency(worded.select(F.col("_words").alias("words")),
                                   sorted({w for t in templates for w in t.words.split()}))
    found = worded.select(*own, F.size("_words").cast("long").alias("n_words"), *[
        starts(F.col("_words"), t, rare_words(t, frequency)).alias(f"_found{i}") for i, t in enumerate(templates)])

    def labels(count: int) -> Column:
        each = [F.when(F.size(f"_found{i}") > 0, F.lit(t.label)) for i, t in enumerate(templates[:count])]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*each)))), ",")

    places = F.flatten(F.array(*[F.col(f"_found{i}") for i in range(len(names))]))
    return found.select(
        *own, "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        labels(len(names)).alias("base_labels"), labels(len(templates)).alias("labels"),
        F.greatest(F.lit(0.0), *[F.when(F.size(f"_found{i}") > 0, F.lit(float(t.share))).otherwise(0.0)
                                 for i, t in enumerate(templates)]).alias("score"))


def license_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for licences."""
    return scan(read_documents(spark, data_dir, "doc_id", "text")).drop("text")
