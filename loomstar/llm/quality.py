"""Text quality by a factorisation machine.

A document's features are its distinct words, hashed; statistics of its
structure, each cut into levels; and the length that its metadata records. Every
feature has a weight and a short vector, and each pair of features adds the dot
product of their vectors. Half the difference between the square of the summed
vectors and the sum of their squares gives all pairs at once, so scoring takes
time in proportion to a text's length.

The model is fitted on a bounded number of labelled rows (``rows``); scoring
reads whole texts.

Edge cases: null and empty texts are scored by their structure, of no words. A
missing or negative recorded length is a level of its own. With no labels, or only one
kind, the score is the share of label 1 (0.5 without labels). Repeated rows are
scored one by one. Other columns pass through, except that one named ``score``
is replaced.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold, read_documents
from .hashing import text_bytes, word_hashes

# Labelled rows that the model is fitted on, at most.
ROWS = 8000
WORD_FEATURES = 2 ** 14
LEVELS = 16
FACTORS = 8
THRESHOLD = 0.3

# Classes of bytes: 0 blank, 1 lower case or outside ASCII, 2 upper case, 3 digit, 4 stop or comma, 5 other sign.
KIND = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).islower() else 2 if chr(b).isupper()
                 else 3 if chr(b).isdigit() else 4 if chr(b) in ".,;:'" else 5 for b in range(256)], np.uint8)


def structure(data: np.ndarray, words: np.ndarray) -> list[float]:
    """Statistics between 0 and 1 of how a text is built."""
    kinds = KIND[data]
    n = np.bincount(kinds, minlength=6)
    visible, letters, count = max(1, n[1:].sum()), max(1, n[1] + n[2]), max(1, len(words))
    signs = kinds == 5
    return [n[2] / letters, n[3] / visible, n[4] / visible, n[5] / visible,
            (signs[1:] & signs[:-1]).sum() / count,
            (signs[1:-1] & (kinds[:-2] == 0) & (kinds[2:] == 0)).sum() / count,
            len(np.unique(words)) / count, (words[1:] == words[:-1]).sum() / count,
            min(1.0, visible / count / 20), min(1.0, (data == 10).sum() / count),
            min(1.0, np.log2(count) / LEVELS)]


def features(text: str | None, recorded_length: float | None) -> np.ndarray:
    """Feature numbers: first the levels of the statistics, then the hashed words."""
    data = text_bytes(text)
    words = word_hashes(data)
    # The square root spreads small shares, which tell the most, over more levels.
    levels = [int(np.sqrt(x) * (LEVELS - 1)) for x in structure(data, words)]
    unknown = recorded_length is None or not recorded_length >= 0
    levels.append(LEVELS - 1 if unknown else min(LEVELS - 2, int(np.log2(recorded_length + 1))))
    hashed = np.unique(words % np.uint64(WORD_FEATURES)).astype(np.int32)
    return np.concatenate([np.arange(len(levels)) * LEVELS + levels, len(levels) * LEVELS + hashed]).astype(np.int32)


STATISTICS = 12
FEATURES = STATISTICS * LEVELS + WORD_FEATURES


def strengths(found: np.ndarray) -> np.ndarray:
    """Feature values: 1 for each statistic; a text's words share a total square of 1."""
    return np.where(found < STATISTICS * LEVELS, 1.0, 1 / np.sqrt(max(1, len(found) - STATISTICS)))


class FactorisationMachine:
    """Logistic model with a weight and a vector for each feature, fitted by Adam."""

    def __init__(self, seed: int = 5):
        self.bias = 0.0
        # The first column holds the weights, the others the vectors.
        self.table = np.random.default_rng(seed).normal(0, 0.05, (FEATURES, 1 + FACTORS))
        self.table[:, 0] = 0

    def raw(self, found: np.ndarray, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds and summed vectors of texts whose features begin at ``starts``."""
        scaled = self.table[found] * x[:, None]
        sums = np.add.reduceat(scaled, starts, axis=0)
        squares = np.add.reduceat(scaled[:, 1:] ** 2, starts, axis=0)
        return self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1), sums[:, 1:]

    def score(self, found: np.ndarray) -> float:
        raw = self.raw(found, strengths(found), np.zeros(1, np.int64))[0][0]
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 128,
            rate: float = 0.02, decay: float = 1e-4, seed: int = 5) -> "FactorisationMachine":
        share = float(labels.mean()) if len(labels) else 0.5
        if share in (0.0, 1.0) or not len(labels):
            self.table[:] = 0
            self.bias = float(np.clip(np.log(max(share, 1e-9) / max(1 - share, 1e-9)), -30, 30))
            return self
        self.bias = np.log(share / (1 - share))
        order, step = np.random.default_rng(seed), 0
        mean, square = np.zeros_like(self.table), np.zeros_like(self.table)
        for _ in range(epochs):
            for part in np.array_split(order.permutation(len(rows)), -(-len(rows) // batch)):
                step += 1
                sizes = np.array([len(rows[i]) for i in part])
                found, x = np.concatenate([rows[i] for i in part]), np.concatenate([strengths(rows[i]) for i in part])
                raw, sums = self.raw(found, x, np.cumsum(sizes) - sizes)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[part]) / len(part)
                e = np.repeat(error, sizes) * x
                own = np.repeat(sums, sizes, axis=0) - self.table[found, 1:] * x[:, None]
                slope = np.column_stack([np.bincount(found, e * column, FEATURES)
                                         for column in (np.ones(len(x)), *own.T)]) + decay * self.table
                mean = 0.9 * mean + 0.1 * slope
                square = 0.99 * square + 0.01 * slope ** 2
                self.table -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
                self.bias -= rate * error.sum()
        return self


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = ROWS) -> FactorisationMachine:
    """Fit on documents (``doc_id, text, n_chars``) that have a label of 0 or 1, ``rows`` of them at most."""
    chosen = (labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    @F.pandas_udf("array<int>")
    def extract(text: pd.Series, n_chars: pd.Series) -> pd.Series:
        return pd.Series([features(*x) for x in zip(text, n_chars)])

    # At most ``rows`` labels are broadcast.
    sample = (docs.join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "label", extract("text", F.col("n_chars").cast("double")).alias("found"))
              .toPandas().sort_values("doc_id"))
    return FactorisationMachine().fit([np.asarray(x, np.int32) for x in sample["found"]],
                                      sample["label"].to_numpy(float))


def quality_score(docs: DataFrame, model: FactorisationMachine) -> Column:
    """The probability of label 1 for rows with ``text`` and ``n_chars``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        machine = shared.value
        for text, n_chars in batches:
            yield pd.Series([machine.score(features(*x)) for x in zip(text, n_chars)], dtype=float)

    return score(docs["text"], docs["n_chars"].cast("double"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that never saw the held-out fold."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(docs, labels.filter(fold("doc_id", 5) != 0))
    return (docs.withColumn("score", quality_score(docs, model))
            .select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
