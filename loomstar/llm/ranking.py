"""Ranked search: the best documents for each item of a query set, by weighted terms.

Items and documents both form hierarchies whose nodes hold, for each term, the
largest value below them. The product of two nodes bounds the score of every
item and document below, so where it stays under the weakest score that each of
those items already has among its best, the whole batch of pairs is left out.
The result is the same as scoring every pair.

1. Each document becomes a row of the items' terms, stored once.
2. Terms are weighted by how many documents hold them, over all documents.
3. Each task searches its own documents for all items, and the tasks' best are merged.

Items are searched together as long as their texts fit a fixed number of bytes;
a larger query set takes several passes.

Edge cases: a null or empty text has no terms, so such items get no rows and such
documents are never found. Repeated documents each take a rank, and repeated items
count once; different texts under one ``item_id`` share its ranks. A null ``doc_id`` or
``item_id`` is an id like others, and the last one in ties. Empty tables give an empty
result. Other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.selection import top_n_per_group
from ..sources.store import stage
from .common import read_documents

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
# Bytes of item texts that are searched in one pass, and items that share one hierarchy.
ITEM_BYTES = 32_000_000
ITEMS_TOGETHER = 256
# Children of a node, and documents that share one hierarchy.
FANOUT = 8
DOCUMENTS_TOGETHER = 4096
# Cells of an intermediate table, few enough for a processor's cache.
CELLS = 100_000
# Tasks' best rows of an item are merged in this many parts first.
MERGE_PARTS = 64
NO_ID = 2 ** 63 - 1


def terms(text: bytes | None) -> Counter:
    """How often each term stands in a text; only A-Z are lower-cased."""
    return Counter(TERM.findall((text or b"").lower()))


class Rows(NamedTuple):
    """Sparse rows: the entries of row ``i`` are ``starts[i]`` to ``starts[i + 1]``, ordered by column."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Rows(starts, self.columns[entries], self.values[entries])

    def parents(self) -> Rows:
        """One row for each ``FANOUT`` rows, with the largest value in every column."""
        count = -(-(len(self.starts) - 1) // FANOUT)
        row = np.repeat(np.arange(len(self.starts) - 1) // FANOUT, np.diff(self.starts))
        order = np.lexsort((self.columns, row))
        row, columns, values = row[order], self.columns[order], self.values[order]
        first = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(columns, prepend=-1))
        values = np.maximum.reduceat(values, first) if len(first) else values
        return Rows(np.searchsorted(row[first], np.arange(count + 1)), columns[first], values)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The product of each row with each column of a matrix, in whole numbers."""
        out = np.zeros((len(self.starts) - 1, matrix.shape[1]), np.int64)
        filled = np.flatnonzero(np.diff(self.starts))
        step = max(1, CELLS // matrix.shape[1])
        while len(filled):
            now = max(1, np.searchsorted(self.starts[filled + 1], self.starts[filled[0]] + step, "right"))
            a, b = self.starts[filled[0]], self.starts[filled[now - 1] + 1]
            products = matrix[self.columns[a:b]] * self.values[a:b, None]
            out[filled[:now]] = np.add.reduceat(products, self.starts[filled[:now]] - a, axis=0)
            filled = filled[now:]
        return out


def hierarchy(rows: Rows) -> list[Rows]:
    """Levels from the rows themselves up to a single node."""
    levels = [rows]
    while len(levels[-1].starts) > 2:
        levels.append(levels[-1].parents())
    return levels


class Items:
    """Items that share one hierarchy, with the best documents found for each so far."""

    def __init__(self, numbers: list[int], texts: list[dict[int, int]], k: int):
        self.numbers, self.k = np.array(numbers), k
        self.terms = np.array(sorted(set().union(*texts)), np.int64)
        counts = np.zeros((len(self.terms), len(texts)), np.int64)
        for i, text in enumerate(texts):
            counts[np.searchsorted(self.terms, list(text)), i] = list(text.values())
        self.levels = [counts]
        while self.levels[-1].shape[1] > 1:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, below.shape[1], FANOUT), axis=1))
        # Best rows of all items: item, score, document. A score of 0 never counts.
        self.best = np.zeros((3, 0), np.int64)
        self.weakest = np.ones(len(texts), np.int64)

    def floors(self, level: int) -> np.ndarray:
        """The least score that can still matter to any item below each node."""
        out = self.weakest
        for _ in range(level):
            out = np.minimum.reduceat(out, np.arange(0, len(out), FANOUT))
        return out

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        best = np.concatenate([self.best, [item, score, doc]], axis=1)
        best = best[:, np.lexsort((best[2], -best[1], best[0]))]
        place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        self.best = best[:, place < self.k]
        last = self.best[:, place[place < self.k] == self.k - 1]
        self.weakest[last[0]] = last[1]

    def local(self, rows: Rows) -> Rows:
        """Rows with only these items' terms, numbered as here."""
        if not len(self.terms):
            return Rows(np.zeros_like(rows.starts), rows.columns[:0], rows.values[:0])
        at = np.minimum(np.searchsorted(self.terms, rows.columns), len(self.terms) - 1)
        known = self.terms[at] == rows.columns
        return Rows(np.concatenate([[0], np.cumsum(known)])[rows.starts], at[known], rows.values[known])

    def search(self, doc_ids: np.ndarray, rows: Rows) -> None:
        """Take the documents into account that can be among an item's best."""
        rows = self.local(rows)
        # Documents whose values suit the same items stand together, the strongest first.
        near = rows.times(self.levels[min(1, len(self.levels) - 1)])
        order = np.lexsort((-near.max(axis=1), near.argmax(axis=1)))
        docs = hierarchy(rows.take(order))
        top = np.zeros(1, np.int64)
        self.descend(doc_ids[order], docs, len(docs) - 1, top, len(self.levels) - 1, top)

    def descend(self, doc_ids: np.ndarray, docs: list[Rows], level: int, nodes: np.ndarray,
                item_level: int, item_nodes: np.ndarray) -> None:
        """Compare document nodes with item nodes, and go on below those that can matter."""
        found = docs[level].take(nodes).times(self.levels[item_level][:, item_nodes])
        if level == 0 and item_level == 0:
            row, item = np.nonzero(found >= self.weakest[item_nodes])
            self.add(item_nodes[item], found[row, item], doc_ids[nodes[row]])
            return
        # The most promising documents go first, as what they hold raises the bar for the others.
        first = np.isin(np.arange(len(nodes)), found.argmax(axis=0))
        for part in (first, ~first):
            matters = part[:, None] & (found >= self.floors(item_level)[item_nodes])
            if matters.any():
                self.descend(doc_ids, docs, max(0, level - 1), below(nodes[matters.any(axis=1)], docs, level),
                             max(0, item_level - 1), below(item_nodes[matters.any(axis=0)], self.levels, item_level))


def below(nodes: np.ndarray, levels: list, level: int) -> np.ndarray:
    """The children of some nodes; in the lowest level, the nodes themselves."""
    if level == 0:
        return nodes
    children = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    lower = levels[level - 1]
    return children[children < (len(lower.starts) - 1 if isinstance(lower, Rows) else lower.shape[1])]


def item_groups(items: list[dict[int, int]], weights: np.ndarray, k: int) -> list[Items]:
    """Hierarchies of items, those that share their commonest terms side by side."""
    order = sorted((i for i, t in enumerate(items) if t), key=lambda i: sorted((int(weights[t]), t) for t in items[i]))
    return [Items(part, [items[i] for i in part], k)
            for part in (order[a:a + ITEMS_TOGETHER] for a in range(0, len(order), ITEMS_TOGETHER))]


def document_rows(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which terms of the vocabulary it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sizes, found, times = [], [0], [], []
            for text in batch.column(1):
                counted = terms(text.as_py())
                lengths.append(counted.total())
                known = sorted((vocabulary[t], n) for t, n in counted.items() if t in vocabulary)
                found.extend(t for t, _ in known)
                times.extend(n for _, n in known)
                sizes.append(len(found))
            ends = pa.array(sizes, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


def term_weights(rows: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """Each term's weight, the number of documents with a term, and the length of them all."""
    total = rows.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    documents, length = total[0], total[1] or 0
    holding = np.zeros(size, np.int64)
    for term, count in rows.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        holding[term] = count
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding]
    return np.array(weights, np.int64), documents, length


def _search_pass(docs: DataFrame, items: list[tuple[int, bytes]], k: int) -> DataFrame:
    counted = [terms(text) for _, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*counted)))}
    counted = [{vocabulary[t]: n for t, n in c.items()} for c in counted]
    ids = np.array([i for i, _ in items], np.int64)
    rows = stage(document_rows(docs, vocabulary), "terms")
    weights, documents, length = term_weights(rows, len(vocabulary))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = item_groups(counted, weights, k)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_TOGETHER):
                part = batch.slice(at, DOCUMENTS_TOGETHER)
                found, n = part.column("terms"), part.column("n").to_numpy()
                starts = found.offsets.to_numpy().astype(np.int64)
                column = found.flatten().to_numpy().astype(np.int64)
                times = part.column("times").flatten().to_numpy().astype(np.int64)
                damping = 25 + 75 * n * documents // max(1, length)
                values = 10 ** 9 * times // (1000 * times + 8 * np.repeat(damping, np.diff(starts)))
                table = Rows(starts - starts[0], column, weights[column] * values)
                for group in groups:
                    group.search(part.column("doc_id").to_numpy(), table)
        for group in groups:
            item, score, doc = group.best
            yield pa.RecordBatch.from_arrays([pa.array(ids[group.numbers[item]]), pa.array(doc), pa.array(score)],
                                             ["item_id", "doc_id", "score"])

    return rows.mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id, text``) that score highest for each item (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``; equal scores rank by ``doc_id``, and scores of 0 are left out.
    """
    def plain(table: DataFrame, key: str) -> DataFrame:
        return table.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias(key),
                            F.col("text").cast("binary").alias("text"))

    docs, items = plain(docs, "doc_id"), plain(items, "item_id").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // ITEM_BYTES
    found = None
    for i in range(passes):
        chosen = [(r.item_id, r.text) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
                  .orderBy("item_id", "text").collect()]
        rows = _search_pass(docs, chosen, k)
        found = rows if found is None else found.unionByName(rows)
    order = [F.desc("score"), F.asc("doc_id")]
    parts = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS)))
    best = top_n_per_group(top_n_per_group(parts, ["item_id", "part"], order, k).drop("ranking"), ["item_id"], order, k, "rank")
    return best.select(F.nullif("item_id", F.lit(NO_ID)).alias("item_id"), "rank",
                       F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(read_documents(spark, data_dir, "doc_id", "text"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
