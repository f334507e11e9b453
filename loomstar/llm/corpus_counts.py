"""Counts over the whole corpus, brought back to each document.

A document's words (or token pairs) each need a number that only the whole corpus
gives. Joining every word of every document to its count would shuffle the corpus
several times over. Instead, neighbouring documents form blocks of bounded size:

1. ``blocks`` writes each document's keys as places in its block's list of distinct
   keys, and one more row with that list and what the block adds to each count.
2. The lists are summed to corpus-wide counts by an ordinary aggregation.
3. ``with_values`` joins the lists to the counts and hands each block its own values.

So a key travels once per block, however often it occurs, and a key that all documents
hold is spread over as many rows as any other common one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import stage

# Keys that a block's documents hold, about.
BLOCK_KEYS = 1_000_000

# A document's own columns, its keys with their times, and what each of its keys adds per time and once.
Counted = tuple[tuple, dict, int, int]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))


def _block(name: str, schema: pa.Schema, key: pa.DataType, rows: list[Counted]) -> Iterator[pa.RecordBatch]:
    numbers: dict = {}
    places = [np.fromiter((numbers.setdefault(k, len(numbers)) for k in keys), np.int32, len(keys)) for _, keys, _, _ in rows]
    times = [np.fromiter(keys.values(), np.int32, len(keys)) for _, keys, _, _ in rows]
    added = np.zeros(len(numbers), np.int64)
    for at, n, (_, _, each, once) in zip(places, times, rows):
        added[at] += each * n + once
    documents = [pa.array([r[0][i] for r in rows], f.type) for i, f in enumerate(schema)]
    names = ["block", *schema.names, "at", "times", "keys", "added"]
    yield pa.RecordBatch.from_arrays(
        [pa.array([name] * len(rows)), *documents, _lists(places), _lists(times),
         pa.nulls(len(rows), pa.list_(key)), pa.nulls(len(rows), pa.list_(pa.int64()))], names)
    yield pa.RecordBatch.from_arrays(
        [pa.array([name]), *[pa.nulls(1, f.type) for f in schema], pa.nulls(1, pa.list_(pa.int32())),
         pa.nulls(1, pa.list_(pa.int32())), pa.array([list(numbers)], pa.list_(key)), pa.array([added], pa.list_(pa.int64()))], names)


def blocks(docs: DataFrame, count: Callable[[Iterable[pa.RecordBatch]], Iterator[Counted]], columns: pa.Schema,
           key: pa.DataType, ddl: str) -> DataFrame:
    """Store the documents' keys in blocks; ``ddl`` names the types of ``columns`` and of ``keys`` for Spark."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, held, rows = TaskContext.get().partitionId(), 0, 0, []
        for row in count(batches):
            rows.append(row)
            held += len(row[1]) + 1
            if held >= BLOCK_KEYS:
                yield from _block(f"{task}-{made}", columns, key, rows)
                made, held, rows = made + 1, 0, []
        if rows:
            yield from _block(f"{task}-{made}", columns, key, rows)

    return stage(docs.mapInArrow(run, f"block string, {ddl.replace('keys', 'at array<int>, times array<int>, keys')}, "
                                      "added array<long>"), "blocks")


def totals(stored: DataFrame) -> DataFrame:
    """Per key, the sum of what all blocks add to it: ``key, total``."""
    return (stored.filter(F.col("keys").isNotNull()).select(F.explode(F.arrays_zip("keys", "added")).alias("k"))
            .groupBy(F.col("k.keys").alias("key")).agg(F.sum("k.added").alias("total")))


def documents_of(stored: DataFrame) -> DataFrame:
    """The documents' rows, without their blocks' lists."""
    return stored.filter(F.col("keys").isNull()).drop("keys", "added")


def with_values(documents: DataFrame, stored: DataFrame, values: DataFrame,
                finish: Callable[[pa.Table, dict[str, np.ndarray]], pa.Table], schema: str) -> DataFrame:
    """Let ``finish`` complete each block's documents, rows of ``documents_of(stored)`` with any columns added.

    It gets the documents and, for each column of ``values`` but ``key``, an array
    that the documents' ``at`` points into.
    """
    names = [c for c in values.columns if c != "key"]
    wanted = stored.filter(F.col("keys").isNotNull()).select("block", F.posexplode("keys").alias("place", "key"))
    found = wanted.join(values, "key").select(F.col("block").alias("for_block"), "place", *names)

    def complete(docs: pa.Table, place: pa.Table) -> pa.Table:
        order = np.argsort(place["place"].to_numpy())
        return finish(docs, {n: place[n].to_numpy()[order] for n in names})

    return documents.groupBy("block").cogroup(found.groupBy("for_block")).applyInArrow(complete, schema)


def per_document(docs: pa.Table, weights: np.ndarray) -> np.ndarray:
    """For each document, the sum of its keys' weights times how often it holds them."""
    at, times = docs["at"].combine_chunks(), docs["times"].combine_chunks()
    sums = np.concatenate([[0], np.cumsum(weights[at.flatten().to_numpy()] * times.flatten().to_numpy())])
    ends = at.offsets.to_numpy()
    return sums[ends[1:] - ends[0]] - sums[ends[:-1] - ends[0]]
