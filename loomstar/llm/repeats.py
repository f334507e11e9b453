"""Removal of passages that repeat across documents, with suffix arrays of anchored suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also occurs in a
document with a smaller id. Sorting every suffix of a corpus would move many
times its size, so only some suffixes are looked at:

1. In each window of ``LENGTH`` bytes, one run of ``ANCHOR`` bytes is an anchor. Which one
   depends on the window's bytes alone, so equal windows have equal anchors in equal
   places, and a repeat never goes unnoticed. Anchors are longer than common phrases, or
   most of them would recur in a large corpus without being part of a repeat.
2. Occurrences of an anchor meet in Spark. One whose whole surroundings, all
   windows that hold it, occur in an earlier document is settled. That is the
   inside of long repeats. If this settles all but the first document's, nothing is left to compare.
3. The rest, mostly the ends of repeats, fetch their surroundings. The suffixes
   that start at the anchors are sorted. Neighbours' common prefixes form nested
   intervals: at each depth, an interval holds all occurrences of one string.
   Those that also extend alike to the left, far enough to make up ``LENGTH``
   bytes, are one repeat; occurrences after its first document are removed.
4. Anchors with many such occurrences are not sorted, as one task would have to
   hold them all. Each window around them is hashed instead, and the first
   document of each hash is found by an aggregation that combines rows early.

Surroundings are compared by 64-bit hashes in step 2, as are left extensions and
the windows of step 4.

Edge cases: null texts count as empty, and texts shorter than ``LENGTH`` stay whole.
Of documents with equal texts, the one with the smallest id stays. ``doc_id`` names one text;
rows without it are neither cut nor compared. Repeated rows are cut alike.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import release_shuffles
from .common import checkpoint, read_documents
from .hashing import RangeHashes, mix, text_bytes

LENGTH = 50
ANCHOR = 30
# How far left of an anchor a window that holds it can start.
REACH = LENGTH - ANCHOR
# The place of a window's smallest seed, modulo the number of places for an anchor, is where its anchor stands. So
# neighbouring windows mostly agree on one, though anchors are long. Seeds are as long as anchors modulo that number.
SEED = ANCHOR % (REACH + 1)
# Open occurrences of an anchor that are sorted together, at most, and occurrences that a task sorts, about.
TOGETHER = 50_000
IN_TASK = 500_000


def sliding(values: np.ndarray, width: int, extreme) -> np.ndarray:
    """The minimum or maximum of each run of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = extreme(values[:-step], values[step:])
        covered += step
    return values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors in a text, their hashes and those of their surroundings."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    ranges = RangeHashes(data)
    seeds = np.arange(len(data) - SEED + 1)
    # Half a hash and the place, so that the first of equal seeds counts.
    ranked = ranges.of(seeds, seeds + SEED) >> np.uint64(32) << np.uint64(32) | seeds.astype(np.uint64)
    smallest = (sliding(ranked, LENGTH - SEED + 1, np.minimum) & np.uint64(2 ** 32 - 1)).astype(np.int64)
    windows = np.arange(len(smallest))
    chosen = np.zeros(len(data), bool)
    chosen[windows + (smallest - windows) % (REACH + 1)] = True
    at = np.flatnonzero(chosen)
    hashes = ranges.of(at, at + ANCHOR)
    left = np.maximum(0, at - REACH)
    # The distance to the left edge tells surroundings apart that a text's start or end cuts short.
    around = mix(ranges.of(left, np.minimum(len(data), at + LENGTH)) + (at - left).astype(np.uint64))
    return at, hashes.view(np.int64), around.view(np.int64)


def anchor_rows(docs: DataFrame) -> DataFrame:
    def find(batches):
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1).to_pylist()):
                at, hashes, around = anchors(text_bytes(text))
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(doc, len(at)), pa.array(at, pa.int32()), pa.array(hashes), pa.array(around)],
                        ["doc_id", "at", "anchor", "around"])

    return docs.select("doc_id", "text").dropna().mapInArrow(
        lambda batches: gathered(find(batches)),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, at int, anchor long, around long")


def gathered(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.concat_batches(held)
            held, count = [], 0
    if held:
        yield pa.concat_batches(held)


def repeated_windows(anchor: np.ndarray, doc: np.ndarray, left: list[bytes], right: list[bytes]) -> np.ndarray:
    """For each occurrence, which windows also occur in an earlier document.

    Bit r of the result stands for the window that starts r bytes before the anchor.
    """
    n = len(anchor)
    sizes = np.array([len(x) for x in right])
    suffixes = np.frombuffer(b"".join(x.ljust(56, b"\0") for x in right), np.uint8).reshape(n, 56)
    words = suffixes.view(">u8")
    order = np.lexsort((sizes, *words.T[::-1], anchor))
    anchor, doc, sizes, suffixes = anchor[order], doc[order], sizes[order], suffixes[order]
    # Length of the common prefix with the suffix before; the end of a text matches nothing.
    differ = np.column_stack([suffixes[1:] != suffixes[:-1], np.ones(n - 1, bool)])
    common = np.minimum(differ.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))
    common = np.concatenate([[0], np.where(anchor[1:] == anchor[:-1], common, 0)])

    reach = np.array([len(x) for x in left])[order]
    before = np.frombuffer(b"".join(x[::-1].ljust(REACH, b"\0") for x in left), np.uint8).reshape(n, REACH)[order]
    extension, found = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for r in range(REACH + 1):
        if r:
            extension = mix(extension * np.uint64(31) + before[:, r - 1] + np.uint64(1))
        fits = np.flatnonzero((reach >= r) & (sizes >= LENGTH - r))
        # Intervals of suffixes that share the rest of the window, split by what stands to their left.
        interval = np.cumsum(common < LENGTH - r)[fits].astype(np.uint64)
        repeat = mix(extension[fits] * np.uint64(31) + interval)
        by = np.lexsort((doc[fits], repeat))
        first = np.concatenate([[True], repeat[by][1:] != repeat[by][:-1]])[:len(by)]
        if len(by):
            earliest = doc[fits][by][first][np.cumsum(first) - 1]
            found[fits[by]] |= (doc[fits][by] > earliest).astype(np.int64) << r
    result = np.zeros(n, np.int64)
    result[order] = found
    return result


def surroundings(docs: DataFrame, open_places: DataFrame) -> DataFrame:
    """The bytes before and from each place, for rows of ``doc_id, places`` (structs of ``at, anchor``)."""
    def fetch(batches):
        for batch in batches:
            for doc, text, places in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = text.encode("utf-8", "replace")
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(doc, len(places)), pa.array([p["at"] for p in places], pa.int32()),
                     pa.array([p["anchor"] for p in places], pa.int64()),
                     pa.array([data[max(0, p["at"] - REACH):p["at"]] for p in places], pa.binary()),
                     pa.array([data[p["at"]:p["at"] + LENGTH] for p in places], pa.binary())],
                    ["doc_id", "at", "anchor", "left", "right"])

    return (docs.select("doc_id", "text").join(open_places, "doc_id").select("doc_id", "text", "places")
            .mapInArrow(lambda batches: gathered(fetch(batches)),
                        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, at int, anchor long, "
                        "left binary, right binary"))


def window_rows(docs: DataFrame, open_places: DataFrame) -> DataFrame:
    """A hash for each window that holds one of the places, and by how many bytes it starts before it (``r``)."""
    def find(batches):
        for batch in batches:
            for doc, text, places in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = text_bytes(text)
                at = np.array([p["at"] for p in places])
                starts = at[:, None] - np.arange(REACH + 1)
                which, r = np.nonzero((starts >= 0) & (starts + LENGTH <= len(data)))
                starts = starts[which, r]
                hashes = mix(RangeHashes(data).of(starts, starts + LENGTH) + r.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(doc, len(r)), pa.array(at[which], pa.int32()), pa.array(r, pa.int32()),
                     pa.array(hashes.view(np.int64))], ["doc_id", "at", "r", "window"])

    return (docs.select("doc_id", "text").join(open_places, "doc_id").select("doc_id", "text", "places")
            .mapInArrow(lambda batches: gathered(find(batches)),
                        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, at int, r int, window long"))


def anchor_places(docs: DataFrame, together: int = TOGETHER) -> DataFrame:
    """For each document, the places of anchors that other documents have too.

    ``settled`` ones have all their surroundings in an earlier document. Of the
    others, ``common`` has those whose anchor has more than ``together`` of them,
    and ``places`` the rest.
    """
    marked = (anchor_rows(docs).repartition("anchor")
              .withColumn("settled", F.expr("min(doc_id) OVER (PARTITION BY anchor, around) < doc_id"))
              .withColumns({"first": F.expr("min(doc_id) OVER (PARTITION BY anchor)"),
                            "last": F.expr("max(doc_id) OVER (PARTITION BY anchor)"),
                            "alike": F.expr("min(around) OVER (PARTITION BY anchor) = max(around) OVER (PARTITION BY anchor)"),
                            "open": F.expr("count(CASE WHEN NOT settled THEN 1 END) OVER (PARTITION BY anchor)")})
              # Where all surroundings are alike, the first document's are the only ones not settled, and stay.
              .filter("first < last AND (settled OR NOT alike)").withColumn("place", F.struct("at", "anchor")))
    many = F.col("open") > together
    return checkpoint(marked.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("settled"), F.col("at"))).alias("settled"),
        F.collect_list(F.when(~F.col("settled") & ~many, F.col("place"))).alias("places"),
        F.collect_list(F.when(~F.col("settled") & many, F.col("place"))).alias("common")))


def repeated_spans(docs: DataFrame, together: int = TOGETHER) -> DataFrame:
    """``doc_id, spans``: sorted pairs of start and end byte that cover all repeats of earlier documents.

    Spans may overlap, and the last may reach beyond the text. Documents without any have no row.
    """
    by_doc = anchor_places(docs, together)
    sizes = by_doc.agg(F.sum(F.size("places")).alias("places"), F.sum(F.size("common")).alias("common")).first()
    tasks = (sizes["places"] or 0) // IN_TASK
    more = [tasks] if tasks > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []

    def compare(batches):
        held = [b for b in batches if b.num_rows]
        if held:
            rows = pa.Table.from_batches(held)
            doc = pd.factorize(rows["doc_id"].to_pandas(), sort=True)[0]
            found = repeated_windows(rows["anchor"].to_numpy(), doc, rows["left"].to_pylist(), rows["right"].to_pylist())
            kept = rows.select(["doc_id", "at"]).append_column("windows", pa.array(found)).filter(pa.array(found != 0))
            yield from kept.to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    ends = (surroundings(docs, by_doc.filter(F.size("places") > 0).select("doc_id", "places")).repartition(*more, "anchor")
            .mapInArrow(compare, f"doc_id {kind}, at int, windows long"))
    inside = by_doc.select("doc_id", F.explode("settled").alias("at"), F.lit(2 ** (REACH + 1) - 1).cast("long").alias("windows"))
    found = ends.union(inside)
    if sizes["common"]:
        windows = window_rows(docs, by_doc.filter(F.size("common") > 0).select("doc_id", F.col("common").alias("places")))
        firsts = (windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                  .filter("first < last").select("window", "first"))
        found = found.union(windows.join(firsts, "window").filter("first < doc_id")
                            .select("doc_id", "at", F.expr("shiftleft(1L, r)").alias("windows")))
    return checkpoint(found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("at", "windows"))).alias("places"))
                      .select("doc_id", F.pandas_udf(merged_spans, "array<array<int>>")("places").alias("spans")))


def merged_spans(places: pd.Series) -> pd.Series:
    """Unite the windows of each row's places to spans."""
    def unite(found) -> list[list[int]]:
        at = np.array([p["at"] for p in found])
        windows = np.array([p["windows"] for p in found], np.int64)
        which, r = np.nonzero(windows[:, None] >> np.arange(REACH + 1) & 1)
        starts = np.unique(at[which] - r)
        starts = starts[starts >= 0]
        breaks = np.flatnonzero(np.diff(starts) > LENGTH)
        return [[int(a), int(b) + LENGTH] for a, b in zip(starts[np.r_[0, breaks + 1]], starts[np.r_[breaks, -1]])]

    return pd.Series([unite(x) for x in places])


def remaining(text: str | None, spans: list[list[int]] | None) -> tuple[bytes, int, int, int]:
    """What is left of a text's bytes, its length, and how many bytes and separate runs went."""
    data = (text or "").encode("utf-8", "replace")
    kept, at, removed, runs, last = [], 0, 0, 0, None
    for start, end in spans if spans is not None else ():
        start, end = max(at, start), min(len(data), end)
        if start < end:
            kept.append(data[at:start])
            removed, runs, at, last = removed + end - start, runs + (start != last), end, end
    return b"".join([*kept, data[at:]]), len(data), removed, runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every passage from ``text`` that an earlier document has; a character cut in two goes whole."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if found is None else remaining(text, found)[0].decode("utf-8", "ignore")
                          for text, found in zip(texts, spans)], dtype=object)

    own = docs.columns
    return (docs.join(repeated_spans(docs).withColumnRenamed("spans", "_spans"), "doc_id", "left")
            .withColumn("text", cut("text", "_spans")).select(*own))


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeats takes from every document, and a digest of what it leaves."""
    release_shuffles(spark)
    docs = read_documents(spark, data_dir, "doc_id", "text")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def describe(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [remaining(*x) for x in zip(texts, spans)]
        return pd.DataFrame([(n, removed, runs, hashlib.sha256(kept).hexdigest()) for kept, n, removed, runs in rows],
                            columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (docs.join(repeated_spans(docs), "doc_id", "left")
            .select("doc_id", describe("text", "spans").alias("d")).select("doc_id", "d.*"))
