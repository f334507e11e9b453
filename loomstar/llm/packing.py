"""Best-fit packing of tokenised documents into training sequences.

Lengths are whole numbers up to the sequence length, so the best packing depends
only on how many pieces there are of each length. That histogram, of fixed size
however large the corpus, is packed on the driver:

1. Pieces longer than a third of a sequence share one at most in pairs. Going
   from the longest down, each is matched with the longest one that still fits.
2. Shorter pieces, longest first, each go to the sequence with the smallest gap
   that takes them; a new one is opened only when no gap does.

The plan says where the pieces of a length go by their rank within the length.
Ranks are counted in Spark over hashed groups, so neither a length that a third
of all pieces share nor the corpus as a whole ever meets in one task.

Edge cases: a null or empty text is a document of only the closing id. Repeated
rows are packed as separate documents. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from ..sources.store import stage
from .common import read_documents

SEQUENCE_LENGTH = 2048
# The id that closes every document.
END_ID = 0
# Pieces that are ranked together, about.
RANKED_TOGETHER = 20_000


class Placement(NamedTuple):
    """``count`` pieces of one length, from rank ``first`` on, dealt in turn to ``bins`` sequences."""

    length: int
    first: int
    count: int
    bin: int
    bins: int
    offset: int


class Packer:
    """Packs a histogram of lengths; groups of sequences with equal content are handled as one."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self.used = 0
        self.gaps: list[int] = []
        self.open: dict[int, list[tuple[int, int]]] = {}
        self.rank: dict[int, int] = {}

    def place(self, length: int, first_bin: int, bins: int, each: int, gap: int) -> int:
        """Put ``each`` pieces into every one of these sequences; the gap that is left."""
        first = self.rank.get(length, 0)
        self.placements.append(Placement(length, first, bins * each, first_bin, bins, self.capacity - gap))
        self.rank[length] = first + bins * each
        return gap - each * length

    def keep(self, gap: int, first_bin: int, bins: int) -> None:
        if gap and bins:
            if gap not in self.open:
                insort(self.gaps, gap)
                self.open[gap] = []
            self.open[gap].append((first_bin, bins))

    def fill(self, length: int, count: int, first_bin: int, bins: int, gap: int) -> int:
        """Fill sequences one after the other as far as the pieces go; how many pieces remain."""
        each = gap // length
        full = min(bins, count // each)
        if full:
            self.keep(self.place(length, first_bin, full, each, gap), first_bin, full)
            first_bin, bins, count = first_bin + full, bins - full, count - full * each
        if bins and count:
            self.keep(self.place(length, first_bin, 1, count, gap), first_bin, 1)
            first_bin, bins, count = first_bin + 1, bins - 1, 0
        self.keep(gap, first_bin, bins)
        return count

    def pack(self, histogram: dict[int, int]) -> list[Placement]:
        left = {k: n for k, n in histogram.items() if n}
        large = sorted(k for k in left if 3 * k > self.capacity)
        while large:
            longest = large[-1]
            fits = bisect_left(large, self.capacity - longest + 1) - 1
            partner = large[fits] if fits >= 0 else None
            if partner == longest and left[longest] == 1:
                partner = large[fits - 1] if fits else None
            if partner is None:
                bins = left[longest]
            elif partner == longest:
                bins = left[longest] // 2
            else:
                bins = min(left[longest], left[partner])
            gap = self.place(longest, self.used, bins, 1, self.capacity)
            left[longest] -= bins
            if partner is not None:
                gap = self.place(partner, self.used, bins, 1, gap)
                left[partner] -= bins
            self.keep(gap, self.used, bins)
            self.used += bins
            large = [k for k in large if left[k]]
        for length in sorted((k for k in left if 3 * k <= self.capacity), reverse=True):
            count = left[length]
            while count:
                at = bisect_left(self.gaps, length)
                if at == len(self.gaps):
                    bins = -(-count // (self.capacity // length))
                    count = self.fill(length, count, self.used, bins, self.capacity)
                    self.used += bins
                    break
                gap = self.gaps.pop(at)
                for first_bin, bins in self.open.pop(gap):
                    if count:
                        count = self.fill(length, count, first_bin, bins, gap)
                    else:
                        self.keep(gap, first_bin, bins)
        return self.placements


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Start and ids of each piece; only the first of several may be shorter than a sequence."""
    first = len(ids) % capacity or capacity
    return [(a, ids[a:b]) for a, b in zip([0, *range(first, len(ids), capacity)],
                                          range(first, len(ids) + 1, capacity))]


# How a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder for the byte-level BPE vocabulary in a ``tokenizers`` file.

    It gives the same ids several times faster. Its ids have to follow the order
    of the merges, as they do in files trained by that library. Where the name of
    an added token, such as ``<|endoftext|>``, stands in a text, it is that token.
    """
    # Such files write each byte as one printable character: itself if it has one, else one from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    model = json.loads(tokenizer_json)
    added = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
    ranks = {bytes(map(byte_of.__getitem__, token)): i
             for token, i in model["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@cache
def slow_tokenizer(tokenizer_json: str) -> Tokenizer:
    return Tokenizer.from_str(tokenizer_json)


def document_ids(encoding: tiktoken.Encoding, text: str | None, tokenizer_json: str) -> np.ndarray:
    """The ids of a whole text and the closing id."""
    try:
        ids = encoding.encode(text or "", allowed_special="all")
    except ValueError:
        # The fast encoder gives up on a million blanks in a row.
        ids = slow_tokenizer(tokenizer_json).encode(text, add_special_tokens=False).ids
    return np.array([*ids, END_ID], dtype="<u4")


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode ``doc_id, text`` and cut what is longer than a sequence: one row per piece."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        encoding = byte_level_encoding(shared.value)
        for batch in batches:
            rows = [(doc, i, start, len(ids), ids)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for i, (start, ids) in enumerate(cut(document_ids(encoding, text, shared.value), capacity))]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in
                       enumerate([batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64()])]
            ends = np.cumsum([0, *[r[3] for r in rows]], dtype=np.int32)
            ids = np.concatenate([np.zeros(0, np.int32), *[r[4] for r in rows]], dtype=np.int32, casting="unsafe")
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                                             ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece int, start long, length long, ids array<int>")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, by: list[str] | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces of one length are ranked by the columns ``by``, or else by all.

    ``pieces`` is read several times and has to be the same each time: pass a
    stored table or a checkpoint.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pd.DataFrame(Packer(capacity).pack(histogram), columns=Placement._fields).astype("int64")
    placements = spark.createDataFrame(
        plan, "length long, first long, count long, bin long, bins long, offset long")

    groups = max(1, sum(histogram.values()) // RANKED_TOGETHER)
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    grouped = pieces.select(*own, F.pmod(F.xxhash64(*(by or own)), F.lit(groups)).alias("_group"))
    counted = grouped.groupBy("length", "_group").count()
    before = counted.selectExpr(
        "length", "_group",
        "sum(count) OVER (PARTITION BY length ORDER BY _group) - count AS _before")
    order = ", ".join(f"`{c}`" for c in by or own)
    ranked = (grouped.join(before, ["length", "_group"])
              .withColumn("_rank", F.expr("_before - 1 + row_number() OVER "
                                          f"(PARTITION BY length, _group ORDER BY {order})")))
    # The plan's size is bounded by the sequence length, whatever the corpus.
    p = F.broadcast(placements.select(*[F.col(c).alias(f"_{c}") for c in placements.columns]))
    placed = ranked.join(p, (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first"))
                         & (F.col("_rank") < F.col("_first") + F.col("_count")))
    nth = F.col("_rank") - F.col("_first")
    return placed.select(*own, (F.col("_bin") + nth % F.col("_bins")).alias("sequence_id"),
                         (F.col("_offset") + F.floor(nth / F.col("_bins")) * F.col("length")).alias("offset"))


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The CRC-32 of each list of ids, as little-endian numbers of four bytes."""
    values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise ``doc_id, text`` and pack the pieces: one row per piece, with its ``ids`` and its place in a sequence."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    pieces = stage(tokenized_pieces(docs, tokenizer_json, capacity)
                   .withColumns({"_digest": F.xxhash64("ids"), "_row": F.monotonically_increasing_id()}), "pieces")
    # Ranking sorts all pieces, so the ids join only afterwards. Rows are numbered, as ``doc_id`` may repeat.
    placed = pack(pieces.drop("ids"), capacity, ["doc_id", "piece", "start", "length", "_digest"])
    return placed.join(pieces.select("_row", "ids"), "_row").select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document with the tokenizer in the folder that TOKENIZER_DIR names; a checksum stands for the ids."""
    packed = pack_documents(read_documents(spark, data_dir, "doc_id", "text"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
