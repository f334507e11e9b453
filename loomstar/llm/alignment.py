"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

A text is encoded by a byte-level and by a SentencePiece vocabulary. The running
sums of both token lengths are kept as dictionaries from end to place; the ends that
both have, in order, cut the two lists of ids into groups. Within a group, tokens
whose byte ranges overlap are linked.

``align`` returns the groups. ``link_statistics`` also says how common each
document's links are: a pair of ids counts once for each document that links it.

Long texts are encoded and aligned in parts, cut at single blanks between two words,
where neither vocabulary has a token across. So memory follows the longest part.

Edge cases: a null or empty text has no tokens, and neither has one that a vocabulary
can't spell back byte for byte. Names of special tokens in a text are plain text.
Repeated rows count as separate documents, ids may be null, an empty table gives an
empty result, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_documents
from .corpus_counts import blocks, documents_of, per_document, totals, with_values
from .encoding import ByteLevelEncoder, parts

BLANK = "▁"
# A pair of ids is one number: the first id times this, plus the second.
PAIR = 2 ** 32


class Aligned(NamedTuple):
    """Tokens of a part of a text: both lists of ids, their byte ends, and where the groups end in each list."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray


def align_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where both lists of token ends agree, as numbers of tokens before that end in each list."""
    a_at = dict(zip(a_ends.tolist(), range(1, len(a_ends) + 1)))
    b_at = dict(zip(b_ends.tolist(), range(1, len(b_ends) + 1)))
    # Dictionaries keep their order, so the common ends come out sorted.
    common = list(filter(b_at.__contains__, a_at))
    return (np.fromiter(map(a_at.__getitem__, common), np.int64, len(common)),
            np.fromiter(map(b_at.__getitem__, common), np.int64, len(common)))


def links(part: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens with overlapping bytes.

    Each stretch between two neighbouring ends lies in one token of each list. No stretch
    crosses the end of a group, so this expands every group's slices, all at once.
    """
    # A stable sort merges two sorted runs.
    ends = np.sort(np.concatenate([part.a_ends, part.b_ends]), kind="stable")
    ends = ends[np.append(ends[1:] != ends[:-1], True)]
    return np.searchsorted(part.a_ends, ends), np.searchsorted(part.b_ends, ends)


class Spellings:
    """Ids as text, followed by a comma, or by another sign at the end of a group."""

    def __init__(self, size: int, closing: str):
        self.size = size
        self.texts = np.array([f"{i}{sign}" for sign in (",", closing) for i in range(size)], object)

    def of(self, ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        places = ids.copy()
        places[cuts - 1] += self.size
        return self.texts[places]


class Vocabularies:
    """Both encoders, and the bytes of each of their tokens."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.byte_level = ByteLevelEncoder(tokenizer_json)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = self.byte_level.token_bytes()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace(BLANK, " ").encode()
                        for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        self.a_texts, self.b_texts = Spellings(len(self.a_bytes), "|"), Spellings(len(self.b_bytes), ";")
        self.a_lengths, self.b_lengths = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        self.splits = not any(BLANK in p.lstrip(BLANK) for p in map(self.pieces.id_to_piece, range(len(self.b_bytes))))

    def group_text(self, part: Aligned) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        # Each id stands behind all ids of earlier groups, and the second list's also behind those of its own group.
        a_sizes, b_sizes = np.diff(part.a_cuts, prepend=0), np.diff(part.b_cuts, prepend=0)
        out = np.empty(len(part.a) + len(part.b), object)
        out[np.arange(len(part.a)) + np.repeat(part.b_cuts - b_sizes, a_sizes)] = self.a_texts.of(part.a, part.a_cuts)
        out[np.arange(len(part.b)) + np.repeat(part.a_cuts, b_sizes)] = self.b_texts.of(part.b, part.b_cuts)
        return "".join(out.tolist())[:-1]

    def align(self, text: str | None) -> list[Aligned]:
        """A text's aligned parts, none if a vocabulary can't spell it."""
        found = []
        # Pieces add the blank that stands before each part themselves.
        for part in (parts(" " + text) if self.splits else [" " + text]) if text else []:
            a, b, data = self.byte_level.encode(part), self.pieces.encode(part[1:]), part.encode()
            if b"".join(map(self.b_bytes.__getitem__, b)) != data:
                return []
            a, b = np.array(a, np.int64), np.array(b, np.int64)
            a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
            # Byte-level tokens are stretches of the text itself, so they spell it if nothing is missing.
            if a_ends[-1] != len(data):
                return []
            found.append(Aligned(a, b, a_ends, b_ends, *align_ends(a_ends, b_ends)))
        return found


def align(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Per document (``doc_id, text``) its ``groups``: the ids ``a`` and ``b`` that cover the same bytes."""
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Vocabularies(*shared.value)
        kind = pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))]))
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                groups = [{"a": a, "b": b} for p in both.align(text.as_py())
                          for a, b in zip(np.split(p.a, p.a_cuts[:-1]), np.split(p.b, p.b_cuts[:-1]))]
                yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()], pa.int64()), pa.array([groups], kind)], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>")


def link_statistics(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Per document its tokens, groups and links, and how common its links are in the whole corpus.

    ``n_best`` counts the links that no other link of the same first id beats, and
    ``count_sum`` adds up in how many documents each link stands.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, model))
    columns = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                         ("n_links", pa.int64()), ("groups_sha256", pa.string())])
    ddl = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"

    def count(batches):
        both = Vocabularies(*shared.value)
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                sizes, digest, pairs = np.zeros(4, np.int64), hashlib.sha256(), Counter()
                for i, p in enumerate(both.align(text.as_py())):
                    a, b = links(p)
                    sizes += len(p.a), len(p.b), len(p.a_cuts), len(a)
                    digest.update((";" * (i > 0) + both.group_text(p)).encode())
                    pairs.update((p.a[a] * PAIR + p.b[b]).tolist())
                yield (doc.as_py(), *sizes.tolist(), digest.hexdigest() if sizes[0] else ""), pairs, 0, 1

    stored = blocks(docs.select(F.col("doc_id").cast("long"), "text"), count, columns, pa.int64(), f"{ddl}, keys array<long>")
    counts = totals(stored).withColumn("a", F.expr(f"key div {PAIR}"))
    best = counts.groupBy("a").agg(F.max("total").alias("most"))
    values = counts.join(best, "a").select("key", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))

    def finish(found: pa.Table, value: dict[str, np.ndarray]) -> pa.Table:
        return found.select(columns.names).append_column("n_best", pa.array(per_document(found, value["best"]))) \
            .append_column("count_sum", pa.array(per_document(found, value["total"])))

    return with_values(documents_of(stored), stored, values, finish, f"{ddl}, n_best long, count_sum long").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def read_vocabularies(folder: str) -> tuple[str, bytes]:
    """The tokenizer files of a folder: the byte-level JSON and the SentencePiece model."""
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return file.read(), model.read()


def alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the two vocabularies in the folder that TOKENIZER_DIR names over every document."""
    return link_statistics(read_documents(spark, data_dir, "doc_id", "text"), *read_vocabularies(os.environ["TOKENIZER_DIR"]))
