"""Language identification by prediction by partial matching.

For every language a context tree is grown from labelled text: it counts which
byte followed each context of none to three bytes. A byte's code length under a
language comes from the longest context in which it was seen, plus the price of
an escape for each longer context in which it was not. After training the
statistics are frozen, so every code length is fixed and is looked up in a table
of contexts by next byte. A text gets the language that codes all of it in the
fewest bits.

Letters count in lower case and all other ASCII characters as blanks. Bytes that
no training text has share a symbol.

Only the training sample is bounded (``rows_per_language``); prediction reads
whole texts.

Edge cases: a null text, or one without letters, is ``und`` with score 0; so is
every text when there is nothing to learn from. Equal code lengths go to the
language that sorts first. Repeated rows are predicted one by one. Other columns
pass through untouched, except that ones named like the results are replaced.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold, read_documents

UNDETERMINED = "und"
# Labelled documents per language that the trees are grown from, about.
ROWS_PER_LANGUAGE = 1500
# A context of three bytes is kept if it makes up this share of some language's training text, so
# languages with little text keep all of theirs.
LEAST_SHARE = 2e-5
# Bytes that are counted or scored at once.
BLOCK = 1 << 20

# Lower-case letters and bytes outside ASCII stand for themselves, all others for a blank.
PLAIN = np.array([b if b >= 128 or chr(b).islower() else 32 for b in range(256)], dtype=np.uint8)


def plain_bytes(text: str) -> np.ndarray:
    """The text's letters in UTF-8, after the three blanks that every text starts with."""
    return PLAIN[np.frombuffer(b"   " + text.lower().encode("utf-8", "replace") + b" ", np.uint8)]


class ContextTrees:
    """Frozen code lengths in bits, for each context, next symbol and language."""

    def __init__(self, counts: pd.DataFrame):
        """``counts``: how often (``n``) four bytes (``gram``, as one number) occur in each ``lang``."""
        self.languages = sorted(counts["lang"].unique())
        grams = counts["gram"].to_numpy(np.uint32)
        n = counts["n"].to_numpy(float)
        bytes_seen = np.unique(grams & 255)
        self.symbols = symbols = len(bytes_seen) + 1
        symbol = np.zeros(256, np.int32)
        symbol[bytes_seen] = np.arange(1, symbols)
        self.symbol = symbol
        a, b, c, d = (symbol[(grams >> shift) & 255] for shift in (24, 16, 8, 0))
        which = np.searchsorted(self.languages, counts["lang"].to_numpy(str)) if self.languages else grams
        sizes = np.bincount(which, weights=n, minlength=len(self.languages))

        # One row per context that is kept, beginning with equal chances; ``row`` gives each context's longest kept ending.
        bits = np.full((len(self.languages), 1, symbols), np.log2(symbols), np.float32)
        row = np.zeros(1, np.int32)
        for order, context in enumerate((0 * c, c, b * symbols + c, (a * symbols + b) * symbols + c)):
            found, at = np.unique(context, return_inverse=True)
            totals = np.zeros((len(self.languages), len(found)))
            np.add.at(totals, (which, at), n)
            kept = (totals >= LEAST_SHARE * sizes[:, None]).any(axis=0) if order == 3 else np.ones(len(found), bool)
            place, used = np.cumsum(kept) - 1, kept[at]
            seen = np.zeros((len(self.languages), int(kept.sum()), symbols), np.float32)
            np.add.at(seen, (which[used], place[at[used]], d[used]), n[used])
            row = row[np.arange(symbols ** order) % len(row)]
            longer = self._extend(seen, bits[:, row[found[kept]]])
            row[found[kept]] = bits.shape[1] + np.arange(longer.shape[1])
            bits = np.concatenate([bits, longer], axis=1)
        self.row = row
        self.bits = np.ascontiguousarray(bits.transpose(1, 2, 0).reshape(bits.shape[1] * symbols, len(self.languages)))

    @staticmethod
    def _extend(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Code lengths in contexts with these counts, given those in the contexts one byte shorter."""
        total, kinds = seen.sum(axis=2, keepdims=True), (seen > 0).sum(axis=2, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            # A context gives bytes it never saw as much weight as it saw different ones.
            found, escape = np.log2((total + kinds) / seen), np.log2((total + kinds) / kinds)
        return np.where(total == 0, shorter, np.where(seen > 0, found, escape + shorter)).astype(np.float32)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that the whole text takes under each language."""
        s, bits = self.symbol[plain_bytes(text)], np.zeros(len(self.languages))
        for start in range(0, len(s) - 3, BLOCK):
            part = s[start:start + BLOCK + 3]
            context = (part[:-3] * self.symbols + part[1:-2]) * self.symbols + part[2:-1]
            bits += self.bits[self.row[context] * self.symbols + part[3:]].sum(axis=0, dtype=float)
        return bits


def counted_grams(texts: Iterator[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' groups of four bytes and how often each occurs, counted anew for every block of text."""
    held: list[np.ndarray] = []
    size = 0
    for text in texts:
        plain = plain_bytes(text)
        for start in range(0, len(plain) - 3, BLOCK):
            b = plain[start:start + BLOCK + 3].astype(np.uint32)
            held.append(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:])
            size += len(held[-1])
            if size >= BLOCK:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, size = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          rows_per_language: int = ROWS_PER_LANGUAGE) -> ContextTrees:
    """Grow the trees from about ``rows_per_language`` labelled rows of each language."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    sample = rows.sampleBy("lang", {k: min(1.0, rows_per_language / n) for k, n in sizes.items()}, seed=11)

    def count(batches):
        for batch in batches:
            table = pd.DataFrame({"text": batch.column(0).to_pylist(), "lang": batch.column(1).to_pylist()})
            for language, texts in table.groupby("lang")["text"]:
                for found, n in counted_grams(texts):
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(found)), pa.array(found.astype(np.int64)),
                                                      pa.array(n)], ["lang", "gram", "n"])

    return ContextTrees(sample.mapInArrow(count, "lang string, gram long, n long")
                        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def identify(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the prediction's probability if all languages are as frequent."""
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            lettered = pc.match_substring_regex(pa.array(texts, pa.string()), r"\pL").to_pylist()
            rows = []
            for value, has_letters in zip(texts, lettered):
                if not has_letters or not model.languages:
                    rows.append((UNDETERMINED, 0.0))
                    continue
                bits = model.code_lengths(value)
                best = int(bits.argmin())
                rows.append((model.languages[best], float(1 / np.exp2(bits[best] - bits).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return kept.withColumn("_p", predict(F.col(text))).select(*kept.columns, "_p.lang_pred", "_p.score")


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with trees that never saw the held-out fold."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "lang")
    trees = train(docs.filter(fold("doc_id", 4) != 2))
    return (identify(docs.drop("lang"), trees)
            .select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                    "lang_pred", "score"))
