"""Log probabilities of texts under a causal self-attention model and under word counts.

The model predicts one subword id after the other from those before it: one layer of
causal self-attention over learned embeddings, in numpy. It tells the commonest ids apart;
the others form groups of similar frequency, within which an id counts by its frequency
in all training texts. A text of any length is read in overlapping
windows. Each starts with ids that were scored before, so every id is scored once and
with enough context, and windows of many texts are worked out together.

Training takes two steps, and its work grows with the corpus:

1. Starting weights come from windows of some training texts, ``FIRST_WINDOWS`` to twice as many.
2. Each task improves them on all windows of its training texts, which together hold every
   id, and the results are averaged by the number of windows.

The plain score beside it multiplies smoothed frequencies of words, counted over all
training texts (see ``corpus_counts``).

Edge cases: a null or empty text has only its closing token. Repeated rows count as
separate documents, and a null ``doc_id`` belongs to the training texts. Without training
texts every word is unknown and every id as likely as any other. An empty table gives an
empty result. Other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import bound_batches
from .common import fold, read_documents
from .corpus_counts import blocks, documents_of, per_document, totals, with_values
from .encoding import ByteLevelEncoder, parts

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# The closing token; no word holds a line break.
END = b"\n"
# Ids of a window, and how many of them are context that was scored before.
WINDOW, CONTEXT = 32, 8
# The model tells apart CLUSTERS * MEMBERS symbols: the commonest ids, and GROUPS groups of the others.
CLUSTERS, MEMBERS, GROUPS = 24, 24, 64
SYMBOLS = CLUSTERS * MEMBERS
START = SYMBOLS
WIDTH, HIDDEN = 16, 32
FIRST_WINDOWS = 6_000
# Windows that are learned from together, at first and later on, and windows that are scored together.
BATCH, LATER_BATCH, SCORED_TOGETHER = 64, 256, 128


def text_ids(encoder: ByteLevelEncoder, text: str | None) -> np.ndarray:
    """The subword ids of a whole text and the closing id."""
    return np.array([i for part in parts(text or "") for i in encoder.encode(part)] + [encoder.size], np.int32)


class Symbols:
    """What the model tells apart, and how likely each id is within its symbol."""

    def __init__(self, counts: np.ndarray):
        order, own = np.argsort(-counts, kind="stable"), SYMBOLS - GROUPS
        share = np.cumsum(counts[order[own:]] + 1.0)
        self.of = np.empty(len(counts), np.int64)
        self.of[order[:own]] = np.arange(own)
        self.of[order[own:]] = own + np.minimum(GROUPS - 1, share / share[-1] * GROUPS).astype(np.int64)
        held = np.bincount(self.of, counts + 1.0, SYMBOLS)
        self.within = np.log((counts + 1.0) / held[self.of])


def log_odds(scores: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the natural log probability of the wanted column, and the probabilities of all."""
    rows = np.arange(len(wanted))
    scores -= scores.max(axis=1, keepdims=True)
    chosen = scores[rows, wanted]
    np.exp(scores, out=scores)
    total = scores.sum(axis=1)
    return chosen - np.log(total), scores / total[:, None]


class AttentionModel:
    """One layer of causal self-attention: symbols up to a place give the odds of the next one.

    A symbol's odds are those of its cluster times its own within the cluster.
    """

    def __init__(self, weights: list[np.ndarray] | None = None):
        rng = np.random.default_rng(1)
        shapes = [(SYMBOLS + 1, WIDTH), (WINDOW, WIDTH), (WIDTH, 3 * WIDTH), (2 * WIDTH, HIDDEN), (HIDDEN,),
                  (HIDDEN, CLUSTERS), (CLUSTERS,), (CLUSTERS, HIDDEN, MEMBERS), (CLUSTERS, MEMBERS)]
        self.weights = weights or [rng.normal(0, 0.2, s).astype(np.float32) for s in shapes]
        self.moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        self.steps = 0
        self.later = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)

    def hidden(self, seen: np.ndarray) -> tuple:
        """Hidden values for each place of windows of symbols, and what the gradients need."""
        embed, place, project, mix, shift = self.weights[:5]
        x = embed[seen] + place
        q, k, v = np.split((x.reshape(-1, WIDTH) @ project).reshape(*seen.shape, -1), 3, axis=2)
        odds = (q / np.float32(np.sqrt(WIDTH))) @ k.transpose(0, 2, 1)
        odds += self.later
        odds -= odds.max(axis=2, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=2, keepdims=True)
        both = np.concatenate([x, odds @ v], axis=2)
        hidden = both.reshape(-1, 2 * WIDTH) @ mix
        hidden += shift
        return np.maximum(hidden, 0, out=hidden).reshape(*seen.shape, -1), both, x, q, k, v, odds

    def by_cluster(self, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        cluster = wanted // MEMBERS
        order = np.argsort(cluster, kind="stable")
        ends = np.searchsorted(cluster[order], np.arange(CLUSTERS + 1))
        return ((j, order[a:b]) for j, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b)

    def log_likelihood(self, hidden: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Natural log probability of each wanted symbol, from rows of hidden values."""
        clusters, bias, members, member_bias = self.weights[5:]
        out = log_odds(hidden @ clusters + bias, wanted // MEMBERS)[0]
        for j, rows in self.by_cluster(wanted):
            out[rows] += log_odds(hidden[rows] @ members[j] + member_bias[j], wanted[rows] % MEMBERS)[0]
        return out

    def learn(self, windows: np.ndarray, rate: float) -> None:
        """One step of Adam on windows of symbols; places without a symbol (-1) don't count."""
        embed, place, project, mix, _, clusters, bias, members, member_bias = self.weights
        seen, real = np.maximum(windows[:, :-1], 0), np.nonzero(windows[:, 1:] >= 0)
        wanted = windows[:, 1:][real]
        hidden, both, x, q, k, v, odds = self.hidden(seen)
        rows = hidden[real]

        def error(scores: np.ndarray, column: np.ndarray) -> np.ndarray:
            off = log_odds(scores, column)[1]
            off[np.arange(len(column)), column] -= 1
            return off / np.float32(len(wanted))

        off = error(rows @ clusters + bias, wanted // MEMBERS)
        d_rows, d_clusters, d_bias = off @ clusters.T, rows.T @ off, off.sum(axis=0)
        d_members, d_member_bias = np.zeros_like(members), np.zeros_like(member_bias)
        for j, at in self.by_cluster(wanted):
            off = error(rows[at] @ members[j] + member_bias[j], wanted[at] % MEMBERS)
            d_rows[at] += off @ members[j].T
            d_members[j], d_member_bias[j] = rows[at].T @ off, off.sum(axis=0)
        d_hidden = np.zeros_like(hidden)
        d_hidden[real] = d_rows
        d_hidden *= hidden > 0
        d_x, d_seen = np.split(d_hidden @ mix.T, 2, axis=2)
        d_odds = d_seen @ v.transpose(0, 2, 1)
        d_odds = odds * (d_odds - (d_odds * odds).sum(axis=2, keepdims=True)) / np.float32(np.sqrt(WIDTH))
        d_qkv = np.concatenate([d_odds @ k, d_odds.transpose(0, 2, 1) @ q, odds.transpose(0, 2, 1) @ d_seen], axis=2)
        d_x = d_x + d_qkv @ project.T
        d_embed = np.stack([np.bincount(seen.ravel(), d, len(embed)) for d in d_x.reshape(-1, WIDTH).T], axis=1)

        def flat(a: np.ndarray) -> np.ndarray:
            return a.reshape(-1, a.shape[-1])

        gradients = [d_embed, d_x.sum(axis=0), flat(x).T @ flat(d_qkv), flat(both).T @ flat(d_hidden), flat(d_hidden).sum(axis=0),
                     d_clusters, d_bias, d_members, d_member_bias]
        self.steps += 1
        for weight, gradient, (mean, square) in zip(self.weights, gradients, self.moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            weight -= rate * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-8)

    def score(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural log probability of texts that end at ``ends`` in ``symbols``, every symbol scored once."""
        starts = np.concatenate([[0], ends[:-1]])
        # A text's windows start a fixed number of symbols apart; all but the first begin with known context.
        count = np.maximum(1, -(-(ends - starts - CONTEXT) // (WINDOW - CONTEXT)))
        owner = np.repeat(np.arange(len(ends)), count)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        first = starts[owner] + number * (WINDOW - CONTEXT)
        out = np.zeros(len(ends))
        for a in range(0, len(owner), SCORED_TOGETHER):
            of = owner[a:a + SCORED_TOGETHER]
            places = first[a:a + SCORED_TOGETHER, None] + np.arange(WINDOW)
            wanted = symbols[np.minimum(places, len(symbols) - 1)]
            before = np.where(places == starts[of, None], START, symbols[np.minimum(places, len(symbols)) - 1])
            fresh = (places < ends[of, None]) & ((number[a:a + SCORED_TOGETHER, None] == 0) | (np.arange(WINDOW) >= CONTEXT))
            window, place = np.nonzero(fresh)
            found = self.log_likelihood(self.hidden(before)[0][window, place], wanted[window, place])
            out += np.bincount(of[window], found, len(ends))
        return out


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of lists, and where each list ends in them."""
    ends = column.offsets.to_numpy()
    return column.flatten().to_numpy(), (ends[1:] - ends[0]).astype(np.int64)


def training_windows(ids: list, symbols: Symbols) -> np.ndarray:
    """Windows of symbols from runs of ids; -1 stands behind the shorter ones."""
    out = np.full((len(ids), WINDOW + 1), -1)
    for row, run in zip(out, ids):
        row[:len(run)] = np.where(np.array(run) < 0, START, symbols.of[run])
    return out


def all_windows(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Windows that hold each symbol of texts, which end at ``ends``, once as one to predict; -1 stands behind the shorter ones."""
    starts = np.concatenate([[0], ends[:-1]])
    count = -(-(ends - starts) // WINDOW)
    owner = np.repeat(np.arange(len(ends)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    places = (starts[owner] + number * WINDOW)[:, None] + np.arange(-1, WINDOW)
    out = np.where(places < ends[owner, None], symbols[np.clip(places, 0, len(symbols) - 1)], -1)
    out[number == 0, 0] = START
    return out


def id_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` ids stands in the lists ``ids``, all of them counted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(lists(batch.column(0))[0], minlength=size)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["id", "n"])

    out = np.zeros(size, np.int64)
    for row in texts.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        out[row["id"]] = row["n"]
    return out


def first_model(windows: np.ndarray) -> AttentionModel:
    """Starting weights, from six passes over some windows."""
    model, rng = AttentionModel(), np.random.default_rng(2)
    order = np.concatenate([rng.permutation(len(windows)) for _ in range(6)])
    starts = range(0, len(order), BATCH)
    for at, rate in zip(starts, np.linspace(0.01, 0.001, len(starts))):
        model.learn(windows[order[at:at + BATCH]], rate)
    return model


def train(texts: DataFrame, size: int) -> tuple[Symbols, AttentionModel]:
    """Learn symbols and model from rows of ``doc_id, ids``, where the last of ``size`` ids closes each text."""
    counts = id_counts(texts, size)
    symbols = Symbols(counts)
    # A window of each text, from a place that follows from its length; -1 opens the text.
    run = F.concat(F.array(F.lit(-1)), "ids")
    windows = texts.select("doc_id", F.slice(run, 1 + F.pmod(17 * F.size("ids"), F.greatest(F.size("ids") - WINDOW, F.lit(1))),
                                             F.lit(WINDOW + 1)).alias("ids"))
    share = max(1, int(counts[-1]) // FIRST_WINDOWS)
    chosen = windows.filter(F.pmod(F.xxhash64("doc_id", "ids"), F.lit(share)) == 0).orderBy("doc_id", "ids").collect()
    model = first_model(training_windows([r["ids"] for r in chosen], symbols))
    shared = texts.sparkSession.sparkContext.broadcast((symbols, model.weights))

    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        own, seen = AttentionModel([w.copy() for w in weights]), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                ids, ends = lists(batch.column(0).slice(start, 512))
                found = all_windows(known.of[ids], ends)
                for at in range(0, len(found), LATER_BATCH):
                    own.learn(found[at:at + LATER_BATCH], 0.001)
                seen += len(found)
        if seen:
            values = np.concatenate([w.ravel() for w in own.weights]).astype(float) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values), pa.array([seen] * len(values))],
                                             ["place", "value", "n"])

    improved = (texts.select("ids").mapInArrow(improve, "place long, value double, n long").groupBy("place")
                .agg((F.sum("value") / F.sum("n")).alias("value")).orderBy("place").collect())
    if improved:
        values, ends = np.array([r["value"] for r in improved], np.float32), np.cumsum([w.size for w in model.weights])[:-1]
        model.weights = [v.reshape(w.shape) for v, w in zip(np.split(values, ends), model.weights)]
    return symbols, model


def encoded(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Store ``doc_id, text, held_out`` as subword ids and as words in blocks, to which training texts add their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    columns = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def count(batches):
        encoder = ByteLevelEncoder(shared.value)
        for batch in batches:
            for doc, text, held in zip(*batch.columns):
                text, held = text.as_py(), held.as_py()
                words = Counter(WORD.findall((text or "").encode().lower()))
                words[END] = 1
                yield (doc.as_py(), held, words.total(), text_ids(encoder, text)), words, int(not held), 0

    return blocks(docs, count, columns, pa.binary(), "doc_id long, held_out boolean, n_tokens long, ids array<int>, keys array<binary>")


def with_score(texts: DataFrame, symbols: Symbols, model: AttentionModel) -> DataFrame:
    """Replace each text's ``ids`` by the model's log10 probability of them, ``score``."""
    shared = texts.sparkSession.sparkContext.broadcast((symbols, model.weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        scorer = AttentionModel(weights)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids, ends = lists(part.column("ids"))
                within = np.add.reduceat(known.within[ids], np.concatenate([[0], ends[:-1]]))
                found = (scorer.score(known.of[ids], ends) + within) / np.log(10)
                yield part.drop_columns(["ids"]).append_column("score", pa.array(found))

    kept = texts.drop("ids")
    return texts.select(*kept.columns, "ids").mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())]))


def score_documents(docs: DataFrame, held_out: Column, tokenizer_json: str) -> DataFrame:
    """Score ``doc_id, text``, after learning from the rows that ``held_out`` doesn't mark.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of its words by smoothed
    frequency. ``n_tokens`` and ``n_known`` count the words and the end, ``train_tokens`` those of training texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    stored = encoded(docs, tokenizer_json)
    texts = documents_of(stored)
    symbols, model = train(texts.filter(~F.col("held_out")), ByteLevelEncoder(tokenizer_json).size + 1)
    counts = totals(stored)
    size = counts.agg(F.sum("total"), F.count_if(F.col("total") > 0)).first()
    train_tokens, distinct = int(size[0] or 0), int(size[1])

    def finish(found: pa.Table, value: dict[str, np.ndarray]) -> pa.Table:
        base = np.log10((value["total"] + 1) / (train_tokens + distinct + 1))
        return (found.select(["doc_id", "held_out", "n_tokens", "score"])
                .append_column("n_known", pa.array(per_document(found, (value["total"] > 0).astype(np.int64))))
                .append_column("train_tokens", pa.array(np.full(found.num_rows, train_tokens)))
                .append_column("base_score", pa.array(per_document(found, base))))

    schema = "doc_id long, held_out boolean, n_tokens long, score double, n_known long, train_tokens long, base_score double"
    return with_values(with_score(texts, symbols, model), stored, counts, finish, schema).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; those in one fold of seven are held out of training."""
    bound_batches(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return score_documents(read_documents(spark, data_dir, "doc_id", "text"), fold("doc_id", 7) == 2, file.read())
