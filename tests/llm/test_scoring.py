"""Ranked search, token alignment and language-model scores against plain versions, on small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from loomstar.llm import alignment, corpus_counts, encoding, ranking, scoring

# Made-up texts with the cases that break text jobs.
ODD = [None, "", "   ", "a", "\n\t", "...!!", "Under the MIT License", "x" * 5000, "é" * 40, "word " * 3000, "a  b \n c", "Ω≈ç√ 日本",
       "one  <|endoftext|> two<s></s>\n", "İstanbul ÀB"]


def words(rng, n, vocabulary=400):
    return " ".join(f"w{int(rng.random() ** 2 * vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = [words(rng, rng.randrange(5, 200)) for _ in range(150)]
    return list(enumerate(ODD + base + base[:15] + ODD))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns named like result columns must not matter.
    return spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id long, text string, lang string, score int").repartition(3)


def best_by_all_pairs(rows, items, k):
    def terms(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))

    held = [(i, terms(t)) for i, t in rows]
    n_docs, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            damping = 25 + 75 * c.total() * n_docs // length
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * damping)) for t, n in terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [1, 10, 500])
def test_ranking_equals_all_pairs(spark, docs, rows, k, monkeypatch):
    monkeypatch.setattr(ranking, "DOCUMENTS_TOGETHER", 40)
    rng = random.Random(5)
    items = [(i, words(rng, 12, 450)) for i in range(30)] + [(100, "W1 w1 w1 İstanbul"), (101, None), (102, "nowhere"), (103, "")]
    table = spark.createDataFrame(items + items[:3], "item_id long, text string")
    got = sorted(tuple(r) for r in ranking.best_documents(docs, table, k).select("item_id", "rank", "doc_id", "score").collect())
    assert got == best_by_all_pairs(rows, items, k)


def test_ranking_takes_several_passes_over_many_items(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(ranking, "ITEM_BYTES", 100)
    items = [(i, f"w{i} w3 w{i + 7}") for i in range(25)]
    got = ranking.best_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 3)
    assert sorted(tuple(r) for r in got.select("item_id", "rank", "doc_id", "score").collect()) == best_by_all_pairs(rows, items, 3)


def test_ranking_of_empty_tables_and_null_ids(spark, docs):
    items = spark.createDataFrame([(None, "alpha")], "item_id long, text string")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ranking.best_documents(none, items).count() == 0
    assert ranking.best_documents(docs, items.limit(0)).count() == 0
    some = spark.createDataFrame([(None, "alpha"), (3, "alpha"), (9, "beta")], "doc_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in ranking.best_documents(some, items).orderBy("rank").collect()] == [
        (None, 1, 3), (None, 2, None)]


def plainly_aligned(text, slow, pieces, byte_of):
    """Groups and linked pairs of a text, by comparing the byte ranges of all tokens."""
    data = " " + (text or "")
    a = [(i, byte_of.a_bytes[i]) for i in slow.encode(data, add_special_tokens=False).ids]
    b = [(i, byte_of.b_bytes[i]) for i in pieces.encode(text or "")]
    if not text or b"".join(t for _, t in a) != data.encode() or b"".join(t for _, t in b) != data.encode():
        return [], Counter(), 0, 0

    def ranges(tokens):
        at = 0
        for i, t in tokens:
            yield i, at, at + len(t)
            at += len(t)

    a, b = list(ranges(a)), list(ranges(b))
    pairs = Counter((i, k) for i, s, e in a for k, u, v in b if s < v and u < e)
    groups, start = [], 0
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append(([i for i, s, e in a if start < e <= end], [i for i, s, e in b if start < e <= end]))
        start = end
    return groups, pairs, len(a), len(b)


def test_alignment_equals_comparing_all_tokens(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    monkeypatch.setattr(corpus_counts, "BLOCK_KEYS", 50)
    rng = random.Random(6)
    made_up = ["".join(rng.choice(["the", "tion", " ", " ", "\n", "é", "ß", "日本", "😀", "x1", "don't", "  ", "ing", "<s>"])
                       for _ in range(rng.randrange(60))) for _ in range(40)]
    texts = [t for t in ODD if len(t or "") < 3000] + made_up + made_up[:10] + ["the", "the▁end", "a" * 300]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    slow = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    slow.encode_special_tokens = True
    files = alignment.read_vocabularies(folder)
    both = alignment.Vocabularies(*files)
    plain = [plainly_aligned(t, slow, both.pieces, both) for t in texts]
    holding = Counter(p for _, pairs, _, _ in plain for p in pairs)
    most = Counter()
    for (a, _), n in holding.items():
        most[a] = max(most[a], n)
    want = {}
    for i, (groups, pairs, n_a, n_b) in enumerate(plain):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        want[i] = (n_a, n_b, len(groups), pairs.total(), sum(n for p, n in pairs.items() if holding[p] == most[p[0]]),
                   sum(n * holding[p] for p, n in pairs.items()), hashlib.sha256(text.encode()).hexdigest() if text else "")
    assert {r[0]: tuple(r[1:]) for r in alignment.link_statistics(docs, *files).collect()} == want
    assert {r.doc_id: [(g.a, g.b) for g in r.groups] for r in alignment.align(docs, *files).collect()} == {
        i: groups for i, (groups, *_) in enumerate(plain)}
    assert alignment.link_statistics(docs.limit(0), *files).count() == 0


def test_long_texts_align_in_parts(monkeypatch):
    both = alignment.Vocabularies(*alignment.read_vocabularies(os.environ["TOKENIZER_DIR"]))
    text = words(random.Random(7), 4000) + "  \n " + "word. And, so  on\tand on " * 2000
    whole = ";".join(map(both.group_text, both.align(text)))
    for size in (5, 1000, 10 ** 9):
        monkeypatch.setattr(encoding, "PART", size)
        assert ";".join(map(both.group_text, both.align(text))) == whole
    assert sum(len(p.a) for p in both.align(" " * 1_200_000)) > 0


def test_scores_of_words_and_of_the_model(spark, rows, docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    got = {r.doc_id: r for r in scoring.score_documents(docs, F.col("doc_id") % 4 == 1, tokenizer_json).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for i, t in rows}
    known = Counter(w for i, words in tokens.items() if i % 4 != 1 for w in words)
    total = known.total()
    assert set(got) == set(tokens)
    for i, words in tokens.items():
        row, base = got[i], sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            i % 4 == 1, len(words), sum(known[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base, rel=1e-9) and row.score < 0
    # Made-up words of few kinds: the model has to do better than an even guess among them on held-out texts.
    held = [i for i, t in rows if i % 4 == 1 and t and t.startswith("w")]
    assert sum(got[i].score for i in held) > sum(got[i].n_tokens for i in held) * math.log10(1 / 50_257)
    empty = scoring.score_documents(docs.limit(0), F.lit(False), tokenizer_json)
    assert empty.count() == 0
    untrained = scoring.score_documents(docs.limit(5), F.lit(True), tokenizer_json).collect()
    assert len(untrained) == 5 and all(r.train_tokens == 0 and r.score < 0 for r in untrained)


def test_training_windows_hold_every_id_once():
    rng, width = np.random.default_rng(6), scoring.WINDOW
    texts = [rng.integers(0, scoring.SYMBOLS, n) for n in (1, width - 1, width, width + 1, 5 * width + 3)]
    windows = scoring.all_windows(np.concatenate(texts), np.cumsum(list(map(len, texts))))
    pairs = [(a, b) for row in windows.tolist() for a, b in zip(row, row[1:]) if b >= 0]
    assert pairs == [pair for t in texts for pair in zip([scoring.START, *t.tolist()], t.tolist())]


def test_model_gradients_and_windows():
    rng, model = np.random.default_rng(3), scoring.AttentionModel()
    windows = rng.integers(0, scoring.SYMBOLS, (5, scoring.WINDOW + 1))
    windows[2, 9:] = -1

    def loss(m):
        real = windows[:, 1:] >= 0
        hidden = m.hidden(np.maximum(windows[:, :-1], 0))[0]
        return -m.log_likelihood(hidden[real], windows[:, 1:][real]).mean()

    before = loss(model)
    for _ in range(60):
        model.learn(windows, 0.01)
    assert loss(model) < before / 2
    # Every symbol is scored once, as in a plain run over the text's windows.
    texts = [rng.integers(0, scoring.SYMBOLS, n) for n in (1, 31, 32, 33, 57, 200)]
    got = model.score(np.concatenate(texts), np.cumsum(list(map(len, texts))))
    for text, score in zip(texts, got):
        want, line = 0.0, np.concatenate([[scoring.START], text])
        for i, symbol in enumerate(text):
            start = max(0, -(-(i + 1 - scoring.WINDOW) // (scoring.WINDOW - scoring.CONTEXT))) * (scoring.WINDOW - scoring.CONTEXT)
            seen = np.zeros(scoring.WINDOW, int)
            seen[:i + 1 - start] = line[start:i + 1]
            want += model.log_likelihood(model.hidden(seen[None])[0][0, i - start:i - start + 1], np.array([symbol]))[0]
        assert score == pytest.approx(want, rel=1e-4)
    # The odds of all symbols at one place add up to one.
    hidden = np.repeat(model.hidden(windows[:1, :-1])[0][0, 7:8], scoring.SYMBOLS, axis=0)
    assert np.exp(model.log_likelihood(hidden, np.arange(scoring.SYMBOLS))).sum() == pytest.approx(1, rel=1e-4)
