"""Text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import hashlib
import json
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from loomstar.llm import extraction, jaccard, language, licenses, packing, quality, repeats, segmentation

# Made-up texts with the cases that break text jobs.
ODD = [None, "", "   ", "a", "\n\t", "...!!", "Under the MIT License", "x" * 5000, "é" * 40, "word " * 3000, "a  b \n c", "Ω≈ç√ 日本",
       "one  <|endoftext|> two<|endoftext|><|endoftext|>\n"]


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = [words(rng, rng.randrange(5, 200)) for _ in range(40)]
    near = [re.sub(r"w7\b", "changed", t, count=2) for t in base[:15]]
    shared = words(rng, 60)
    mixed = [f"{words(rng, 20)} {shared} {words(rng, 20)}" for _ in range(6)]
    texts = ODD + base + near + base[:5] + mixed + ODD
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # An extra column named like an intermediate one must not matter.
    return spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id long, text string, lang string, spans int")


def test_jaccard_equals_all_pairs(docs, rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 85 * len(sets[i] | sets[j]) and label[i] > label[j]:
                    label[i], changed = label[j], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, 4, 85).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("together", [repeats.TOGETHER, 3, 0])
def test_repeats_equal_brute_force(docs, rows, together):
    seen, want = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        windows = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for j, window in enumerate(windows):
            if window in seen:
                gone[j:j + 50] = True
        seen.update(windows)
        want[i] = hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()
    spans = {r.doc_id: r.spans for r in repeats.repeated_spans(docs, together).collect()}
    assert {i: hashlib.sha256(repeats.remaining(t, spans.get(i))[0]).hexdigest() for i, t in rows} == want
    assert repeats.remove_repeats(docs).columns == docs.columns


def test_open_places_of_an_anchor_are_sorted_in_bounded_groups(docs):
    places = repeats.anchor_places(docs, 3)
    count = lambda column: [r["count"] for r in places.selectExpr(f"explode({column}.anchor) AS anchor").groupBy("anchor").count().collect()]
    assert max(count("places")) <= 3 < min(count("common"))


def test_whole_copies_and_common_phrases_leave_no_places_to_compare(spark):
    rng = random.Random(5)
    copied = words(rng, 100, 10 ** 9)
    phrases = [f"{words(rng, 20, 10 ** 9)} in the United States of {words(rng, 20, 10 ** 9)}" for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate([copied] * 5 + phrases)), "doc_id long, text string")
    places = repeats.anchor_places(docs).selectExpr("doc_id", "size(settled) AS settled", "size(places) + size(common) AS open")
    assert [(r.doc_id, r.settled > 0, r.open) for r in places.orderBy("doc_id").collect() if r.settled or r.open] == [
        (i, True, 0) for i in range(1, 5)]


def test_packing_is_gapless_whole_and_tight(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path, capacity=256).toPandas()
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = got[got.doc_id == i].sort_values("piece")
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == 256).all()
        assert [ids[a:a + n].tolist() for a, n in zip(pieces.start, pieces.length)] == list(map(list, pieces.ids))
    for _, one in got.sort_values("offset").groupby("sequence_id"):
        assert list(one.offset) == list(one.length.cumsum() - one.length) and one.length.sum() <= 256
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 256) + 1


def test_segmentation_takes_texts_in_bounded_batches(spark, tmp_path):
    spark.createDataFrame([(i, f"text {i}") for i in range(3000)], "doc_id long, text string").coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert segmentation.segmentation_job(spark, str(tmp_path)).filter("restored").count() == 3000
    sizes = spark.range(0, 3000, 1, 1).mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"n": [batch.num_rows]}) for batch in batches), "n long").collect()
    assert max(r.n for r in sizes) <= 1024 and sum(r.n for r in sizes) == 3000


def test_checksums_of_ids(spark):
    rows = [([1, 70000, 3],), ([],), ([5],)]
    got = spark.createDataFrame(rows, "ids array<int>").select(packing.ids_crc32("ids").alias("c")).collect()
    assert [r.c for r in got] == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids, in rows]


def test_large_pieces_pair_with_the_longest_that_fits():
    placed = packing.Packer(12).pack({12: 1, 7: 2, 5: 3, 2: 1, 1: 1})
    bins = {}
    for p in placed:
        for j in range(p.count):
            bins.setdefault(p.bin + j % p.bins, []).append(p.length)
    assert sorted(map(sorted, bins.values())) == [[1, 2, 5], [5, 7], [5, 7], [12]]


def test_language_of_held_out_texts(spark):
    alphabets = {"xa": "abcde", "xb": "defgh", "xc": "éàgij"}
    rng = random.Random(1)
    make = lambda lang: " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(30))
    trees = language.train(spark.createDataFrame([(make(x), x) for x in alphabets for _ in range(40)], "text string, lang string"))
    test = [(make(x), x) for x in alphabets for _ in range(10)] + [(t, "und") for t in ODD if not re.search(r"[^\W\d_]", t or "")]
    got = language.identify(spark.createDataFrame(test, "text string, want string"), trees).collect()
    assert all(r.want == r.lang_pred and 0 <= r.score <= 1 for r in got)
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.identify(spark.createDataFrame(test, "text string, want string"), nothing).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    texts = [(i, words(rng, 50) if i % 2 else words(rng, 50).upper().replace(" ", "!! "), None if i % 7 == 0 else 100) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, quality int")
    scored = docs.withColumn("score", quality.quality_score(docs, quality.train(docs, labels))).filter("doc_id >= 150").collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored)
    odd = spark.createDataFrame([(t, None) for t in ODD], "text string, n_chars long")
    assert all(r.s == 0.5 for r in odd.select(quality.quality_score(odd, quality.train(docs, labels.limit(0))).alias("s")).collect())


def test_pair_sums_equal_all_pairs():
    machine = quality.FactorisationMachine()
    machine.table[:, 0] = np.linspace(-1, 1, len(machine.table))
    found = quality.features("some words, and Some more of them", 30)
    x, t = quality.strengths(found), machine.table[found]
    pairs = sum(t[i, 1:] @ t[j, 1:] * x[i] * x[j] for i in range(len(found)) for j in range(i))
    assert np.isclose(machine.raw(found, x, np.zeros(1, int))[0][0], t[:, 0] @ x + pairs)


def test_licenses(spark):
    texts = ["Released UNDER the (MIT) license; under the mit license", "cc-by-nc 4.0 Apache License, Version 2.0", "mit license", *ODD]
    got = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in got[:3]] == [
        (2, 1, 5, "mit"), (2, 0, 5, "apache-2,cc-by-nc"), (0, None, None, "")]
    assert [r.n_words for r in got[3:8]] == [0, 0, 0, 1, 0]


def test_license_sentences_may_differ_in_any_word_but_the_key(spark):
    template = next(t for t in licenses.TEXTS if t.label == "bsd")
    words, at = template.words.split(), licenses.key_place(template)
    key = range(at, at + len(template.key.split()))
    texts = [(i, " ".join([*words[:i], "other", *words[i + 1:]])) for i in range(len(words))]
    got = licenses.scan(spark.createDataFrame(texts, "place int, text string")).collect()
    assert {r.place: r.labels for r in got} == {i: "" if i in key else "bsd" for i in range(len(words))}


def test_extraction():
    scores = extraction.Scores({"article": 3.0, "footer": -3.0}, {"p": -0.1, "li": -0.5, "a": -0.5, "div": -0.5})
    page = ("<nav><ul><li><a>Home</a></ul></nav><article><h1>T&eacute;st</h1><p>One <b>tw</b>o<br>three"
            "<div class='ad'>Buy this now</div><p>a &lt; b<script>if (a<b) x('</p>')</script></article>"
            "<div id=comments><p>Nice post</div><footer>&copy; us</footer>")
    assert extraction.main_text(page, scores) == "Tést One two three a < b"
    assert extraction.main_text(None, scores) == extraction.main_text("<p>", scores) == ""


def test_extraction_learns_from_indented_pages_with_skip_links(spark):
    page = ("<html>\n <body>\n  <a href='#c'>Skip to content</a>\n  <div class='page'>\n   <div class='links'><a>Home</a> <a>News</a></div>"
            "\n   <{0}>\n    <p>Ten words of text that are all part of this.</p>\n   </{0}>\n  </div>\n </body>\n</html>")
    scores = extraction.learn_scores(spark.createDataFrame([(page.format("article"),)] * 5, "html string"))
    assert scores.elements["body"] > 0 > scores.elements["div.links"]
    assert extraction.main_text(page.format("article"), scores) == "Ten words of text that are all part of this."
    assert extraction.main_text("<body>\n<p>Plain text right in the body.</p>\n</body>", scores) == "Plain text right in the body."


def test_packing_takes_long_runs_of_blanks(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    text = "a" + " " * 1_100_000 + "b c"
    want = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0]
    got = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).orderBy("start").collect()
    assert [i for r in got for i in r.ids] == want


def test_languages_with_few_texts_keep_their_letters(spark, monkeypatch):
    # Made-up languages: eight with Latin letters and much text, two with Cyrillic letters and little.
    rng = random.Random(6)
    letters = ["".join(rng.sample("abcdefghijklmnopqrstuvwxyzäöüßéèàçñőűřšž", 16)) for _ in range(8)]
    letters += ["абвгдежзиклмнопр", "опрстуфхцчшщъыьэ"]
    made = {f"l{i}": ["".join(rng.choices(own, k=rng.randrange(2, 8))) for _ in range(60)] for i, own in enumerate(letters)}

    def texts(lang, n):
        return [(" ".join(rng.choices(made[lang], k=30)), lang) for _ in range(n)]

    labelled = [row for lang in made for row in texts(lang, 12 if lang in ("l8", "l9") else 200)]
    asked = [row for lang in made for row in texts(lang, 10)] + [(" ".join(made["l9"]) * 8000, "l9")]
    trees = language.train(spark.createDataFrame(labelled, "text string, lang string"))
    at_once = trees.code_lengths(asked[-1][0])
    monkeypatch.setattr(language, "BLOCK", 1000)
    assert np.allclose(trees.code_lengths(asked[-1][0]), at_once)
    assert all(trees.languages[trees.code_lengths(text).argmin()] == lang for text, lang in asked)


@pytest.mark.parametrize("holder", ["article", "main", "div class='text'"])
def test_extraction_keeps_short_blocks_at_the_edges(holder):
    scores = extraction.Scores({}, {"li": -0.5, "a": -0.5, "div": -0.5, "h1": -0.1, "p": -0.1})
    page = (f"<body><nav><a>Home</a></nav><div>Our site</div><{holder}><h1>A title</h1><div class='ad'>Buy this now</div>"
            "<p>Some words that make up the text.</p><p>And some more of them.</p><ul><li><a>One</a></li><li><a>Two</a></li></ul>"
            f"</{holder.split()[0]}><footer>The end</footer></body>")
    assert extraction.main_text(page, scores) == "A title Some words that make up the text. And some more of them. One Two"


ARTICLE = "<p>Some words that make up the text.</p><p>And some more of them, as texts have.</p>"
ARTICLE_TEXT = "Some words that make up the text. And some more of them, as texts have."


@pytest.mark.parametrize("page", [
    "<body><nav><a>Home</a></nav><div class='content with-sidebar'><{0}>{1}</{0}><aside>See also</aside></div></body>",
    "<body><form id='aspnetForm'><div class='menu'><a>Home</a></div><{0}>{1}</{0}><div class='site-footer'>The end</div></form></body>",
    "<body><div class='widget'><{0}>{1}</{0}></div><div class='cookie-notice'>We use cookies</div></body>",
    "<body><{0}>{1}</{0}><div id='comments'><article><p>" + "Nice post. " * 3 + "</p></article></div></body>"])
@pytest.mark.parametrize("holder", ["article", "div"])
def test_extraction_keeps_content_in_wrappers_named_like_furniture(page, holder):
    scores = extraction.Scores({}, {})
    if holder == "article" or "<article>" not in page:
        assert extraction.main_text(page.format(holder, ARTICLE), scores) == ARTICLE_TEXT


def test_extraction_finds_no_text_in_adverts_and_comments():
    page = "<body><div class='ad'>Buy this now</div><div id='comments'><p>Nice post, I think.</p></div></body>"
    assert extraction.main_text(page, extraction.Scores({}, {})) == ""


def test_extraction_keeps_an_articles_own_header_and_sections():
    page = ("<body><header>Our site</header><article><header class='entry-header'><h1>A title</h1></header>" + ARTICLE
            + "<section class='notice-period'><p>Notice is one month.</p></section><section class='related-links'>More</section>"
            "</article></body>")
    assert extraction.main_text(page, extraction.Scores({}, {})) == f"A title {ARTICLE_TEXT} Notice is one month."


def test_segmentation_equals_all_ways_and_restores_texts(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    vocabulary = segmentation.Vocabulary(model)
    texts = ["the cat  x", "né à", "tail ", "日本 語", ""]
    for text, three in zip(texts, segmentation.encode(vocabulary, texts)):
        lattice = segmentation.Lattice(vocabulary, [text])
        # Every way to reach each position, from the mark before the text on.
        ways = [[], [0.0]]
        for end in range(2, len(lattice.pieces)):
            costs = vocabulary.costs[lattice.pieces[end]]
            ways.append([total + cost for length, cost in zip(range(vocabulary.longest, 0, -1), costs)
                         if cost < np.inf for total in ways[end - length]])
        best = [-cost for cost in sorted(ways[-1])[:20]]
        found = segmentation.n_best(vocabulary, text, 20)
        assert np.allclose([s.score for s in found], best)
        assert len({tuple(s.ids) for s in found}) == len(found)
        assert {vocabulary.decode(s.ids.tolist()) for s in found} == {text}
        assert np.allclose([s.score for s in three], best[:3])
        assert [s.ids.tolist() for s in three] == [s.ids.tolist() for s in found[:3]]
    texts = spark.createDataFrame([(t,) for t in [*ODD, "▁ sign", json.dumps(ODD)]], "text string")
    for r in segmentation.decode(segmentation.segment(texts, model, n=4), model).collect():
        assert len(r.segmentations) == len(r.decoded) and set(r.decoded) == {r.text or ""}
        assert len(r.decoded) == 4 or r.text != "word " * 3000
        assert len({tuple(s.ids) for s in r.segmentations}) == len(r.segmentations)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (jaccard.near_duplicates(empty), repeats.remove_repeats(empty), packing.pack_documents(empty, path),
                   licenses.scan(empty)):
        assert result.count() == 0
