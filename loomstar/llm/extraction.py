"""Main text of web pages as the best-scoring contiguous stretch of the page.

A page is read as a sequence of tags and words. Tags score below zero. Words
score by the elements around them: above zero where such elements hold article
text, below zero where they hold menus, adverts and the like. One linear scan
finds the stretch with the highest sum. It shows which element holds the content:
an ``article`` or ``main`` element, or else the smallest one around the stretch.
All words of that element outside page furniture are the main text, so short
blocks at its edges stay.

The scores come from labelled pages: those that mark their own article with an
``article`` or ``main`` element. Elements that no labelled page has are judged by
the names that page authors give to furniture.

Edge cases: null or empty HTML, and pages without a stretch above zero, have an
empty text. If only the page itself holds the stretch, links beyond it are a menu. Of equally good stretches the first one counts. Comments, tags and
scripts that are never closed run to the end of their tag or page. Repeated rows
are extracted one by one; columns named like the results are replaced.
"""

from __future__ import annotations

import html
import math
import os
import re
from collections import Counter
from typing import Iterator, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pages that the scores are learned from, about.
LABELLED_PAGES = 2000

# A wrapper with more than this share of the words outside other furniture holds the content, whatever it is called.
WHOLE_PAGE = 0.9

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|select|textarea|button)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*)>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements within a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
# Elements that arrange a page; the words in them score alike.
CONTAINERS = set("article aside body dialog div footer form head header main menu nav section title".split())
# Lists and tables stand in menus as well as in articles: they only matter if their names say that they are furniture.
NEUTRAL = set("dl ol table ul".split())
LABELS = ("article", "main")
FURNITURE_TAGS = set("aside dialog footer form head header menu nav title".split())
FURNITURE_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
                      "contentinfo cookie cookies disqus footer form header login masthead menu modal nav navbar navigation "
                      "newsletter notice notices pagination popup promo promotion related replies search share sharing "
                      "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Parts of names that say where or how furniture stands, not what else an element holds.
LAYOUT_NAMES = set("area bar block bottom box buttons container group inner item items left links list main mobile outer page "
                   "panel primary right secondary section site slot top wrap wrapper".split())
# A whole page can stand in elements with these tags, if all furniture in their names is of these kinds.
WRAPPERS = set("div form section".split())
WRAPPER_NAMES = set("banner footer form header login masthead modal popup sidebar toolbar widget".split())


class Piece(NamedTuple):
    """A tag (``text`` is None) or a run of text, with the elements around it and where in the page each of them starts."""

    tag: str
    text: str | None
    around: tuple[str, ...]
    starts: tuple[int, ...]


def element_key(tag: str, attributes: str) -> str:
    """The element's name with its classes, id and role; the parts of each are joined by hyphens."""
    names = {"-".join(NAME_PART.findall(name)).lower() for m in NAMES.finditer(attributes)
             for name in "".join(filter(None, m.groups())).split()}
    return ".".join([tag, *sorted(names - {""})])


def names_furniture(name: str) -> bool:
    """Whether a name is all about furniture: ``site-footer`` is, ``with-sidebar`` and ``notice-period`` are not."""
    parts = set(name.split("-"))
    return not parts.isdisjoint(FURNITURE_NAMES) and parts <= FURNITURE_NAMES | LAYOUT_NAMES


def is_furniture(key: str) -> bool:
    tag, *names = key.split(".")
    return tag in FURNITURE_TAGS or tag not in ("article", "body", "main") and any(map(names_furniture, names))


def may_wrap(key: str) -> bool:
    """Whether an element that looks like furniture can hold a whole page; adverts and comments can't."""
    tag, *names = key.split(".")
    return tag in WRAPPERS and all(set(n.split("-")) <= WRAPPER_NAMES | LAYOUT_NAMES for n in names if names_furniture(n))


def in_article(around: tuple[str, ...]) -> bool:
    """Whether words are part of a marked article and not of furniture in it."""
    return any(k.split(".")[0] in LABELS for k in around) and not any(map(is_furniture, around))


def read_page(page: str) -> list[Piece]:
    """The page's tags and texts; elements that hold its content, and the headers of articles, don't count as furniture."""
    pieces = list(split_page(page))
    renamed = {start: "div" for start in page_wrappers(pieces)}
    for p in pieces:
        if p.tag == "header" and p.around and p.around[-1].split(".")[0] == "header" and any(
                k.split(".")[0] in LABELS for k in p.around):
            names = [n for n in p.around[-1].split(".")[1:] if n != "header"]
            if not any(map(names_furniture, names)):
                renamed[p.starts[-1]] = "section"
    if not renamed:
        return pieces
    return [p._replace(around=tuple(renamed.get(start, key) for start, key in zip(p.starts, p.around))) for p in pieces]


def page_wrappers(pieces: list[Piece]) -> set[int]:
    """Where elements start that look like furniture but hold the page's content.

    On pages with a marked article, they are those around the article that holds most words. On
    others, it is the one with most words if there are next to none outside furniture.
    """
    words: Counter = Counter()
    labelled: Counter = Counter()
    above: dict[int, tuple[int, ...]] = {}
    outside = 0
    for p in pieces:
        n = len(p.text.split()) if p.text else 0
        furniture = [i for i, key in enumerate(p.around) if is_furniture(key)]
        if not n or not all(may_wrap(p.around[i]) for i in furniture):
            continue
        label = next((i for i, key in enumerate(p.around) if key.split(".")[0] in LABELS), None)
        if label is not None:
            labelled[p.starts[label]] += n
            above[p.starts[label]] = tuple(p.starts[i] for i in furniture if i < label)
        if furniture:
            words[p.starts[furniture[0]]] += n
        else:
            outside += n
    if labelled:
        return set(above[max(labelled, key=lambda start: (labelled[start], -start))])
    return {start for start, n in words.most_common(1) if n > WHOLE_PAGE * (n + outside)}


def split_page(page: str) -> Iterator[Piece]:
    around: tuple[str, ...] = ()
    starts: tuple[int, ...] = ()
    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            yield Piece("", page[at:m.start()], around, starts)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in CONTAINERS or tag in NEUTRAL:
            if not m["close"]:
                key = element_key(tag, m["attributes"])
                around = (*around, key if tag in CONTAINERS or is_furniture(key) else tag)
                starts = (*starts, m.start())
            else:
                # Closes the innermost such element and all that were left open in it.
                for i in range(len(around) - 1, -1, -1):
                    if around[i].split(".", 1)[0] == tag:
                        around, starts = around[:i], starts[:i]
                        break
        yield Piece(tag, None, around, starts)
    if at < len(page):
        yield Piece("", page[at:], around, starts)


class Scores(NamedTuple):
    """Scores of words by the element around them, and of tags."""

    elements: dict[str, float]
    tags: dict[str, float]

    def word(self, around: tuple[str, ...]) -> float:
        """Words in furniture are furniture; others count as part of the innermost element that is known.

        Elements with names of their own say more than plain ones.
        """
        if any(map(is_furniture, around)):
            return -3.0
        known = [k for k in reversed(around) if k in self.elements]
        named = [k for k in known if "." in k or k in LABELS]
        return self.elements[(named or known)[0]] if known else 1.0 if around else 0.5


def count_labelled(page: str) -> tuple[Counter, Counter]:
    """How many words per element, and tags, a labelled page has inside and outside its article.

    A word counts for every element around it. What stands beside the article
    says nothing about the elements that hold both.
    """
    words, tags = Counter(), Counter()
    pieces = read_page(page)
    labelled = [p for p in pieces if p.around and p.around[-1].split(".")[0] in LABELS]
    if len({p.around for p in labelled}) != 1:
        return words, tags
    holders = {start for p in labelled for start in p.starts}
    for p in pieces:
        inside = in_article(p.around)
        if p.text is None:
            tags[p.tag, inside] += 1
        elif n := len(p.text.split()):
            for key in {k for k, start in zip(p.around, p.starts) if k not in NEUTRAL and (inside or start not in holders)}:
                words[key, inside] += n
    return words, tags


def learn_scores(pages: DataFrame, column: str = "html", rows: int = LABELLED_PAGES) -> Scores:
    """Learn from those of about ``rows`` pages that mark their own article.

    The pages are chosen by a hash of their HTML, so the same table always gives the same scores.
    """
    one_in = max(1, pages.count() // rows)
    chosen = (pages.select(F.col(column).alias("html")).filter(F.pmod(F.xxhash64("html"), F.lit(one_in)) == 0)
              .filter(F.lower("html").rlike("<(article|main)[ >]")))

    @F.pandas_udf("array<struct<kind:string,name:string,inside:boolean,n:long>>")
    def count(column: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": kind, "name": name, "inside": inside, "n": n}
                           for kind, found in zip(("word", "tag"), count_labelled(page))
                           for (name, inside), n in found.items()] for page in column])

    counted = (chosen.select(F.explode(count("html")).alias("c")).groupBy("c.kind", "c.name", "c.inside")
               .agg(F.sum("c.n").alias("n")).collect())
    found = {(r["kind"], r["name"], r["inside"]): r["n"] for r in counted}

    def odds(kind: str, name: str) -> float:
        return math.log((found.get((kind, name, True), 0) + 1) / (found.get((kind, name, False), 0) + 1))

    names = {(r["kind"], r["name"]) for r in counted}
    return Scores({n: max(-3.0, min(3.0, odds(k, n))) for k, n in names if k == "word"},
                  {n: max(-0.5, min(-0.1, odds(k, n))) for k, n in names if k == "tag"})


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum above zero; 0, 0 if there is none."""
    best, where, running, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if running <= 0:
            running, start = 0.0, i
        running += score
        if running > best:
            best, where = running, (start, i + 1)
    return where


def content_elements(stretch: list[Piece]) -> set[int]:
    """Where the elements start that hold the content, of which this is the best stretch; empty if it is the whole page."""
    held = Counter()
    around: dict[tuple[int, ...], tuple[str, ...]] = {}
    for p in stretch:
        if p.text is not None and p.text.strip() and not any(map(is_furniture, p.around)):
            held[p.starts] += len(p.text.split())
            around[p.starts] = p.around
    labelled = Counter()
    for starts, n in held.items():
        label = next((start for start, key in zip(starts, around[starts]) if key.split(".")[0] in LABELS), None)
        if label is not None:
            labelled[label] += n
    if labelled and 2 * labelled.total() >= held.total():
        return set(labelled)
    common = os.path.commonprefix(list(held))
    keys = next(iter(around.values()), ())[:len(common)]
    # Lists, tables and sections are parts of a text.
    while keys and (keys[-1] in NEUTRAL or keys[-1].split(".")[0] == "section"):
        keys = keys[:-1]
    return {common[len(keys) - 1]} if keys and keys[-1].split(".")[0] != "body" else set()


def main_text(page: str | None, scores: Scores) -> str:
    """The page's main text; blocks and white space become single blanks."""
    pieces = read_page(page or "")
    known: dict[tuple[str, ...], float] = {}
    values = []
    for p in pieces:
        if p.text is None:
            values.append(scores.tags.get(p.tag, -0.1))
        else:
            if p.around not in known:
                known[p.around] = scores.word(p.around)
            # A run of furniture costs the same however long, so an advert doesn't cut an article in two.
            values.append(max(-3.0, known[p.around] * len(p.text.split())))
    start, end = best_stretch(values)
    if start == end:
        return ""
    content = content_elements(pieces[start:end])
    kept = []
    for i, (p, value) in enumerate(zip(pieces, values)):
        if p.text is None:
            kept.append(" " * (p.tag not in INLINE))
        elif content:
            # In a marked article only furniture goes, whatever its other elements hold on other pages.
            if not content.isdisjoint(p.starts) and (value >= 0 or in_article(p.around)):
                kept.append(p.text)
        elif value >= 0 and (start <= i < end or "a" not in [q.tag for q in pieces[max(0, i - 1):i + 2]]):
            kept.append(p.text)
    return " ".join(html.unescape("".join(kept)).split())


def extract(pages: DataFrame, scores: Scores, column: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` to rows with HTML."""
    own = [c for c in pages.columns if c not in ("text", "n_chars")]

    @F.pandas_udf("string")
    def text_of(values: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, scores) for page in values], dtype=object)

    extracted = pages.select(*own, text_of(F.col(column)).alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, learn_scores(pages)).drop("html")
