"""Main text of web pages: the contiguous region of a page with the highest score.

A page is a sequence of words and tags.  Words score by the elements around them and tags
cost a little; one linear scan finds the run with the highest sum, from which text of
boilerplate elements is left out.  The weights come from pages whose markup names its
article: an element or class name whose words lie outside the article there weighs against
the words in it everywhere.  Names that hold the article together with other parts do not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarterhour.llm.tokens import configure_batches
from quarterhour.tables import read_table

#: Labelled pages the weights are learned from, at most.
LABELLED_PAGES = 1000

#: Elements that mark a page's article, and so label its words.
ARTICLE_NAMES = frozenset({"article", "main"})

#: Words outside an article assumed seen for these element and class names, which mean boilerplate by convention.
PRIOR_WORDS = 50
PRIOR_NAMES = frozenset(
    "nav header footer aside form menu button select dialog ad ads advert advertisement banner breadcrumb "
    "breadcrumbs comment comments cookie cookies disclaimer masthead navbar navigation newsletter notice popup "
    "promo promoted related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())

#: Elements whose own name says something about their content; others only count by class, id or role.
TELLING_ELEMENTS = ARTICLE_NAMES | frozenset({"nav", "header", "footer", "aside", "form", "menu", "dialog"})

#: Elements that hold the whole page, so their class, id and role say nothing about a part of it.
PAGE_ELEMENTS = frozenset({"html", "body"})

#: Score of a word in no boilerplate element, of a word in one (for so many words of a text at
#: most, so that a long advert does not cut an article in two), and of a tag.
WORD_SCORE = 1.0
BOILERPLATE_SCORE = -0.5
BOILERPLATE_WORDS = 10
TAG_SCORE = -0.1

_RAW = "script|style|title|template|textarea|noscript|iframe|svg|select|button"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-z][^<>]*>?|(?P<text>[^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PARTS = re.compile(r"[^\s_-]+")

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _parts(html: str) -> Iterator[tuple[str | None, tuple[str, ...], bool]]:
    """Each text with the names around it, and each tag as None with whether it ends a block.

    Only elements that can carry a weight are tracked: telling ones, and those with a class,
    id or role.  An end tag closes the elements left open inside.
    """
    stack: list[tuple[str, tuple[str, ...]]] = []
    around: tuple[str, ...] = ()
    for token in _TOKEN.finditer(html):
        text, name = token["text"], token["name"]
        if text is not None:
            yield text, around, False
            continue
        if name is None:
            continue
        name = name.lower()
        block = name in _BLOCKS
        if block and stack and stack[-1][0] == "p":
            around = stack.pop()[1]
        if token["close"]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if at is not None:
                around = stack[at][1]
                del stack[at:]
        elif name not in _VOID and name not in PAGE_ELEMENTS:
            named = [part.lower() for found in _NAMES.findall(token["attributes"])
                     for part in _NAME_PARTS.findall("".join(found))]
            if named or name in TELLING_ELEMENTS or (name == "div" and stack):
                stack.append((name, around))
                around = (*around, *([name] if name in TELLING_ELEMENTS else []), *named)
        yield None, around, block
        if name == "br":
            yield " ", around, False


def count_names(html: str) -> Counter:
    """Words inside and outside the article of a labelled page, by (name around them, inside).

    The names around the article, where its page has several around the longest, count its
    words as inside and none as outside: what else they hold has names of its own.
    """
    counts: Counter = Counter()
    held: Counter = Counter()
    for text, around, _ in _parts(html):
        if text is not None and (words := len(text.split())):
            marks = [i for i, name in enumerate(around) if name in ARTICLE_NAMES]
            if marks:
                held[around[:marks[0]]] += words
            for name in set(around[marks[-1] + 1:] if marks else around):
                counts[name, bool(marks)] += words
    for holders, words in held.most_common(1):
        for name in set(holders):
            counts[name, True] += words
            del counts[name, False]
    return counts


def learn_weights(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """Log odds of article words for each name, from at most ``LABELLED_PAGES`` pages with a marked article.

    The sample is chosen by hash, so it does not depend on the order of the rows.
    """
    body = F.col(html)
    labelled = (pages.where(F.lower(body).rlike(r"<(article|main)\b")).select(body.alias("html"))
                .orderBy(F.xxhash64("html")).limit(LABELLED_PAGES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                counts.update(count_names(page))
        yield pa.RecordBatch.from_pydict({
            "name": pa.array([k[0] for k in counts], pa.string()),
            "inside": pa.array([k[1] for k in counts], pa.bool_()),
            "words": pa.array(list(counts.values()), pa.int64())})

    seen = Counter({(name, False): PRIOR_WORDS for name in PRIOR_NAMES})
    for name, inside, words in labelled.mapInArrow(count, "name string, inside boolean, words long").collect():
        seen[name, inside] += words
    return {name: log((seen[name, True] + 1) / (seen[name, False] + 1))
            for name in {n for n, _ in seen} - ARTICLE_NAMES}


def extract(html: str, weights: dict[str, float]) -> str:
    """Text blocks of the best region, joined by line feeds; empty if no run of words scores above 0."""
    parts, scores = [], []
    for text, around, block in _parts(html):
        if text is None:
            scores.append(TAG_SCORE)
        else:
            weight = min((weights.get(name, 0.0) for name in around), default=0.0)
            words = len(text.split())
            scores.append(WORD_SCORE * words if weight >= 0 else BOILERPLATE_SCORE * min(words, BOILERPLATE_WORDS))
            text = text if weight >= 0 else ""
        parts.append((text, block))
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, best_range = total, (start, i + 1)
    blocks, current = [], []
    for text, block in parts[slice(*best_range)]:
        if text is not None:
            current.append(unescape(text))
        elif block:
            blocks.append(current)
            current = []
    lines = (" ".join("".join(b).split()) for b in [*blocks, current])
    return "\n".join(line for line in lines if line)


def main_text(html: Column, weights: dict[str, float]) -> Column:
    """Main text of an HTML column; null and empty pages give an empty text."""

    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py() or "", weights) for page in pages], pa.string())

    return F.arrow_udf(texts, StringType())(html)


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with a column ``text`` for the main text; a column already so named is replaced."""
    configure_batches(pages.sparkSession)
    return pages.withColumn("text", main_text(F.col(html), learn_weights(pages, html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = extract_pages(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
