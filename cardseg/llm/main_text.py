"""The main text of web pages, without menus, adverts and other surroundings.

Every block element of a page is a node with features: depth, place among its siblings,
text and link density of its subtree, its tag and the words in its attributes. Boosted trees
give each node the chance of belonging to the main text. The final choice is the most likely
one for the page as a whole in which no node is kept under one that is dropped.

The trees learn from pages that mark their article themselves (``<article>``, ``<main>``).
They see each such page again with all telling names hidden, so they also know articles by
their shape, and with surroundings and article nested in each other, so that names count
wherever they stand. Pages are never shuffled.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg.llm.boosting import Trees, boost
from cardseg.llm.workspace import send_package
from cardseg.sources.tables import read_table

# Comments, elements whose content is never text, tags, declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+(?<=/)>"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select|button|object)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+>|[^>]*(?:>|\Z))"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
# Elements that are part of the text around them.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr "
    "area base embed img input link meta param picture source track".split()
)
VOID = frozenset(["br", "col", "hr"])
CLOSED_BY_ITSELF = frozenset("li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_TAGS = frozenset(["article", "main"])
OTHER_TAGS = frozenset("nav aside footer header form menu dialog figure".split())
ARTICLE_WORDS = frozenset("article articlebody body content entry main post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "form header menu modal nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
N_FEATURES = 20


class Page:
    """The block elements of a page, as columns, and its text pieces in page order."""

    def __init__(self, source: str):
        self.parent, self.tag, self.words = [0], ["html"], [frozenset()]
        self.pieces: list[tuple[int, int, str, bool]] = []  # node, block, text, in a link
        stack, block, links, at = [0], 0, 0, 0
        for m in MARKUP.finditer(source):
            if m.start() > at:
                self.pieces.append((stack[-1], block, html.unescape(source[at : m.start()]), links > 0))
            at = m.end()
            tag = (m[3] or "").lower()
            if tag == "a":
                links = 0 if m[2] else 1
            elif tag == "br":
                self.pieces.append((stack[-1], block, " ", False))
            if not tag or tag in INLINE or tag == "br" or tag in ("html", "body", "head"):
                continue
            block += 1
            if tag in VOID:
                continue
            if not m[2] and self.tag[stack[-1]] == "p":  # a paragraph holds no blocks: the next one ends it
                stack.pop()
            names = [self.tag[i] for i in stack]
            if (m[2] or tag in CLOSED_BY_ITSELF) and tag in names[1:]:
                last = len(names) - 1 - names[::-1].index(tag)
                # A list item or cell inside a nested list or table leaves the outer one open.
                if m[2] or not {"ul", "ol", "dl", "table"} & set(names[last + 1 :]):
                    del stack[last:]
            if not m[2]:
                self.parent.append(stack[-1])
                self.tag.append(tag)
                attributes = re.findall(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", m[4], re.IGNORECASE)
                self.words.append(frozenset(re.findall("[a-z]+", " ".join(attributes).lower())))
                stack.append(len(self.tag) - 1)
        if at < len(source):
            self.pieces.append((stack[-1], block, html.unescape(source[at:]), links > 0))

    def _article(self) -> int:
        """The longest article element, or the main element if that has far more text.

        Without both, the innermost element that is named like an article and has the most text; or 0.
        """
        size, inside, longest = np.zeros(len(self.tag)), [t == "article" for t in self.tag], {"article": 0, "main": 0}
        for node, _, text, _ in self.pieces:
            size[node] += len(text.strip())
        for i in range(len(size) - 1, 0, -1):
            size[self.parent[i]] += size[i]
        size[0] = -1
        for i in range(1, len(size)):
            if self.tag[i] in ARTICLE_TAGS and not inside[self.parent[i]] and size[i] > size[longest[self.tag[i]]]:
                longest[self.tag[i]] = i
            inside[i] |= inside[self.parent[i]]
        article, main = longest["article"], longest["main"]
        if not article and not main:
            named = [i for i in range(1, len(size)) if self.words[i] & ARTICLE_WORDS and not self.words[i] & OTHER_WORDS]
            most = max((size[i] for i in named), default=0)
            return max((i for i in named if 2 * size[i] > most), default=0)
        return article if article and 2 * size[article] >= size[main] else main

    def named(self) -> tuple[np.ndarray, np.ndarray]:
        """Which nodes call themselves an article, and which something else."""
        article = [t in ARTICLE_TAGS or (not w & OTHER_WORDS and bool(w & ARTICLE_WORDS)) for t, w in zip(self.tag, self.words)]
        other = [t in OTHER_TAGS or bool(w & OTHER_WORDS) for t, w in zip(self.tag, self.words)]
        around = self._article()
        while around:  # "page has-sidebar" and "post allow-comments" name what the page has, not what the article is
            other[around] &= self.tag[around] in OTHER_TAGS - {"form"}
            around = self.parent[around]
        return np.array(article), np.array(other)

    def features(self, hidden: bool = False) -> np.ndarray:
        """One row per node; with ``hidden``, tags and attributes tell nothing of a node's purpose."""
        n, parent = len(self.parent), self.parent
        own = np.zeros((n, 4))  # characters, characters in links, sentence marks, pieces
        for node, _, text, linked in self.pieces:
            size = len(text.strip())
            own[node] += (size, size * linked, text.count(".") + text.count(",") + text.count("?"), size > 0)
        below, nodes = own.copy(), np.ones(n)
        children = np.bincount(parent[1:], minlength=n)
        article, other = (np.zeros((2, n), dtype=bool)) if hidden else self.named()
        in_article, in_other, depth, place = article.copy(), other.copy(), np.zeros(n), np.zeros(n)
        seen = np.zeros(n)
        for i in range(1, n):
            up = parent[i]
            depth[i], place[i] = depth[up] + 1, seen[up]
            seen[up] += 1
            in_other[i] |= in_other[up]
            in_article[i] = (in_article[i] or in_article[up]) and not in_other[i]
        for i in range(n - 1, 0, -1):
            below[parent[i]] += below[i]
            nodes[parent[i]] += nodes[i]
        size, up = below[:, 0], np.array(parent)
        tags = np.array([[t == "p", t in HEADINGS, t in ("ul", "ol", "li"), t in ("table", "tr", "td")] for t in self.tag])
        return np.column_stack(
            [
                depth, children, children[up], place / np.maximum(children[up], 1), np.log1p(own[:, 0]), np.log1p(size),
                below[:, 1] / np.maximum(size, 1), below[:, 2] / np.maximum(size, 1), size / nodes, size / max(size[0], 1),
                size / np.maximum(size[up], 1), below[:, 3], article, other, in_article, in_other, tags,
            ]
        )

    def marked(self) -> np.ndarray | None:
        """The nodes of the article that the page marks by tag, and all around it; None without one."""
        if not ARTICLE_TAGS & set(self.tag):
            return None
        _, other = self.named()
        inside = np.array([t in ARTICLE_TAGS for t in self.tag])
        for i in range(1, len(inside)):
            other[i] |= other[self.parent[i]]
            inside[i] = (inside[i] or inside[self.parent[i]]) and not other[i]
        for i in range(len(inside) - 1, 0, -1):
            inside[self.parent[i]] |= inside[i]
        return inside

    def kept(self, log_odds: np.ndarray) -> np.ndarray:
        """The most likely set of nodes in which every node's parent is kept too."""
        keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
        for i in range(len(keep) - 1, 0, -1):
            keep[self.parent[i]] += max(keep[i], drop[i])
            drop[self.parent[i]] += drop[i]
        kept = keep >= drop
        kept[0] = True
        for i in range(1, len(kept)):
            kept[i] &= kept[self.parent[i]]
        return kept

    def text(self, kept: np.ndarray) -> str:
        """The kept blocks, each with single spaces, joined by a space."""
        blocks: dict[int, list[str]] = {}
        for node, block, text, _ in self.pieces:
            if kept[node]:
                blocks.setdefault(block, []).append(text)
        return " ".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


def _lessons(source: str) -> Iterator[tuple[Page, bool]]:
    """The forms in which a page that marks its article is learnt from, and whether names are hidden."""
    page = Page(source)
    marked = page.marked()
    if marked is None:
        return
    yield page, False
    yield page, True
    _, other = page.named()
    for i in range(1, len(other)):
        other[i] |= other[page.parent[i]]
    if all(marked[node] or other[node] for node, _, text, _ in page.pieces if text.strip()):
        # All surroundings have telling names: put them into the article, where they stay surroundings.
        yield Page("<article>" + re.sub("(?i)</?(article|main)[^>]*>", "", source) + "</article>"), False
    # And what reads like an article is none where its own surroundings have a telling name.
    yield Page("<article>" + re.sub("(?i)<(/?)(article|main)[^>]*>", r"<\1aside>", source) + "</article>"), False


def fit_main_text(pages: DataFrame, max_pages: int = 300, id_col: str = "page_id", html_col: str = "html") -> Trees:
    """Train on up to ``max_pages`` pages that mark their article, chosen by a hash of their id."""
    send_package(pages.sparkSession)
    marks = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]")).select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    chosen = marks.orderBy(F.xxhash64("id"), "id", F.xxhash64("html")).limit(max_pages)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page, hidden in (lesson for source in batch["html"] for lesson in _lessons(source)):
                table = np.column_stack([page.features(hidden), page.marked()])
                yield pd.DataFrame({"row": list(table.astype(float))})

    table = chosen.mapInPandas(rows, "row ARRAY<DOUBLE>").toPandas()["row"]
    table = np.stack(table) if len(table) else np.empty((0, N_FEATURES + 1))
    return boost(table[:, :-1], table[:, -1])


def extract_main_text(pages: DataFrame, trees: Trees, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of the html.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by a space in page order. Null, empty and textless pages give the empty
    text. All other columns and repeated rows stay; an input column ``text`` is replaced.
    """
    send_package(pages.sparkSession)
    others = [f for f in pages.schema.fields if f.name not in (html_col, "text")]

    @F.pandas_udf("string")
    def main_text(sources: pd.Series) -> pd.Series:
        found = [Page(source or "") for source in sources]
        odds = trees.log_odds(np.concatenate([page.features() for page in found]))
        ends = np.cumsum([len(page.tag) for page in found])
        return pd.Series([p.text(p.kept(o)) for p, o in zip(found, np.split(odds, ends[:-1]))])

    return pages.select(*[F.col(f"`{f.name}`") for f in others], main_text(F.coalesce(html_col, F.lit(""))).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, by trees trained on pages of the same table."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, fit_main_text(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
