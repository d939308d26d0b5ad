"""Main text of web pages, from text blocks that a decision tree keeps or drops.

A page becomes a flat list of text blocks. Each is described by its word count
and link density, those of the blocks before and behind it, and the part of the
page that encloses it. A small decision tree, trained on the table below when a
job starts, tells article text from menus, adverts and other surroundings.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: Elements whose content is never article text.
_SKIPPED = "script|style|title|textarea|noscript|template|svg|select|button|iframe|object|canvas"
#: What follows a tag's name. A tag ends at the next bracket outside quotes, so broken pages stay quick to read.
_REST = r"(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SKIPPED})\b{_REST}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_REST})>|</?[a-z][^<>]*>|<[!?/][^<>]*>",
    re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=]|\Z)|display\s*:\s*none", re.I)
#: Elements inside a line; every other tag ends a text block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                    "s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that enclose parts of a page; the others do not change the zone.
_ENCLOSING = frozenset("article main nav header footer aside form section div ul ol table dialog".split())
_SURROUNDING = frozenset("nav footer aside form dialog".split())
#: Words in class, id or role that name surroundings.
_MARKED = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice popup promo related replies share "
    "sidebar social sponsored subscribe widget".split())

#: Beside a marked word these say that an element has such a part, not that it is one.
_HAVING = frozenset("has have with without no layout".split())

#: Zones: 1 inside an article, 0 unmarked, -1 inside marked surroundings.
FEATURES = ("words", "links", "words_before", "links_before", "words_behind", "links_behind", "zone")
#: Blocks labelled by hand: the features in order, then 1 for article text.
LABELLED = [
    (9, 0.0, 0, 0.0, 45, 0.0, 1, 1), (45, 0.0, 9, 0.0, 60, 0.0, 1, 1), (1, 0.0, 50, 0.0, 38, 0.0, 1, 1),
    (3, 0.0, 12, 0.0, 5, 1.0, 1, 1), (12, 0.6, 30, 0.1, 40, 0.0, 1, 1), (1, 1.0, 20, 0.0, 25, 0.0, 1, 1),
    (70, 0.1, 3, 0.0, 6, 0.8, 1, 1), (5, 0.0, 4, 1.0, 2, 1.0, 1, 1), (2, 1.0, 2, 1.0, 2, 1.0, 1, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (2, 1.0, 1, 1.0, 2, 1.0, -1, 0), (8, 0.0, 2, 1.0, 9, 0.0, -1, 0),
    (40, 0.0, 8, 0.0, 30, 0.0, -1, 0), (90, 0.0, 60, 0.0, 70, 0.0, -1, 0), (6, 0.2, 50, 0.0, 0, 0.0, -1, 0),
    (15, 0.5, 40, 0.0, 3, 1.0, -1, 0), (1, 0.0, 30, 0.0, 0, 0.0, -1, 0), (55, 0.1, 2, 1.0, 60, 0.0, -1, 0),
    (60, 0.0, 8, 0.0, 45, 0.0, 0, 1), (35, 0.1, 50, 0.0, 40, 0.0, 0, 1), (8, 0.0, 2, 1.0, 60, 0.0, 0, 1),
    (6, 0.0, 45, 0.0, 50, 0.0, 0, 1), (25, 0.0, 30, 0.0, 2, 1.0, 0, 1), (18, 0.2, 20, 0.0, 22, 0.1, 0, 1),
    (2, 1.0, 1, 1.0, 3, 1.0, 0, 0), (3, 0.9, 40, 0.0, 2, 1.0, 0, 0), (12, 0.8, 3, 1.0, 10, 0.7, 0, 0),
    (4, 1.0, 0, 0.0, 5, 1.0, 0, 0), (30, 0.9, 4, 1.0, 5, 0.9, 0, 0), (2, 0.7, 30, 0.0, 0, 0.0, 0, 0),
    (3, 0.0, 2, 1.0, 2, 1.0, 0, 0), (2, 0.0, 3, 0.9, 1, 1.0, 0, 0), (4, 0.0, 5, 1.0, 4, 1.0, 0, 0),
    # Notices, footers, adverts and comments of every length, with text or links around them.
    (21, 0.0, 60, 0.0, 0, 0.0, -1, 0), (24, 0.0, 80, 0.0, 12, 0.0, -1, 0), (27, 0.1, 5, 1.0, 18, 0.0, -1, 0),
    (22, 0.0, 0, 0.0, 3, 1.0, -1, 0), (26, 0.0, 24, 0.0, 25, 0.0, -1, 0), (33, 0.0, 40, 0.0, 0, 0.0, -1, 0),
    (120, 0.0, 70, 0.0, 4, 0.0, -1, 0), (300, 0.0, 90, 0.0, 0, 0.0, -1, 0), (17, 0.0, 21, 0.0, 20, 0.0, -1, 0),
    # Articles without a tag of their own: the first and the last paragraph, and one beside a menu.
    (48, 0.0, 55, 0.0, 0, 0.0, 0, 1), (80, 0.05, 62, 0.0, 5, 0.0, 0, 1), (31, 0.0, 0, 0.0, 44, 0.0, 0, 1),
    (22, 0.0, 4, 1.0, 3, 1.0, 0, 1), (140, 0.0, 0, 0.0, 0, 0.0, 0, 1), (26, 0.3, 3, 1.0, 0, 0.0, 0, 1),
    (21, 0.1, 35, 0.0, 8, 0.0, 0, 1), (64, 0.2, 2, 1.0, 2, 1.0, 0, 1), (11, 0.0, 40, 0.0, 52, 0.0, 0, 1),
    # Long and short lists of links, between paragraphs too, and closing lines.
    (45, 1.0, 60, 0.0, 50, 0.0, 0, 0), (90, 0.95, 0, 0.0, 70, 0.0, 0, 0), (24, 0.9, 30, 0.0, 28, 0.0, 0, 0),
    (1, 1.0, 25, 0.0, 40, 0.0, 0, 0), (7, 0.9, 55, 0.0, 35, 0.0, 0, 0), (6, 0.0, 48, 0.0, 0, 0.0, 0, 0),
    (9, 0.0, 3, 1.0, 0, 0.0, 0, 0), (5, 0.0, 70, 0.0, 2, 1.0, 0, 0),
    # Inside an article, lists of links and closing lines belong to it.
    (30, 1.0, 20, 0.0, 25, 0.0, 1, 1), (6, 1.0, 6, 1.0, 6, 1.0, 1, 1), (8, 0.0, 60, 0.0, 0, 0.0, 1, 1),
    (1, 1.0, 0, 0.0, 0, 0.0, 1, 1), (3, 0.9, 40, 0.0, 2, 1.0, 1, 1), (4, 0.0, 5, 1.0, 4, 1.0, 1, 1),
]


def train_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | float:
    """A decision tree (feature, threshold, tree below or at it, tree above it); leaves hold the label's share."""
    share = float(labels.mean())
    best = None
    if 0 < share < 1:
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for cut in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] <= cut
                impurity = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean())
                               for side in (low, ~low))
                if best is None or impurity < best[0] - 1e-12:
                    best = (impurity, feature, float(cut), low)
    if best is None:
        return share
    _, feature, cut, low = best
    return feature, cut, train_tree(rows[low], labels[low]), train_tree(rows[~low], labels[~low])


def classify(tree: tuple | float, row: tuple) -> bool:
    """Whether the tree takes a block for article text."""
    while isinstance(tree, tuple):
        feature, cut, low, high = tree
        tree = low if row[feature] <= cut else high
    return tree >= 0.5


def _marked(attributes: str) -> bool:
    """Whether a class, id or role names surroundings."""
    for found in _NAMES.findall(attributes):
        for name in "".join(found).split():
            parts = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))
            if parts & _MARKED and not parts & _HAVING:
                return True
    return False


def _zones(name: str, attributes: str, zone: int, inner: int) -> tuple[int, int]:
    """The zone inside an element, strictly and if an article may end what a mere name marks.

    In the second reading -2 stands for surroundings that hold no main article.
    """
    if name in _SURROUNDING - {"form"} or _HIDDEN.search(attributes):
        return -1, -2
    if name == "form" or name != "main" and _marked(attributes):
        return -1, min(inner, -1)
    if name == "header":
        return zone or -1, inner or -1
    if name in ("article", "main"):
        return zone or 1, 1 if inner > -2 else inner
    return zone, inner


def text_blocks(page: str) -> list[tuple[str, int, float, int]]:
    """The page's text blocks: (text, words, share of words in links, zone).

    Where all articles lie inside marked surroundings, as in a wrapper named for
    the sidebar beside them, they count as articles all the same.
    """
    blocks, parts = [], []
    stack = [("", 0, 0)]  # open enclosing elements and their zones
    still_open: dict[str, int] = {}
    in_link, linked = False, 0

    def close_block() -> None:
        nonlocal linked
        found = "".join(parts).split()
        if found:
            blocks.append((" ".join(found), len(found), min(1.0, linked / len(found)), *stack[-1][1:]))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            parts.append(text)
            if in_link:
                linked += len(text.split())

    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        if token[3] is None:
            continue
        name, closing = token[3].lower(), bool(token[2])
        if name == "a":
            in_link = not closing
        if name == "br":
            parts.append(" ")
        if name in _INLINE:
            continue
        close_block()
        if name not in _ENCLOSING or name in _VOID:
            continue
        if not closing:
            stack.append((name, *_zones(name, token[4], *stack[-1][1:])))
            still_open[name] = still_open.get(name, 0) + 1
        elif still_open.get(name):
            ended = ""
            while ended != name:
                ended = stack.pop()[0]
                still_open[ended] -= 1
    add(page[at:])
    close_block()
    strict = any(block[3] == 1 for block in blocks)
    return [(*block[:3], block[3] if strict else max(block[4], -1)) for block in blocks]


def main_text(page: str | None, tree: tuple | float) -> str:
    """The article's blocks in page order, one a line; empty for a null or empty page."""
    blocks = text_blocks(page or "")
    sizes = [(0, 0.0), *((words, links) for _, words, links, _ in blocks), (0, 0.0)]
    return "\n".join(text for i, (text, words, links, zone) in enumerate(blocks)
                     if classify(tree, (words, links, *sizes[i], *sizes[i + 2], zone)))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (columns page_id, url and html).

    A null or empty page, and one without article text, gives an empty text.
    Repeated rows are kept, null ids and addresses pass through, and other
    columns are ignored.
    """
    table = np.array(LABELLED, dtype=float)
    tree = train_tree(table[:, :-1], table[:, -1])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(page, tree) for page in batch.pop("html")]
            yield batch.assign(text=text, n_chars=[len(t) for t in text])

    ids = pages.schema["page_id"].dataType.simpleString()
    # Nullable integers would pass through pandas as floats, so ids travel as text.
    rows = pages.selectExpr("cast(page_id as string) page_id", "url", "html")
    return (rows.mapInPandas(run, "page_id string, url string, text string, n_chars long")
            .selectExpr(f"cast(page_id as {ids}) page_id", "url", "text", "n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
