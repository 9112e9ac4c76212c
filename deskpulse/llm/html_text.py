"""Main text of web pages.

A page becomes a flat list of text blocks.  Each block has its word count, its
link density, the same two figures of its neighbours and whether it stands in an
article or in a part that pages use for other things.  A decision tree, trained
on the small labelled pages below, keeps or drops each block.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
HIDDEN = set("script style noscript template title svg iframe textarea select button object math".split())
HIDDEN_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>", re.IGNORECASE) for name in HIDDEN}
# Elements that begin and end a block of text.
BLOCK = set(
    "html head body p div h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th section article main "
    "nav header footer aside form fieldset blockquote pre figure figcaption hr address details summary dialog center".split()
)
VOID = {"hr", "br", "img", "input", "meta", "link", "col", "area", "base", "embed", "source", "track", "wbr"}
# Elements, and words in classes and ids, that pages use for the parts around an article.
ASIDE = {"nav", "footer", "aside", "dialog"}
_PARTS = (
    "ads?|adverts?|advertisement|banner|sponsored|promo|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|"
    "side-?bar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|share|sharing|social|related|pagination|pager"
)
# A class such as has-sidebar says what a page has, not what the element is.
ASIDE_NAMES = re.compile(
    rf"(?:^|(?<=\s))(?!(?:has|no|not|with|without|is)[_-])(?:(?:{_PARTS}|widget)(?=$|[\s_-])|[^\s]*[_-](?:{_PARTS})(?=$|\s))", re.IGNORECASE
)
COMMENT_NAMES = re.compile(r"(?:^|(?<=\s))(?:comments?|disqus|respond|replies)(?=$|[\s_-])", re.IGNORECASE)
# In a tag, quotes count only after an equals sign.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "in_article", "aside")


@dataclass
class Block:
    """A block's text, how many of its words are links, and where it stands."""

    text: str
    words: int
    linked: int
    in_article: bool
    part: int  # the innermost named part of the page around it, 0 for the page itself
    aside: bool = False


@dataclass
class Part:
    """An element whose name or class says that it stands beside the article, and the plain words in it."""

    around: int
    certain: bool
    plain: int = 0
    has_main: bool = False


def _mark_asides(blocks: list[Block], parts: list[Part]) -> None:
    """Say which blocks stand beside the article.

    A form or a class is no proof: where it holds the main element, or half of the
    page's plain words, it is a wrapper around the article.
    """
    for block in blocks:
        parts[block.part].plain += block.words - block.linked
    for part in reversed(parts[1:]):
        parts[part.around].plain += part.plain
        parts[part.around].has_main |= part.has_main
    aside = [False]
    for part in parts[1:]:
        aside.append(aside[part.around] or part.certain or not (part.has_main or 2 * part.plain >= parts[0].plain))
    for block in blocks:
        block.aside = aside[block.part]


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page that hold text, in order; inline markup adds no space, a line break adds one."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = in_link = 0
    named = [Part(0, False)]
    open_parts: list[tuple[str, bool, int]] = []  # open block elements: name, in an article, named part

    def close_block() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            _, in_article, part = open_parts[-1] if open_parts else ("", False, 0)
            blocks.append(Block(" ".join(words), len(words), min(linked, len(words)), in_article, part))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text := html.unescape(text))
            linked += len(text.split()) if in_link else 0

    at = 0
    unended: set[str] = set()  # hidden elements without an end tag in the rest of the page
    while tag := MARKUP.search(page, at):
        add(page[at : tag.start()])
        at = tag.end()
        if tag["name"] is None:
            continue
        name, ends = tag["name"].lower(), bool(tag["end"])
        if name in HIDDEN:
            empty = name in ("svg", "math") and tag["rest"].endswith("/")
            if not ends and not empty and name not in unended:
                if end := HIDDEN_ENDS[name].search(page, at):
                    at = end.end()
                elif name in ("script", "style"):
                    at = len(page)  # a page cut off inside code
                else:
                    unended.add(name)
        elif name == "a":
            in_link = not ends
        elif name == "br":
            parts.append(" ")
        elif name in BLOCK:
            close_block()
            in_link = 0
            if ends:
                depth = next((i for i in range(len(open_parts) - 1, -1, -1) if open_parts[i][0] == name), None)
                if depth is not None:
                    del open_parts[depth:]
            elif name not in VOID:
                if name in ("p", "li") and open_parts and open_parts[-1][0] == name:
                    open_parts.pop()  # these end where the next one begins
                _, in_article, part = open_parts[-1] if open_parts else ("", False, 0)
                names = " ".join("".join(found) for found in NAMES.findall(tag["rest"])) if tag["rest"] and name not in ("html", "body") else ""
                certain = name in ASIDE or (name == "header" and not in_article) or bool(names and COMMENT_NAMES.search(names))
                if certain or name == "form" or (names and ASIDE_NAMES.search(names)):
                    named.append(Part(part, certain))
                    part = len(named) - 1
                named[part].has_main |= name == "main"
                open_parts.append((name, in_article or name in ("article", "main"), part))
    add(page[at:])
    close_block()
    _mark_asides(blocks, named)
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` for each block; neighbours beyond the page's ends have no words."""
    own = np.array([(b.words, b.linked / b.words) for b in blocks], dtype=float).reshape(-1, 2)
    none = np.zeros((1, 2))
    places = np.array([(b.in_article, b.aside) for b in blocks], dtype=float).reshape(-1, 2)
    return np.hstack([own, np.vstack([none, own[:-1]])[: len(own)], np.vstack([own[1:], none])[: len(own)], places])


# Labelled pages, made up for training: blocks that begin with + belong to the article.
_TEXT = (
    "the river rose again in spring and the people of the valley moved their boats to higher ground before the rain came back "
    "nobody had expected the old bridge to hold for so long but it stood until the water fell and the road was dry once more"
)


def _some(n: int, start: int = 0) -> str:
    """``n`` words of running text."""
    words = _TEXT.split()
    return " ".join(words[(start + i) % len(words)] for i in range(n))


def _menu(*sizes: int) -> str:
    """A list of links whose titles have ``sizes`` words."""
    return "<ul>" + "".join(f"<li><a href=/{i}>{_some(n, 7 * i)}</a></li>" for i, n in enumerate(sizes)) + "</ul>"


def _article(*sizes: int, tag: str = "p") -> str:
    """Blocks of article text of ``sizes`` words."""
    return "".join(f"<{tag}>+ {_some(n, 5 * i)}</{tag}>" for i, n in enumerate(sizes))


LABELLED_PAGES = (
    # Pages that mark their article.
    f"<nav>{_menu(1, 1, 2, 1)}</nav><div class=ad>{_some(5)}</div><article><h1>+ {_some(2)}</h1>{_article(30, 1, 9, 60, 3)}</article><footer>{_some(6)}</footer>",
    f"<header>{_some(25)}</header><main><h2>+ {_some(1)}</h2>{_article(2, 40)}<ul>{_article(1, 3, tag='li')}<li>+ <a href=/r>{_some(3)}</a></li></ul></main><aside>{_some(40)}</aside>",
    f"<article><h1>+ {_some(9)}</h1><p>+ <a href=/s>{_some(9)}</a></p>{_article(12, 2)}</article><div class=sidebar>{_menu(2, 1)}<p>{_some(12)}</p></div>",
    f"<article>{_article(25, 10, 1)}<div class=share>{_some(4)}</div>{_article(14)}</article><div id=comments><p>{_some(30)}</p><p>{_some(2)}</p></div><footer>{_some(9)}</footer>",
    # Pages that do not: long text, and short blocks between it.
    f"<div>{_menu(1, 2, 1, 1, 2)}</div><div><h1>+ {_some(5)}</h1>{_article(45, 10, 3, 38, 2, 50)}</div><div>{_menu(6, 9, 7, 8)}</div><div><a href=/t>{_some(1)}</a> <a href=/p>{_some(2)}</a></div>",
    f"<div>{_menu(7, 8, 6, 9, 12)}</div><h2>+ {_some(3)}</h2>{_article(28, 1, 33)}<ul>{_article(2, 1, 4, 2, tag='li')}</ul>{_article(22, 41)}<div>{_menu(8, 11, 7)}</div>",
    f"<div>{_menu(1, 1, 1)}</div><h1>+ {_some(2)}</h1>{_article(3, 26, 4, 2, 31)}<p>+ {_some(30)} <a href=/x>{_some(2)}</a></p>{_article(18)}<div>{_menu(1, 3, 2)}</div><div>{_some(3)}</div>",
    f"<div class=cookie-notice>{_some(20)}</div><div>{_menu(2, 2, 10)}</div>{_article(24, 10, 35)}<form>{_some(2)} <p>{_some(10)}</p></form><div>{_menu(9, 9)}</div><div>{_some(4)}</div>",
    f"<div>{_menu(1, 2)}</div><h1>+ {_some(6)}</h1>{_article(40, 3, 12)}",
    f"<h1>+ {_some(3)}</h1>{_article(35, 14, 60)}",
    f"{_article(21, 2, 17, 1)}",
    f"<div>{_menu(3, 2, 4)}</div>{_article(8)}",
    f"<table><tr><td>{_menu(1, 4, 2)}</td><td><h3>+ {_some(4)}</h3>{_article(70, 6, 2, 80, 1, 20)}</td><td>{_menu(5, 6, 5, 13)}</td></tr></table><div><a href=/c>{_some(2)}</a> {_some(1)}</div>",
)


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """The small labelled table: features of each block of the labelled pages, and whether it is article text."""
    pages = [text_blocks(page) for page in LABELLED_PAGES]
    labels = np.array([block.text.startswith("+") for blocks in pages for block in blocks])
    for blocks in pages:
        for block in blocks:
            block.words -= block.text.startswith("+")
    return np.vstack([block_features(blocks) for blocks in pages]), labels


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 7):
    """A decision tree by Gini impurity: a share of article blocks, or (feature, limit, tree up to the limit, tree above it)."""
    if depth == 0 or labels.all() or not labels.any():
        return float(labels.mean())
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            cost = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or cost < best[0] - 1e-9:
                best = (cost, feature, limit, low)
    if best is None:
        return float(labels.mean())
    _, feature, limit, low = best
    return feature, float(limit), fit_tree(rows[low], labels[low], depth - 1), fit_tree(rows[~low], labels[~low], depth - 1)


def is_article(tree, row: np.ndarray) -> bool:
    """The tree's decision for one block."""
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree > 0.5


@lru_cache(maxsize=1)
def default_tree():
    return fit_tree(*labelled_blocks())


def main_text(page: str, tree) -> str:
    """The article blocks of a page, one a line."""
    blocks = text_blocks(page)
    return "\n".join(block.text for block, row in zip(blocks, block_features(blocks)) if is_article(tree, row))


def extract_text(page: Column) -> Column:
    """Main text of each whole HTML page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks stand in page order, one a line.  A null or empty page, or
    one without article text, gives the empty text.
    """
    tree = default_tree()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p or "", tree) for p in pages], dtype=object)

    return extract(page)
