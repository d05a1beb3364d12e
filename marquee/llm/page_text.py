"""Main text of web pages, by tag-path ratios.

A page becomes a list of text blocks, each under its path of tags from the root.
Blocks that share a path were laid out by the same template, so text length and
punctuation are summed per path: article paragraphs score high, menus and
buttons low. Scores are smoothed along the page, the two ratios are fused, and
the paths above a threshold point at the element that holds the article. All
blocks in it are kept, short ones too, but for parts marked as something else.

Elements are numbered as they open and refer to their parents, so sums over what an
element holds take one pass, however deep a broken page nests them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that flow inside a line of text; every other element ends a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
ASIDE = frozenset("""aside audio button canvas datalist dialog footer form head iframe input label map math menu nav
    noscript object option script search select style svg template textarea title video""".split())
# Words in class, id or role that mark something other than the article.
ASIDE_NAMES = frozenset("""ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog discussion disclaimer disqus
    footer gdpr login menu modal nav navbar navigation newsletter notice notification pager pagination popup promo
    promoted promotion recommended related replies reply responses search share sharing sidebar signup social sponsor
    sponsored subscribe subscription teaser toolbar widget""".split())
HEADER_NAMES = frozenset(("header", "masthead"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that only lay text out: one of the others, such as a list or a quotation, is never taken for the whole article.
LAYOUT = frozenset("article body center div html main section".split())
# Elements that templates repeat for each piece of text; all others are told apart by number.
LEAVES = HEADINGS | frozenset(("p", "li", "td", "tr", "th", "dt", "dd"))
ARTICLES = frozenset(("article", "main"))
# Marks that hold even for an element with an article inside: what readers wrote, and what no reader sees.
FIRM_NAMES = frozenset("comment comments discussion disqus related replies reply responses teaser".split())
FIRM_TAGS = ASIDE - {"form", "footer", "aside", "dialog", "menu"}
# An element of the first kind is closed when one of the second kind starts in the same parent.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？]")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass
class Element:
    """An open or closed element: its parent's number, its tag path, and whether it is marked as not part of the article."""

    parent: int
    tag: str
    path: int
    marked: bool = False
    firm: bool = False


@dataclass
class Block:
    """A run of text within one element."""

    element: int
    text: str
    linked: int


class _Page(HTMLParser):
    """Numbers elements in the order they open, parents first, and collects text blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element(0, "", 0)]
        self.open: list[tuple[str, int]] = []  # tag, and the innermost element that is not just part of a line
        self.counts: Counter[str] = Counter()
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    @property
    def current(self) -> int:
        return self.open[-1][1] if self.open else 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self.current, text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.counts[tag] -= 1
        del self.open[at:]

    def _mark(self, tag: str, attrs: dict[str, str | None]) -> tuple[bool, bool]:
        names = {n.lower() for key in ("class", "id", "role") for n in _NAME.findall(attrs.get(key) or "")}
        if tag in ("html", "body", "main"):
            return False, False
        if tag == "article":
            names = {n.lower() for n in _NAME.findall(attrs.get("class") or "")}
            return (bool(names & FIRM_NAMES),) * 2
        if tag in FIRM_TAGS or names & FIRM_NAMES or "hidden" in attrs or _HIDDEN.search(attrs.get("style") or ""):
            return True, True
        # A header inside an article holds its title; any other belongs to the site.
        header = (tag == "header" or bool(names & HEADER_NAMES)) and not (self.counts["article"] or self.counts["main"])
        return tag in ASIDE or bool(names & ASIDE_NAMES) or header, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            elif tag not in INLINE:
                self.flush()
            return
        if tag not in INLINE:
            self.flush()
            if self.counts["p"]:  # a paragraph cannot hold another block
                self._close(next(at for at, x in enumerate(self.open) if x[0] == "p"))
            for at in range(len(self.open) - 1, -1, -1):
                if tag in CLOSED_BY.get(self.open[at][0], ()):
                    self._close(at)
                    break
                if self.open[at][0] not in LEAVES and self.open[at][0] not in INLINE:
                    break
        marked, firm = self._mark(tag, dict(attrs))
        element = self.current
        if tag not in INLINE or marked:
            parent, element = element, len(self.elements)
            # Leaves of one kind in one place share a path; any other element begins a path of its own.
            key = (self.elements[parent].path, tag) if tag in LEAVES or tag in INLINE else (element, "")
            self.elements.append(Element(parent, tag, self.paths.setdefault(key, len(self.paths) + 1), marked, firm))
        self.open.append((tag, element))
        self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if not self.counts[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.counts["a"]:
            self.linked += len(data.strip())


def _content_paths(paths: list[int], blocks: list[Block]) -> set[int]:
    """Paths whose fused, smoothed ratio reaches half the mean over the page's blocks."""
    length: Counter[int] = Counter()
    marks: Counter[int] = Counter()
    nodes = Counter(paths)
    for path, block in zip(paths, blocks):
        length[path] += len(block.text) - block.linked
        marks[path] += len(_PUNCTUATION.findall(block.text))
    raw = [length[p] / nodes[p] * (1 + marks[p] / nodes[p]) for p in paths]
    smooth = [sum(raw[max(0, at - 1):at + 2]) / len(raw[max(0, at - 1):at + 2]) for at in range(len(raw))]
    threshold = sum(smooth) / len(smooth) / 2
    return {p for p, own, near in zip(paths, raw, smooth) if near >= threshold and own >= threshold / 2} or set(paths)


def _within(elements: list[Element], sizes: Counter[int]) -> list[int]:
    """Sum of ``sizes`` in each element and all it holds."""
    sums = [sizes[n] for n in range(len(elements))]
    for n in range(len(elements) - 1, 0, -1):
        sums[elements[n].parent] += sums[n]
    return sums


def _asides(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Whether each element is, or lies in, something other than the article.

    A name says little about a wrapper of the whole page. So if no article stands outside the
    marked elements, those with an article inside are no asides; without any article,
    neither are those with most of the text that is not linked.
    """
    def inherited(marked: list[bool]) -> list[bool]:
        for n in range(1, len(elements)):
            marked[n] = marked[n] or marked[elements[n].parent]
        return marked

    aside = inherited([x.marked for x in elements])
    if any(x.tag in ARTICLES and not aside[n] for n, x in enumerate(elements)):
        return aside
    firm = inherited([x.firm for x in elements])
    articles = _within(elements, Counter(n for n, x in enumerate(elements) if x.tag in ARTICLES and not firm[n]))
    if articles[0]:
        return inherited([x.firm or x.marked and not articles[n] for n, x in enumerate(elements)])
    unlinked: Counter[int] = Counter()
    for block in blocks:
        unlinked[block.element] += 0 if firm[block.element] else len(block.text) - block.linked
    held = _within(elements, unlinked)
    return inherited([x.firm or x.marked and (x.tag in ASIDE - {"form"} or 2 * held[n] <= held[0]) for n, x in enumerate(elements)])


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, two line breaks apart; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.flush()
    elements, aside = page.elements, _asides(page.elements, page.blocks)
    blocks = [b for b in page.blocks if not aside[b.element]]
    if not blocks:
        return ""
    paths = [elements[b.element].path for b in blocks]
    content = _content_paths(paths, blocks)
    selected: Counter[int] = Counter()
    for path, block in zip(paths, blocks):
        selected[block.element] += len(block.text) if path in content else 0
    held = _within(elements, selected)
    articles = _within(elements, Counter(n for n, x in enumerate(elements) if x.tag in ARTICLES and not aside[n]))
    # Go down while one element holds all selected text, or nearly all of it and an article.
    holder = 0
    for n in range(1, len(elements)):
        if (elements[n].parent == holder and elements[n].tag in LAYOUT and not (elements[holder].tag in ARTICLES and articles[holder] == 1)
                and held[n] >= (0.8 if articles[n] else 1) * held[0]):
            holder = n
    inside = [False] * len(elements)
    for n in range(len(elements)):
        inside[n] = n == holder or n > 0 and inside[elements[n].parent]
    return "\n\n".join(b.text for b in blocks if inside[b.element])


def page_text(html: Column) -> Column:
    """Main text of each page; empty for a null page and for one without an article."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in pages], dtype=object)

    return extract(html)
