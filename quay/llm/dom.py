"""A page's block structure: a small tree of block elements and text runs, with what a classifier needs to know of each."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

#: Elements without an end tag, elements whose content is never prose, and elements that run on inside a line.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style noscript template svg math iframe object canvas video audio select textarea button datalist map title".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rt rp s samp small span
strike strong sub sup time tt u var""".split())
#: Silent elements that hold no elements, those whose content cannot end what is open around them, and those that a slash can close.
RAW = frozenset("script style noscript iframe textarea title".split())
CLOSED = frozenset("template object".split())
FOREIGN = frozenset("svg math".split())
#: A start tag ends an open element of these kinds, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "optgroup": {"option", "optgroup"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"thead", "tbody", "tr", "td", "th"}}
CONTAINERS = frozenset("ul ol dl table".split()) | SILENT

#: Kinds of open elements that a later tag looks for: containers, those whose content cannot end what is around them, and blocks.
CONTAINER, BARRIER, BLOCK = "#container", "#barrier", "#block"


@lru_cache(1_000)
def kinds_of(tag: str) -> tuple[str, ...]:
    """The kinds that a tag's elements are of."""
    kinds = ((CONTAINER, tag in CONTAINERS), (BARRIER, tag in CLOSED), (BLOCK, tag not in INLINE))
    return tuple(kind for kind, holds in kinds if holds)


TAG_GROUPS = ["#text", "nav", "header", "footer", "aside", "form fieldset dialog", "article main", "h1 h2 h3 h4 h5 h6",
              "p blockquote pre figure figcaption", "ul ol li dl dt dd menu", "table thead tbody tfoot tr td th", "div section center body"]
TAG_GROUP = {tag: i for i, tags in enumerate(TAG_GROUPS) for tag in tags.split()}

#: Words in class, id and role that pages use for their parts.
ATTRIBUTE_GROUPS = [
    "nav navigation menu navbar breadcrumb breadcrumbs pagination pager toc tabs toolbar sitemap skip",
    "header masthead footer topbar bottombar copyright legal brand logo banner contentinfo",
    "sidebar aside widget related recommended recommendations popular trending complementary rail",
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion affiliate adsense outbrain taboola",
    "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup paywall warning disclaimer",
    "comment comments reply replies discussion disqus respond response responses feedback reviews thread",
    "form search login register share sharing social follow buttons tools author byline meta tags hidden invisible",
    "article content main post entry story text prose body page",
]
ATTRIBUTE_GROUP = {word: 1 << i for i, words in enumerate(ATTRIBUTE_GROUPS) for word in words.split()}
CONTENT_BIT = 1 << (len(ATTRIBUTE_GROUPS) - 1)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDES = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@lru_cache(100_000)
def attribute_bits(value: str) -> int:
    bits = 0
    for word in WORDS.findall(value):
        bits |= ATTRIBUTE_GROUP.get(word.lower(), 0)
    return bits


class Blocks(HTMLParser):
    """Nodes in page order, as columns: parent, tag group, attribute bits, text, characters in links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.group, self.bits, self.texts, self.linked = [-1], [TAG_GROUP["body"]], [0], [""], [0]
        self.open: list[tuple[str, int]] = [("body", 0)]  # open elements and the block each belongs to
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` elements of each tag and kind are, the innermost last
        self.run: list[str] = []
        self.hidden = 0  # place in ``open`` of the outermost element whose text does not count, if any
        self.link_depth = self.link_chars = 0
        last = html.rfind("<")
        if last >= 0 and html[last + 1:last + 2].isalpha() and ">" not in html[last:]:
            html = html[:last]  # a tag that the page's end cuts off is no text
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        """End the current run of text; it becomes a leaf of the innermost block."""
        text = " ".join("".join(self.run).split())
        if text:
            self.add(self.open[-1][1], 0, 0, text, min(self.link_chars, len(text)))
        self.run, self.link_chars = [], 0

    def add(self, parent: int, group: int, bits: int, text: str = "", linked: int = 0) -> int:
        for column, value in zip((self.parent, self.group, self.bits, self.texts, self.linked), (parent, group, bits, text, linked)):
            column.append(value)
        return len(self.parent) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] in RAW or tag in ("html", "head", "body"):
            return  # what may stand in a head is void or silent, so that a head needs no end
        if tag in VOID:
            if tag == "hr" and not self.hidden:
                self.flush()
            elif tag == "br" and not self.hidden:
                self.run.append(" ")
            return
        if tag not in INLINE and tag not in SILENT:
            self.end_open(tag)
            if not self.hidden:
                self.flush()
        if not self.hidden and (tag in SILENT or any(k == "hidden" or k == "style" and v and HIDES.search(v) for k, v in attrs)):
            self.hidden = len(self.open)
        if self.hidden or tag in INLINE:
            self.link_depth += tag == "a"
            self.enter(tag, self.open[-1][1])
            return
        bits = 0
        for key, value in attrs:
            if value and key in ("class", "id", "role"):
                bits |= attribute_bits(value)
        self.enter(tag, self.add(self.open[-1][1], TAG_GROUP.get(tag, TAG_GROUP["div"]), bits))

    def enter(self, tag: str, block: int) -> None:
        for name in (tag, *kinds_of(tag)):
            self.places[name].append(len(self.open))
        self.open.append((tag, block))

    def innermost(self, name: str) -> int:
        """Place of the innermost open element of a tag or kind, 0 if there is none."""
        places = self.places[name]
        return places[-1] if places else 0

    def end_open(self, tag: str) -> None:
        """Close what a block's start tag ends: a paragraph, or the previous item, row or cell."""
        ends = ENDS.get(tag, set()) | {"p"}
        container = self.innermost(CONTAINER)
        while (place := max(map(self.innermost, ends))) > container:
            self.leave(place)

    def leave(self, to: int) -> None:
        """Close an open element and all in it; the end of a block ends its text."""
        if self.open[to][1] != self.open[to - 1][1]:
            self.flush()
        if to <= self.hidden:
            self.hidden = 0
        self.link_depth -= sum(tag == "a" for tag, _ in self.open[to:])
        for tag, _ in self.open[to:]:
            for name in (tag, *kinds_of(tag)):
                self.places[name].pop()
        del self.open[to:]

    def handle_endtag(self, tag: str) -> None:
        if self.open[-1][0] in RAW and tag != self.open[-1][0]:
            return
        place = self.innermost(tag)
        if place and place >= self.innermost(BLOCK if tag in INLINE else BARRIER):  # an inline end tag does not reach out of its block
            self.leave(place)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in FOREIGN and not (self.hidden and max(map(self.innermost, FOREIGN)) >= self.hidden):
            self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            if self.link_depth:
                self.link_chars += len(data)


N_FEATURES = len(TAG_GROUPS) + 2 * len(ATTRIBUTE_GROUPS) + 15


def page_features(pages: list[Blocks]) -> np.ndarray:
    """One row of features per node of all pages, in order.

    Subtree density (characters, links and sentences per block), the attribute
    and tag groups of the node and of its ancestors, its depth, and how it
    compares with its siblings.
    """
    offsets = np.cumsum([0] + [len(p.parent) for p in pages])
    parent = np.concatenate([np.array(p.parent) + o for p, o in zip(pages, offsets)])
    roots = offsets[:-1]
    parent[roots] = roots
    group, bits, linked = (np.concatenate([getattr(p, name) for p in pages]) for name in ("group", "bits", "linked"))
    chars = np.array([len(t) for p in pages for t in p.texts], float)
    stops = np.array([t.count(". ") + t.count(", ") + t.endswith(".") for p in pages for t in p.texts], float)
    n = len(parent)

    up, tops = parent, np.repeat(roots, np.diff(offsets))
    below = up != tops
    depth, above_bits, above_tags = below.astype(float), np.where(below, bits[up], 0), np.where(below, 1 << group[up], 0)
    while (up != tops).any():  # each round doubles how many ancestors a node has heard from
        depth, above_bits, above_tags = depth + depth[up], above_bits | above_bits[up], above_tags | above_tags[up]
        up = up[up]

    inner = np.ones(n) * (group == 0)
    totals = np.column_stack([chars, linked, stops, inner, np.ones(n)])
    order = np.argsort(-depth, kind="stable")
    cuts = np.flatnonzero(np.diff(-depth[order])) + 1
    for level in np.split(order, cuts):  # the deepest first
        level = level[parent[level] != level]
        np.add.at(totals, parent[level], totals[level])
    all_chars, all_linked, all_stops, blocks, size = totals.T

    child = parent != np.arange(n)
    siblings = np.bincount(parent[child], minlength=n)[parent]
    before = np.arange(n) - parent
    page_size, page_chars = np.repeat(np.diff(offsets), np.diff(offsets)), all_chars[np.repeat(roots, np.diff(offsets))]
    columns = [group == g for g in range(len(TAG_GROUPS))]
    for b in range(len(ATTRIBUTE_GROUPS)):
        columns += [(bits >> b) & 1, (above_bits >> b) & 1]
    boiler = sum(1 << TAG_GROUP[t] for t in ("nav", "header", "footer", "aside", "form"))
    columns += [np.log1p(all_chars), all_linked / (all_chars + 1), all_stops / (blocks + 1), np.log1p(all_chars / (blocks + 1)), np.log1p(size), depth,
                siblings, before, (np.arange(n) - np.repeat(roots, np.diff(offsets))) / page_size, all_chars / (page_chars + 1),
                all_chars / (all_chars[parent] + 1), (above_tags >> TAG_GROUP["article"]) & 1, (above_tags & boiler) > 0,
                group[parent], np.log1p(all_chars[parent])]
    return np.column_stack(columns).astype(float)
