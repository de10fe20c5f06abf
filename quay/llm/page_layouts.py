"""Made-up web pages with known main text, from which the main-text classifier learns.

The layouts follow how public sites are commonly built: semantic elements or
telling class names, or neither, around an article and everything else. Words
are random letters, so only structure can be learned. Main text starts with a mark.
"""

from __future__ import annotations

import random

MARK = "⸨"

CONTENT_TAGS = ["<article>", "<article>", "<article class='post'>", "<main>", "<main id='content'>", "<div class='article-body'>", "<div class='post-content'>",
                "<div id='content'>", "<section class='story'>", "<div class='entry'>", "<div>", "<div class='c12'>", "<div role='main'>"]
MENUS = ["<nav>", "<nav>", "<div class='menu'>", "<div id='main-nav'>", "<ul class='breadcrumbs'>", "<nav class='toc'>", "<div class='pagination'>"]
HEADERS = ["<header>", "<header class='site-header'>", "<div class='masthead'>", "<div id='header'>", "<div class='topbar'>"]
FOOTERS = ["<footer>", "<footer>", "<footer class='site-footer'>", "<div id='footer'>", "<div class='copyright'>", "<div class='legal'>"]
SIDEBARS = ["<aside>", "<aside class='sidebar'>", "<div class='sidebar'>", "<div id='related'>", "<section class='widget'>", "<div class='recommended'>"]
ADVERTS = ["<div class='ad'>", "<div class='ad'>", "<div class='advert'>", "<div id='ads-1'>", "<section class='sponsored'>", "<div class='promo'>", "<aside class='advertisement'>"]
NOTICES = ["<div class='cookie-notice'>", "<div id='consent'>", "<div class='newsletter'>", "<section class='alert'>", "<div class='popup modal'>", "<div class='notice'>"]
COMMENTS = ["<div class='comments'>", "<section id='comments'>", "<div id='disqus-thread'>", "<ol class='comment-list'>", "<div class='replies'>", "<section class='discussion'>"]


class Layout:
    """Writes one random page."""

    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        n = self.r.randint(least, most)
        words = ["".join(self.r.choices("etaoinshrdlu", k=self.r.randint(2, 9))) for _ in range(n)]
        end = self.r.choice([". ", ", ", "*** ", " "])
        return "".join(w + (end if self.r.random() < 0.12 else " ") for w in words).strip() + self.r.choice([".", ".", ""])

    def box(self, starts: list[str], *inside: str) -> str:
        start = self.r.choice(starts)
        return start + "".join(inside) + f"</{start[1:-1].split()[0]}>"

    def links(self) -> str:
        items = [f"<a href='/x'>{self.words(1, 3)}</a>" for _ in range(self.r.randint(2, 9))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.r.random() < 0.7 else " ".join(items)

    def prose(self) -> str:
        text = self.words(*self.r.choice([(1, 5), (5, 30), (30, 120)]))
        return self.r.choice([text, f"<p>{text}</p>", f"<p>{text}</p><p>{self.words(3, 40)}</p>", f"{text} <a href='/y'>{self.words(1, 4)}</a>"])

    def article(self) -> str:
        """Headings, paragraphs, lists, quotations and tables; now and then a stranger between them."""
        r, parts = self.r, []
        for i in range(r.choice([1, 2, 3, 6, 12, 25])):
            text = MARK + self.words(*r.choice([(1, 3), (4, 25), (30, 150)]))
            if r.random() < 0.2:
                text += f" <a href='/z'>{self.words(1, 4)}</a> {self.words(1, 9)}"
            forms = [f"<p>{text}</p>"] * 8 + [f"<p>{text}"] + [f"<h2>{text}</h2>", f"<ul><li>{text}</li><li>{MARK}{self.words(2, 12)}</li></ul>", f"<blockquote>{text}</blockquote>",
                                                                f"<table><tr><td>{text}</td><td>{MARK}{self.words(1, 4)}</td></tr></table>", f"<div>{text}</div>", f"<pre>{text}</pre>"]
            parts.append(r.choice(forms))
            if r.random() < 0.06:
                parts.append(r.choice([self.box(ADVERTS, self.prose()), self.box(SIDEBARS, self.links()), self.box(NOTICES, self.prose()),
                                       f"<div class='share'>{self.links()}</div>"]))
        title = f"<h1>{MARK}{self.words(1, 12)}</h1>"
        return r.choice([title, title, f"<header>{title}</header>", ""]) + "".join(parts)

    def comments(self) -> str:
        each = [self.r.choice([f"<div class='comment'><p>{self.words(3, 60)}</p></div>", f"<p>{self.words(3, 60)}</p>", f"<li>{self.words(3, 60)}</li>"])
                for _ in range(self.r.randint(1, 8))]
        return self.box(COMMENTS, f"<h3>{self.words(1, 3)}</h3>" * (self.r.random() < 0.5), *each)

    def form(self) -> str:
        return f"<form><p>{self.words(1, 12)}</p><label>{self.words(1, 3)}</label><input name='q'><div>{self.words(1, 4)}</div></form>"

    def page(self) -> str:
        def maybe(chance: float, part) -> str:
            return part() if self.r.random() < chance else ""

        r = self.r
        inside = self.article() + maybe(0.12, self.comments) + maybe(0.08, self.form) + maybe(0.05, lambda: self.box(FOOTERS, self.prose()))
        middle = self.box(CONTENT_TAGS, inside) if r.random() < 0.93 else inside
        sides = maybe(0.4, lambda: self.box(SIDEBARS, r.choice([self.links, self.prose])()))
        middle = r.choice([middle + sides, sides + middle]) + maybe(0.3, self.comments)
        if r.random() < 0.35:
            middle = r.choice(["<div class='wrapper'>", "<div id='page'>", "<div>"]) + middle + "</div>"
        top = [maybe(0.45, lambda: self.box(HEADERS, r.choice([self.links, self.prose])())), maybe(0.75, lambda: self.box(MENUS, self.links())),
               maybe(0.45, lambda: self.box(ADVERTS, self.prose())), maybe(0.25, lambda: self.box(NOTICES, self.prose())), maybe(0.1, self.form)]
        r.shuffle(top)
        end = [maybe(0.8, lambda: self.box(FOOTERS, r.choice([self.links, self.prose])())), maybe(0.15, lambda: self.box(NOTICES, self.prose())), maybe(0.15, self.form)]
        return f"<html><body>{''.join(top)}{middle}{''.join(end)}</body></html>"


def training_pages(n: int) -> list[str]:
    return [Layout(seed).page() for seed in range(n)]
