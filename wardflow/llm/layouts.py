"""Invented web pages with known main text, to train the page extractor.

Each page mixes an article with menus, notices, adverts, sidebars, forms, comments and footers, under
varying tags and attribute names, or none. ``data-main`` says whether an element belongs to the article.
"""

from __future__ import annotations

import random

MAIN = ["article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"', 'section class="entry"',
        'div class="story"', "div", "section"]
ASIDE = ["aside", 'div class="sidebar"', 'div id="related"', 'div class="widget promo"', "div"]
ADVERT = ['div class="ad"', 'div class="advert"', 'aside class="sponsored"', 'div class="banner promo"', 'p class="ad"']
NOTICE = ['div class="cookie-notice"', 'div class="newsletter"', 'div role="alert" class="notice"', 'div id="consent"']
COMMENTS = ['section class="comments"', 'div id="comments"', 'div class="discussion replies"', 'ol class="comment-list"']
WRAPPERS = ['div class="wrapper"', 'div id="page"', 'div class="container"', "div", "section"]
SYLLABLES = "ta ro mi ne lu sa ko ve di ba ju pe".split()


class Layouts:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        count = self.rng.randint(low, high)
        words = ["".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4))) for _ in range(count)]
        for at in range(0, count, 9):
            words[min(at + 8, count - 1)] += self.rng.choice([".", ".", ",", "!"])
        return " ".join(words)

    def element(self, opening: str, inside: str, main: int | None = None) -> str:
        mark = "" if main is None else f' data-main="{main}"'
        return f"<{opening}{mark}>{inside}</{opening.split()[0]}>"

    def links(self, count: int) -> str:
        items = (self.element("li", f'<a href="/{k}">{self.words(1, 3)}</a>') for k in range(count))
        return self.element("ul", "".join(items))

    def paragraphs(self, low: int, high: int, words: int) -> str:
        return "".join(self.element("p", self.words(1, words)) for _ in range(self.rng.randint(low, high)))

    def sources(self) -> str:
        """The sources an article names: linked titles, most with a few more words."""
        rng = self.rng
        items = (f'<a href="/{k}">{self.words(3, 12)}</a> {self.words(0, 6)}' for k in range(rng.randint(2, 8)))
        heading = self.element(rng.choice(["h2", "h3"]), self.words(1, 2))
        return heading + self.element(rng.choice(["ol", "ul"]), "".join(self.element("li", item) for item in items))

    def boilerplate(self) -> str:
        rng = self.rng
        kind = rng.randrange(7)
        if kind == 0:
            return self.element(rng.choice(["nav", 'div class="menu"', 'div id="navigation"']), self.links(rng.randint(2, 12)), 0)
        if kind == 1:
            return self.element(rng.choice(ASIDE), self.element("h3", self.words(1, 3)) + self.links(rng.randint(2, 8)), 0)
        if kind == 2:
            return self.element(rng.choice(ADVERT), self.words(3, 25), 0)
        if kind == 3:
            return self.element(rng.choice(NOTICE), self.paragraphs(1, 2, 30) + "<button>ok</button>", 0)
        if kind == 4:
            names = "".join(f"<label>{self.words(1, 2)}</label><input>" for _ in range(rng.randint(1, 4)))
            return self.element("form", names, 0)
        if kind == 5:
            return self.element(rng.choice(['aside', 'div class="sidebar"']), self.paragraphs(1, 4, 30), 0)
        item = rng.choice(['div class="comment"', "li", "p"])
        said = "".join(self.element(item, f"<b>{self.words(1, 2)}</b> {self.words(2, 50)}") for _ in range(rng.randint(1, 8)))
        return self.element(rng.choice(COMMENTS), said, 0)

    def page(self) -> str:
        rng = self.rng
        parts = [self.element("h1", self.words(2, 12))] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 10)):
            kind = rng.random()
            if kind < 0.8:
                parts.append(self.element("p", self.words(1, 120)))
            elif kind < 0.87:
                parts.append(self.element("h2", self.words(1, 8)))
            elif kind < 0.90:
                parts.append(self.element("ul", "".join(self.element("li", self.words(2, 20)) for _ in range(4))))
            elif kind < 0.96:
                parts.append(self.sources())
            else:
                parts.append(self.element("blockquote", self.words(5, 40)))
        if rng.random() < 0.35:
            parts.insert(rng.randint(0, len(parts)), self.boilerplate())
        body = self.element(rng.choice(MAIN), "".join(parts), 1)
        around = [self.boilerplate() for _ in range(rng.randint(0, 5))]
        at = rng.randint(0, len(around))
        body = "".join([*around[:at], body, *around[at:]])
        if rng.random() < 0.5:
            body = self.element(rng.choice(WRAPPERS), body)
        head = self.element(rng.choice(["header", 'div class="header"']), self.words(1, 5) + self.links(2), 0)
        foot = self.element(rng.choice(["footer", 'div class="footer"', 'div id="copyright"']), self.words(2, 25), 0)
        return f"<html><body>{head if rng.random() < 0.6 else ''}{body}{foot if rng.random() < 0.8 else ''}</body></html>"
