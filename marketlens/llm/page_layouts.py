"""Labelled pages to train the main-text model on.

Real pages come without labels, so layouts are composed from parts that sites
commonly use, with the role of every part known, and filled with made-up words.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

# Element and class names by the role of a part of a page.
CONTENT = ("article", "main", "div class=post-content", "div class=entry-content", "div id=content", "div class='article body'",
           "section class=story", "div class=text", "div role=main", "div", "td class=main", "div class=post", "section")
MENUS = ("nav", "div class=menu", "ul id=navigation", "div class=topbar", "div class=breadcrumbs", "header", "div id=header",
         "ul class=links", "div role=navigation", "header class=masthead", "nav class=toc", "div class=nav")
FOOTERS = ("footer", "div class=footer", "div id=footer", "div class=copyright", "div class=legal", "footer class=site",
           "div role=contentinfo", "div class=credits", "div class=bottom")
SIDEBARS = ("aside", "div class=sidebar", "div id=sidebar", "div class=widget", "div class=related", "section class=recommended",
            "div class=popular", "div class=recent", "aside class=promo", "div role=complementary", "div class=tags", "div class=more")
NOTICES = ("div class=cookie-banner", "div class=consent", "div class=notice", "div class=alert", "div id=gdpr", "div class=popup",
           "div class=modal", "div class=newsletter", "div class=paywall", "p class=disclaimer", "div class=banner", "dialog",
           "div role=dialog", "div class=message", "div role=alert", "div class=subscribe", "div class=warning")
ADVERTS = ("div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=sponsored", "aside class=ad",
           "div id=google_ads", "div class=promo", "div class=sponsor", "ins class=adsbygoogle", "div class=commercial")
COMMENTS = ("section class=comments", "div id=comments", "ol class=commentlist", "div class=comment", "div class=replies",
            "div id=disqus_thread", "section class=discussion", "div class=responses", "ul class=reviews", "div class=feedback")
FORMS = ("form", "form class=search", "form id=login", "form class=signup", "div class=form", "fieldset")
SHARING = ("div class=share", "div class=social", "ul class=sharing", "div class=byline-tools", "div class=toolbar")

# Only their lengths matter.
WORDS = ("a", "of", "the", "text", "words", "reader", "between", "paragraph")

MAIN, OTHER = 1, 0


class Layouts:
    """Composes pages as lists of ``(html, label)`` pieces; equal seeds give equal pages."""

    def __init__(self, seed: int = 1, words: Sequence[str] = WORDS):
        self.words, self.random = list(words), random.Random(seed)

    def text(self, least: int, most: int) -> str:
        rng, out = self.random, []
        for _ in range(rng.randint(least, most)):
            out.append(rng.choice(self.words) + ("," if rng.random() < 0.08 else ". " if rng.random() < 0.08 else ""))
        return " ".join(out).capitalize()

    def wrapped(self, names: Sequence[str], pieces: list) -> list:
        element = self.random.choice(names)
        return [(f"<{element}>", None), *pieces, (f"</{element.split()[0]}>", None)]

    def links(self, label: int = OTHER) -> list:
        rng = self.random
        tag = rng.choice(("li", "span", "p", "div"))
        return [(f"<{tag}><a href=/x>{self.text(1, 6)}</a></{tag}>", label) for _ in range(rng.randint(2, 9))]

    def prose(self, label: int, least: int = 1, most: int = 3) -> list:
        rng = self.random
        return [(f"<{tag}>{self.text(3, rng.choice((12, 40, 120)))}{rng.choice(('.', '.', '!', ''))}</{tag}>", label)
                for tag in rng.choices(("p", "p", "div", "li"), k=rng.randint(least, most))]

    def aside(self) -> list:
        """A part that is not main text."""
        rng = self.random
        names = rng.choice((MENUS, SIDEBARS, NOTICES, ADVERTS, COMMENTS, COMMENTS, FORMS, SHARING))
        fill = self.links() if names in (MENUS, SHARING) else rng.choice((self.prose, self.prose, self.links))(OTHER)
        if names is COMMENTS:
            fill = [(f"<h3>{self.text(1, 4)}</h3>", OTHER), *self.prose(OTHER, 2, 7)]
        return self.wrapped(names, fill)

    def article(self) -> list:
        rng = self.random
        out = [(f"<h1>{self.text(2, 14)}</h1>", MAIN)] if rng.random() < 0.9 else []
        for _ in range(rng.randint(1, 12)):
            kind = rng.random()
            if kind < 0.7:
                start, text = rng.choice((("<p>", "</p>"), ("<p>", ""), ("<p><b>", "<br>"), ("<p>", "</p>"))), self.text(1, 90)
                link = f" <a href=/y>{self.text(1, 4)}</a>" if rng.random() < 0.15 else ""
                out.append((f"{start[0]}{text}{link}{rng.choice(('.', '.', '.', ''))}{start[1]}", MAIN))
            elif kind < 0.78:
                out.append((f"<h2>{self.text(1, 8)}</h2>", MAIN))
            elif kind < 0.86:
                tag = rng.choice(("li", "td", "blockquote", "figcaption", "pre", "dd"))
                out += [(f"<{tag}>{self.text(1, 25)}</{tag}>", MAIN) for _ in range(rng.randint(1, 5))]
            else:
                out += self.aside()
        return self.wrapped(CONTENT, out)

    def page(self) -> list:
        rng = self.random
        out = self.wrapped(MENUS, self.links())
        for _ in range(rng.randint(0, 2)):
            out += self.aside()
        out += self.article()
        for _ in range(rng.randint(0, 3)):
            out += self.aside()
        foot = [(f"<p>&copy; {self.text(1, 15)}</p>", OTHER)] if rng.random() < 0.6 else self.links() + self.prose(OTHER, 0, 1)
        out += self.wrapped(FOOTERS, foot)
        return self.wrapped(("body", "body", "div class=wrapper", "div id=page", "div class=container"), out)
