"""Labelled pages to train the main-text extractor on.

The pages are made up: common page layouts filled with words without meaning.
Each block comes with the label that a reader would give it: part of the article
or not.
"""

from __future__ import annotations

import random

# Where the article stands, as nested elements; an empty name means the body itself.
ARTICLE = ["article", "main article", "main", "div.content", "div#content", "div.post", "div.entry-content",
           "div#main div.article-body", "section.story", "div.container div.text", "main div.page-content", "div.main",
           "div.wrapper article.post", "div", "", "body-text", "article.article section", "div.blog-post"]
# Parts around or inside the article that don't belong to its text.
AROUND = {
    "menu": ["nav", "nav ul", "div.menu", "div#nav", "ul.navigation", "div.navbar ul", "nav.breadcrumb", "ol.breadcrumbs",
             "div.topbar", "nav#toc ul", "div.pagination", "ul.menu", "nav.pager", "div.tags", "ul.nav-links"],
    "header": ["header", "header.site-header", "div#header", "div.masthead", "header div.logo", "div.branding",
               "header.page-header div", "div.header"],
    "footer": ["footer", "div.footer", "div#footer", "footer.site-footer div", "div.copyright", "footer div.legal",
               "footer ul", "footer nav"],
    "sidebar": ["aside", "div.sidebar", "div#sidebar ul", "aside.related", "div.related-posts", "div.widget",
                "section.recommended", "aside div.popular", "div.more-stories", "aside.sidebar section", "div.trending"],
    "notice": ["div.cookie-notice", "div#cookie-banner", "div.consent", "div.newsletter", "div.subscribe", "div.notice",
               "div.alert", "div.banner", "section.paywall", "dialog", "div.modal", "div.popup", "div.gdpr",
               "div.cookies", "div.warning", "div.message", "div.disclaimer"],
    "advert": ["div.ad", "div.ads", "div.advert", "div.advertisement", "section.sponsored", "div#ad-top", "aside.promo",
               "div.banner-ad", "ins.adsbygoogle", "div.promotion", "div.sponsor", "p.ad"],
    "form": ["form", "form.search", "form#login", "form.signup div", "form fieldset", "div.search form", "form.contact"],
    "comments": ["section.comments", "div#comments", "div.comments ul", "ol.comment-list", "div.comment", "div.comment-thread",
                 "section#comments article", "div.reader-comments", "div.discussion", "div.replies", "div.responses",
                 "div.disqus", "section.comments article.comment", "div.user-comments"],
    "share": ["div.share", "ul.social", "div.social-links", "div.sharing", "div.toolbar"],
}
BEFORE = ["menu", "header", "notice", "advert", "form"]
INSIDE = ["advert", "share", "comments", "sidebar", "notice", "form", "menu"]
AFTER = ["comments", "sidebar", "footer", "notice", "form", "share", "advert", "menu"]
SYLLABLES = ["ka", "lo", "mi", "ten", "ra", "vo", "sul", "pe", "dor", "an", "ri", "est", "no", "fa"]


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(least, most))]
    return " ".join(words)


def _sentences(rng: random.Random, most: int) -> str:
    return " ".join(_words(rng, 1, 14).capitalize() + rng.choice("...?!") for _ in range(rng.randint(1, most)))


def _open(path: str) -> tuple[str, str]:
    """Start and end tags of nested elements written as ``tag.class`` or ``tag#id``."""
    start, end = "", ""
    for part in path.split():
        tag, _, name = part.replace("#", ".").partition(".")
        tag = tag if tag != "body-text" else "div"
        kind = "id" if "#" in part else "class"
        start += f'<{tag} {kind}="{name}">' if name else f"<{tag}>"
        end = f"</{tag}>" + end
    return start, end


def _article_part(rng: random.Random) -> list[tuple[str, str]]:
    kind = rng.choices(["p", "h2", "ul", "quote", "pre", "table", "figure", "div", "bare"], [12, 2, 1, 1, 1, 1, 1, 2, 1])[0]
    if kind in ("ul", "table"):
        tag, row = ("li", "") if kind == "ul" else ("td", "<tr>")  # these end where the next one starts
        return [(f"<{kind}>{row}", ""), *((f"<{tag}>", _words(rng, 1, 12)) for _ in range(rng.randint(2, 4))),
                (f"</{kind}>", "")]
    start, end = {"p": ("<p>", "</p>"), "h2": (f"<h{rng.randint(2, 4)}>", "</h2>"), "quote": ("<blockquote><p>", "</p></blockquote>"),
                  "pre": ("<pre>", "</pre>"), "figure": ("<figure><figcaption>", "</figcaption></figure>"),
                  "div": ("<div>", "</div>"), "bare": ("<br>", "")}[kind]
    text = _words(rng, 1, 9) if kind in ("h2", "figure") else _sentences(rng, 6)
    return [(start, text), (end, "")]


def _around_part(rng: random.Random, kind: str) -> list[tuple[str, str]]:
    start, end = _open(rng.choice(AROUND[kind]))
    out = [(start, "")]
    for _ in range(rng.randint(1, 5)):
        if kind in ("comments", "notice", "advert", "sidebar") and rng.random() < 0.7:
            tag, text = rng.choice(["p", "div", "h3"]), _sentences(rng, 5)
        elif kind == "form":
            tag, text = rng.choice(["label", "button", "p", "div"]), _words(rng, 1, 4)
        elif kind == "footer":
            tag, text = rng.choice(["p", "div"]), "© " * rng.randint(0, 1) + _sentences(rng, 2)
        else:
            tag, text = "li" if rng.random() < 0.7 else "div", f"<a href='/x'>{_words(rng, 1, 4)}</a>"
        out += [(f"<{tag}>", text), (f"</{tag}>", "")]
    return out + [(end, "")]


def labelled_pages(count: int = 400, seed: int = 5) -> list[tuple[str, list[int]]]:
    """``count`` pages: the html, and 1 (article) or 0 for each of its blocks in order."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        parts: list[tuple[str, str, int]] = []

        def add(found: list[tuple[str, str]], label: int, to: list[tuple[str, str, int]] = parts) -> None:
            to.extend((tag, text, label) for tag, text in found)

        for kind in rng.sample(BEFORE, rng.randint(0, 4)):
            add(_around_part(rng, kind), 0)
        start, end = _open(rng.choice(ARTICLE))
        add([(start, "")], 1)
        head = _open(rng.choice(["", "", "", "header", "div.title"]))
        add([(head[0] + "<h1>", _words(rng, 2, 12)), ("</h1>" + head[1], "")], 1)
        for _ in range(rng.randint(1, 12)):
            add(_article_part(rng), 1)
            if rng.random() < 0.06:
                add(_around_part(rng, rng.choice(INSIDE)), 0)
        if rng.random() < 0.3:
            add(_around_part(rng, rng.choice(INSIDE)), 0)
        add([(end, "")], 1)
        for kind in rng.sample(AFTER, rng.randint(0, 5)):
            add(_around_part(rng, kind), 0)
        html = "<html><body>" + "".join(tag + text for tag, text, _ in parts) + "</body></html>"
        pages.append((html, [label for _, text, label in parts if text]))
    return pages
