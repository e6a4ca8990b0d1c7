"""Labelled web pages to train the text extractor on.

The pages are made up: each combines a layout for the article with menus,
notices, adverts, comments and the like around and inside it, filled with
invented words.  Every piece of text is known to be article text or not.
"""

from __future__ import annotations

import random

#: Class and id names that sites give to parts of the article.
ARTICLE_NAMES = ("article", "article-body", "content", "main-content", "entry-content", "post", "post-content",
                 "story", "story-body", "text", "body-text", "page-content", "blog-post")
#: Class and id names that sites give to everything else.
OTHER_NAMES = ("ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "sidebar", "side-menu", "menu",
               "nav", "navbar", "navigation", "breadcrumbs", "topbar", "header", "site-header", "footer", "site-footer",
               "cookie-notice", "notice", "consent", "alert", "popup", "modal", "overlay", "newsletter", "subscribe",
               "signup", "login", "search", "share", "social", "related", "recommended", "more-stories", "widget",
               "comments", "comment", "comment-list", "user-comment", "replies", "reply", "discussion", "disqus",
               "copyright", "legal", "toolbar", "pagination", "tags", "byline-links")
OTHER_TAGS = ("nav", "header", "footer", "aside", "form", "menu", "dialog")
SYLLABLES = "ba co di fu ga he lo mi nu pa re so ta ve wi zo".split()


def labelled_page(rng: random.Random) -> tuple[str, list[str]]:
    """A page and the texts of its article blocks in order."""
    article: list[str] = []

    def words(low: int, high: int) -> str:
        made = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
        return " ".join(made).capitalize() + rng.choice([".", ".", "", "?", ":"])

    def prose() -> str:
        def block(tag: str, text: str) -> str:
            article.append(text)
            return f"<{tag}>{text}</{tag}>"

        kind = rng.random()
        if kind < 0.75:
            return block("p", words(*rng.choice([(1, 6), (5, 20), (20, 60)])))
        if kind < 0.85:
            return block(rng.choice(["h2", "h3", "h4"]), words(1, 8))
        if kind < 0.93:
            items = "".join(block("li", words(1, 15)) for _ in range(rng.randint(1, 4)))
            return f"<ul>{items}</ul>"
        return block(rng.choice(["blockquote", "pre", "td", "figcaption"]), words(3, 25))

    def other() -> str:
        kind = rng.random()
        if kind < 0.3:
            inside = "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(rng.randint(2, 7)))
            inside = f"<ul>{inside}</ul>"
        elif kind < 0.5:
            inside = "".join(f"<p>{words(2, 40)}</p>" for _ in range(rng.randint(1, 4)))
        else:
            inside = words(1, 25)
        if rng.random() < 0.35:
            tag = rng.choice(OTHER_TAGS)
            return f"<{tag}>{inside}</{tag}>"
        tag, kind = rng.choice(["div", "div", "section", "ul", "p"]), rng.choice(["class", "id"])
        return f'<{tag} {kind}="{rng.choice(OTHER_NAMES)}">{inside}</{tag}>'

    before = "".join(other() for _ in range(rng.randint(0, 4)))
    title = words(2, 12)
    article.append(title)
    parts = [f"<header><h1>{title}</h1></header>" if rng.random() < 0.15 else f"<h1>{title}</h1>"]
    for _ in range(rng.randint(1, 14)):
        parts.append(prose() if rng.random() < 0.88 else other())
    layout = rng.random()
    if layout < 0.45:
        opened, closed = "<article>", "</article>"
    elif layout < 0.6:
        opened, closed = "<main>", "</main>"
    else:
        opened, closed = f'<div {rng.choice(["class", "id"])}="{rng.choice(ARTICLE_NAMES)}">', "</div>"
    after = "".join(other() for _ in range(rng.randint(0, 4)))
    return f"<html><body>{before}{opened}{''.join(parts)}{closed}{after}</body></html>", article


def labelled_pages(count: int, seed: int = 0) -> list[tuple[str, list[str]]]:
    rng = random.Random(seed)
    return [labelled_page(rng) for _ in range(count)]
