"""Labelled web pages to train the extraction model on.

Pages are composed from layouts that sites commonly use: a container with the article, and around or
inside it the parts that are not article text. All wording is filler made up from syllables. Each
element of the article carries ``data-main``, the label; the model never sees that attribute.
"""

from __future__ import annotations

import random

PAGES = 600
SYLLABLES = "ta re mi lo sun ver da ki po ran el shi bo ne cu".split()

#: Containers that hold the article, by layout.
ARTICLE_BOXES = [
    "article", "main", 'main role="main"', 'div class="content"', 'div id="content"', 'div class="post-body"',
    'div class="entry-content"', 'div class="article-text"', 'section class="story"', 'div class="page-main"',
    'div itemprop="articleBody"', "div", "td", "section",
]
#: Parts that are not article text, with the kind of filling that each has.
OTHER_BOXES = [
    ("nav", "links"), ('ul class="menu"', "links"), ('div class="navbar"', "links"), ('div class="breadcrumb"', "links"),
    ("header", "short"), ('div id="header"', "short"), ('div class="site-header banner"', "short"),
    ("footer", "short"), ('div id="footer"', "short"), ('div class="copyright"', "short"),
    ("aside", "mixed"), ('div class="sidebar"', "mixed"), ('div id="right-sidebar"', "mixed"), ('div class="widget"', "links"),
    ('div class="related-posts"', "links"), ('div class="share social"', "links"), ('div class="tags"', "links"),
    ('div class="ad"', "short"), ('div class="advert"', "short"), ('div class="ads sponsored"', "long"), ('div class="promo"', "short"),
    ('div class="cookie-notice"', "long"), ('div id="cookie-banner"', "long"), ('div class="notice"', "short"),
    ('div class="newsletter subscribe"', "form"), ("form", "form"), ('div class="search"', "form"), ('div class="popup modal"', "short"),
    ('div class="comments"', "talk"), ('section id="comments"', "talk"), ('ol class="comment-list"', "talk"), ('div class="comment"', "long"),
]


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize() + "."


def _other(rng: random.Random) -> str:
    """A part that is not article text."""
    box, kind = rng.choice(OTHER_BOXES)
    links = "".join(f'<li><a href="#">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 7)))
    filling = {
        "links": f"<ul>{links}</ul>",
        "short": rng.choice(["", "<p>"]) + _words(rng, 2, 16),
        "long": f"<p>{_words(rng, 10, 50)}</p>",
        "mixed": f"<h3>{_words(rng, 1, 4)}</h3><p>{_words(rng, 3, 25)}</p><ul>{links}</ul>",
        "form": f"<label>{_words(rng, 1, 4)}</label><p>{_words(rng, 3, 12)}</p><button>{_words(rng, 1, 2)}</button>",
        "talk": "".join(f"<div><h4>{_words(rng, 1, 2)}</h4><p>{_words(rng, 4, 45)}</p></div>" for _ in range(rng.randint(1, 4))),
    }[kind]
    return f"<{box}>{filling}</{box.split()[0]}>"


def _article(rng: random.Random) -> str:
    """An article, sometimes with other parts between its paragraphs."""
    box = rng.choice(ARTICLE_BOXES)
    parts = [f"<{rng.choice(['h1', 'h1', 'h2'])} data-main>{_words(rng, 2, 14)}</h1>"]
    for _ in range(rng.randint(0, 9)):
        kind = rng.random()
        if kind < 0.75:
            parts.append(f"<p data-main>{_words(rng, 1, 90)}</p>")
        elif kind < 0.8:
            parts.append(f"<h2 data-main>{_words(rng, 1, 7)}</h2>")
        elif kind < 0.85:
            parts.append(f"<ul data-main><li data-main>{_words(rng, 1, 20)}</li><li data-main>{_words(rng, 1, 20)}</li></ul>")
        elif kind < 0.88:
            parts.append(f"<blockquote data-main><p data-main>{_words(rng, 3, 40)}</p></blockquote>")
        elif kind < 0.92:
            parts.append(f"<div data-main><p data-main>{_words(rng, 3, 60)}</p></div>")
        else:
            parts.append(_other(rng))
    return f"<{box} data-main>{''.join(parts)}</{box.split()[0]}>"


def labelled_pages(pages: int = PAGES, seed: int = 7) -> list[str]:
    """``pages`` different pages; the same seed gives the same ones."""
    rng = random.Random(seed)
    found = []
    for _ in range(pages):
        before = "".join(_other(rng) for _ in range(rng.randint(0, 4)))
        after = "".join(_other(rng) for _ in range(rng.randint(0, 4)))
        body = before + _article(rng) + after
        if rng.random() < 0.4:
            body = f'<div class="{rng.choice(["wrapper", "container", "page", "site"])}">{body}</div>'
        found.append(f"<html><head><title>{_words(rng, 2, 9)}</title></head><body>{body}</body></html>")
    return found
