"""Labelled example pages: common page layouts with known article text."""

from __future__ import annotations

import random

# Containers that hold an article, as opening and closing tags.
ARTICLES = [
    ("<article>", "</article>"),
    ("<main>", "</main>"),
    ("<main><article>", "</article></main>"),
    ('<article class="post">', "</article>"),
    ('<div class="content">', "</div>"),
    ('<div id="content"><div class="entry-content">', "</div></div>"),
    ('<div class="article-body">', "</div>"),
    ('<section class="story text">', "</section>"),
    ('<div class="post-content">', "</div>"),
]

# Furniture of a page: {} stands for a text.
FURNITURE = [
    "<nav><ul><li><a href='/'>{}</a></li><li><a href='/'>{}</a></li><li><a href='/'>{}</a></li></ul></nav>",
    "<div class='menu'><a href='/'>{}</a> <a href='/'>{}</a></div>",
    "<ul class='breadcrumbs'><li><a href='/'>{}</a></li><li>{}</li></ul>",
    "<header><a href='/'>{}</a><p>{}</p></header>",
    "<div id='header'><h1>{}</h1><p>{}</p></div>",
    "<footer>&copy; {}</footer>",
    "<footer><p>{}</p><p><a href='/'>{}</a></p></footer>",
    "<div class='footer copyright'>{}</div>",
    "<aside><h3>{}</h3><p>{}</p></aside>",
    "<div class='sidebar'><h2>{}</h2><ul><li><a href='/'>{}</a></li></ul><p>{}</p></div>",
    "<div class='related'><h3>{}</h3><a href='/'>{}</a></div>",
    "<div class='share social'><a href='/'>{}</a></div>",
]
# Furniture that may also stand inside an article's container.
INSERTS = [
    "<div class='ad'>{}</div>",
    "<div class='advert'><p>{}</p></div>",
    "<div class='ads banner sponsored'>{}</div>",
    "<aside class='promo'><p>{}</p></aside>",
    "<div class='cookie-notice'><p>{}</p></div>",
    "<div class='notice consent'>{}</div>",
    "<div class='newsletter subscribe'><p>{}</p></div>",
    "<form><label>{}</label><p>{}</p></form>",
    "<section class='comments'><h3>{}</h3><p>{}</p><p>{}</p></section>",
    "<div id='comments'><ol><li class='comment'><p>{}</p></li><li class='comment'><p>{}</p></li></ol></div>",
]
PARTS = ["<p>{}</p>"] * 6 + ["<p>{}", "<p><b>{}</b></p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>"]


def example_pages(count: int, seed: int = 7) -> list[tuple[str, set[str]]]:
    """`count` pages, each with the set of texts that belong to its article."""
    rng, pages, number = random.Random(seed), [], 0

    def fill(part: str, words: tuple[int, int]) -> tuple[str, list[str]]:
        nonlocal number
        texts = []
        for _ in range(part.count("{}")):
            number += 1
            own = " ".join("word" for _ in range(rng.randint(*words)))
            texts.append(f"{own} {number}" + rng.choice([".", ".", ""]))
        return part.format(*texts), texts

    for _ in range(count):
        opening, closing = rng.choice(ARTICLES)
        title, texts = fill(rng.choice(["<h1>{}</h1>", "<header><h1>{}</h1></header>"]), (2, 12))
        body, article = [title], set(texts)
        for _ in range(rng.randint(1, 12)):
            html, texts = fill(rng.choice(PARTS), (1, 90))
            body.append(html)
            article.update(texts)
            if rng.random() < 0.1:
                body.append(fill(rng.choice(INSERTS), (1, 40))[0])
        outside = [fill(rng.choice(FURNITURE + INSERTS), (1, 40))[0] for _ in range(rng.randint(2, 7))]
        cut = rng.randint(0, len(outside))
        page = [*outside[:cut], opening, *body, closing, *outside[cut:]]
        pages.append((f"<html><body>{''.join(page)}</body></html>", article))
    return pages
