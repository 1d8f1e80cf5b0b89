"""Main texts of hand-made pages, and pages that strain a parser."""

from __future__ import annotations

import time

import pytest

from tremor.llm import extraction, page_layouts


@pytest.fixture(scope="module")
def model():
    return extraction.fit(page_layouts.example_pages(300))


def text(model, page):
    own = extraction.blocks(page)
    return "\n\n".join(b.text for b, kept in zip(own, model.article(own)) if kept)


# Pages made up for the test, with their main text.
PAGES = [
    (
        '<body><nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav><article><h1>Rain &amp; wind</h1>'
        '<p>It rained <b>all</b> day.<img alt="a > b" src=x></p><p data-x=\'1>2\' title=it\'s>Then it\n stopped.</p></article>'
        "<footer><p>Imprint</p></footer></body>",
        "Rain & wind\n\nIt rained all day.\n\nThen it stopped.",
    ),
    (
        '<div class="sidebar"><p><a href=1>One</a></p></div><main><article><p>A first line of text.</p><script>if (a > b) "</p>"</script>'
        '<p>A second &lt;line&gt;.</p></article></main><div class="comments"><p>Nice!</p></div>',
        "A first line of text.\n\nA second <line>.",
    ),
    ("", ""),
    ('<nav><a href="#">menu</a></nav>', ""),
]


@pytest.mark.parametrize("page, article", PAGES)
def test_hand_made_pages(model, page, article):
    assert text(model, page) == article


def test_deep_and_broken_pages_take_linear_time(model):
    count = 100_000
    pages = [
        "<div>x " * count,
        "".join(f"<div class=c{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}>x" for i in range(count)),
        "<div>" * count + "</p>x" * count,
        '<a title="' * count,
        "<" * count + "<p " * count,
    ]
    for page in pages:
        started = time.time()
        own = extraction.blocks(page)
        model.article(own)
        assert time.time() - started < 20, page[:30]
    assert len(extraction.blocks(pages[0])) == count
