"""Page text and credentials in markup and texts that are easily misread.  All pages and credentials here are made up for the tests."""

from __future__ import annotations

import time

import pytest

from fleetlens.llm import html_text, secret_scan

TEXT = "A sentence of the article that is long enough to be read. And another one follows it."


@pytest.mark.parametrize(
    "page",
    [
        f'<article class="post has-sidebar"><p>{TEXT}</p></article>',
        f'<article class="post-12 post type-post category-social"><p>{TEXT}</p></article>',
        f'<div id="content" class="with-sidebar"><p>{TEXT}</p></div>',
        f"<article><p title=it's>{TEXT}</p></article><footer>it's</footer>",
        f'<article><p><a href="x"">{TEXT[:10]}</a>{TEXT[10:]}</p></article>',
        f'<article><p><span class="search">{TEXT[:10]}</span>{TEXT[10:]}</p></article>',
    ],
)
def test_names_and_stray_quotes_cost_no_text(page):
    model = html_text.train([f"<nav><a href=1>Home</a></nav><article><h1>Head</h1><p>{TEXT}</p></article><footer>{TEXT}</footer>"] * 4)
    assert html_text.main_texts([page], model) == [TEXT]


@pytest.mark.parametrize("piece", ["\u6f22", "0123456789abcdef0123\n", "Ab1"])
def test_long_texts_of_one_kind_take_linear_time(piece):
    def seconds(n):
        start = time.process_time()
        secret_scan.spans_of("user: bob password: abcdefg " + piece * n)
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 12 * max(seconds(20_000), 0.01)  # sixteen times as long if it grew with the square
