"""Main text of small pages made up for the tests."""

import pytest

from reelflow.llm.html_text import extracted, main_text


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><p>The text.</p></div>',
    '<article class="post no-comments"><p>The text.</p></article>',
    '<article class="widget"><p>The text.</p></article>',
    '<div class="sidebar"><article><p>The text.</p><p class="share">Share</p></article></div>',
    '<form><main><p>The text.</p></main></form>',
    '<p>The text.</p><div class="related"><article>Other</article></div>',
    '<article><p>The text.</p></article><div class="related"><article>Another, longer text.</article></div>',
])
def test_names_around_the_article_do_not_hide_it(page):
    assert main_text(f"<html><body>{page}</body></html>", set()) == "The text."


@pytest.mark.parametrize("name", ["comment-list", "reader-comments", "cookie-bar", "top-nav", "newsletter-signup",
                                  "sidebar-left", "adsbygoogle", "main_menu"])
def test_furniture_inside_an_article_goes(name):
    page = f'<article><p>The text.</p><div class="{name}"><p>Something else.</p></div><p class="no-comments">More.</p></article>'
    assert main_text(page, set()) == "The text.\nMore."


def test_subheadings_that_all_articles_share_stay(spark):
    rows = [(i, f"http://a.example/{i}", f"<p>Welcome</p><article><h2>Ingredients</h2><p>{n} eggs</p><h2>Method</h2>"
             f"<p>Boil {n} of them.</p></article>") for i, n in enumerate(["two", "three", "four", "five", "six", "ten"])]
    got = {r.page_id: r.text for r in extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Ingredients\nthree eggs\nMethod\nBoil three of them."


def test_the_template_of_pages_without_an_article_goes(spark):
    rows = [(i, f"http://a.example/{i}", f"<div><p>Welcome to the site</p></div><div><p>Text {n} alone</p></div>")
            for i, n in enumerate(["two", "three", "four", "five", "six", "ten"])]
    got = {r.page_id: r.text for r in extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "Text four alone"


def test_an_article_under_many_addresses_stays(spark):
    def page(text, n):
        return f"<body><p>Welcome to the site</p><article><p>{text}</p><p>Seen {n} times</p></article></body>"

    texts = ["The same article."] * 20 + [f"Article {'abcdefgh'[i]} alone." for i in range(8)]
    rows = [(i, f"http://a.example/x?page={i}", page(text, i)) for i, text in enumerate(texts)]
    got = {r.page_id: r.text for r in extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{text}\nSeen {i} times" for i, text in enumerate(texts)}
