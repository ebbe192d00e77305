"""What stays of a web page, on pages made up for the tests."""

from __future__ import annotations

import time

import pytest

from marquee.llm.extraction import Page, page_texts

SCHEMA = "page_id long, url string, html string, template string"


def texts(spark, sources: list[str | None], url: str = "https://site.example/p") -> list[str]:
    rows = [(k, f"{url}/{k}", source, "clash") for k, source in enumerate(sources)]
    return [r.text for r in page_texts(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()]


def test_names_of_headings_and_topics_drop_nothing():
    page = """<article><p>One</p><h2 id="related-work">Two</h2><section id="search-strategy"><p>Three</p></section>
      <p class="alert-fatigue">Four</p><h3 id="advertising">Five</h3><section id="notices"><p>Six</p></section>
      <div class="has-sidebar"><p>Seven</p></div><div class="social-history">Eight</div></article>"""
    assert Page(page).main_text().split("\n") == ["One", "Two", "Three", "Four", "Five", "Six", "Seven", "Eight"]


@pytest.mark.parametrize(
    "name", ["ad", "ad-300x250", "sidebar-left", "cookie_banner", "CookieConsent", "share-buttons", "related-posts", "comment-list"]
)
def test_names_of_other_parts_drop_them(name):
    page = f'<article><p>Text</p><div class="x {name}"><p>gone</p></div></article><div role="{name}">gone</div>'
    assert Page(page).main_text() == "Text"
    assert Page('<article><p>Text</p><section id="comments"><p>gone</p></section></article>').main_text() == "Text"


def test_answers_that_all_quizzes_share_stay(spark):
    quiz = "<article><h1>Is {0} even?</h1><p>Think of {0} apples.</p><div><ul><li>Yes</li><li>No</li></ul></div>{1}</article>"
    promo = "<div>Read our great new book</div>"
    expected = [f"Is {k} even?\nThink of {k} apples.\nYes\nNo" for k in range(30)]
    assert texts(spark, [quiz.format(k, promo) for k in range(30)]) == expected


def test_text_outside_teasers_stays():
    teasers = "".join(f"<article><a>Teaser {k}</a></article>" for k in range(3))
    assert Page(f"<div><p>{'The main text. ' * 20}</p></div>{teasers}").main_text().startswith("The main text.")


@pytest.mark.parametrize(
    "part",
    ["<b ", "<div>", "<div>x ", "<i></b>", '<a "', "<a b='", "<p>a", "<table><tr><td>x", "<!-- ", "<script>", "<", "<li></ul>", "&amp"],
)
def test_long_broken_pages_take_seconds(part):
    start = time.process_time()
    page = Page(part * (1_000_000 // len(part)))
    page.subtrees()
    page.main_text(frozenset([1]))
    assert time.process_time() - start < 20


def test_odd_pages(spark):
    assert texts(spark, [None, "", " \n", "plain  text", "<p>a&nbsp;b &eacute;<br>c", "<p>a<p>b</div>c"]) == [
        "", "", "", "plain text", "a b é c", "a\nbc",
    ]
    assert page_texts(spark.createDataFrame([], SCHEMA)).count() == 0
