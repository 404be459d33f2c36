"""Pages on which article text was easily lost; all pages are made up for the tests."""

import time

import pytest

from fleetscope.llm.page_text import main_text, page_blocks

PAGES = "page_id long, url string, html string, text string"
ARTICLE = " ".join(f"word{k}" for k in range(60))


def test_an_article_at_two_addresses_stays_and_shared_notices_go(spark):
    notice = "this site uses stored data so that it works as you expect it to"
    rows = [(1, "http://h.example/a", f"<div>{ARTICLE}</div>", "x"), (2, "http://h.example/b?print", f"<div>{ARTICLE}</div>", "x"),
            (3, "http://h.example/c", f"<div>{notice}</div><p>Another text of its own.</p>", "x"),
            (4, "http://h.example/d", f"<footer>{notice}</footer><p>And one more.</p>", "x"),
            (5, "http://h.example/e", f"<article>{ARTICLE}</article>", "x"), (6, "http://other.example/", f"<p>{notice}</p>", "x")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {1: ARTICLE, 2: ARTICLE, 3: "Another text of its own.", 4: "And one more.", 5: ARTICLE, 6: notice}


@pytest.mark.parametrize("page", [
    "<p data-x=it's>{}</p><p>it's</p>", "<article><div class='social-history'>{}</div><p>it's</p></article>",
    "<article><section class=ad-hoc id=share-price>{}</section>it's</article>", "<p title='a > b' k=\"x'>\">{}</p>it's"])
def test_attributes_hide_no_text(page):
    assert [" ".join(words) for words, kind in page_blocks(page.format(ARTICLE)) if kind != "aside"] == [ARTICLE, "it's"]


@pytest.mark.parametrize("part", ["<svg><p>x", "<a ", "<button>b<i>", "<svg>", "<!-- x"])
def test_unclosed_tags_take_little_time(part):
    begun = time.monotonic()
    page_blocks(part * 8000)
    assert time.monotonic() - begun < 2
