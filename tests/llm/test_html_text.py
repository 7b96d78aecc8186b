"""Main text of small pages written for the test, and of stored pages."""

from __future__ import annotations

import html
import re
import time

import pytest

from kartwheel.llm import html_text

STORY = "<h1>Storm &amp; sea</h1><p>The first  <b>waves</b> came\nat dawn and the boats stayed.<p>By noon it was over."
TEXT = "Storm & sea\n\nThe first waves came at dawn and the boats stayed.\n\nBy noon it was over."
HEADING, LAST = STORY.index("<p>"), STORY.rindex("<p>")  # where the heading ends and the last paragraph begins
MENU = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>'

PAGES = {
    "marked": f"<body>{MENU}<div class='ad'>Buy this now</div><article>{STORY}</article><footer>&copy; x</footer>",
    "plain": f"<html><body>{MENU}<div class=content>{STORY}</div><div id='footer'>About us</div></body></html>",
    "inside": f"<article>{STORY[:30]}{STORY[30:]}<aside>More news</aside><form>Your <input> name</form>"
              "<div class='comments'><p>Nice text, I liked it a lot, really.</p></div></article>",
    "furniture": f"<header><a>Paper</a></header><div class='cookie-notice'><p>We use cookies</p></div>"
                 f"<main>{STORY}</main><div class='sidebar'><p>Read this too</p></div>",
    "form": f"<body><form action='/'>{MENU}<article>{STORY}</article><footer>About us</footer></form></body>",
    "plain form": f"<body><form action='/'>{MENU}<div class=text>{STORY}</div><footer>About us</footer></form></body>",
    "wrapper": f"<div class='has-sidebar no-comments'><div class='content-sidebar-wrap'>{STORY}</div></div>",
    "named wrapper": f"<div class='sidebar'><main>{STORY}</main></div><div class='comments'><article>Nice</article></div>",
    "long furniture": f"<article>{STORY[:HEADING]}<nav>{'<ul><li><a href=x>Part</a></li></ul>' * 40}</nav>{STORY[HEADING:LAST]}"
                      f"<aside>{'<div><b>More</b></div>' * 60}</aside>{STORY[LAST:]}</article>",
    "scripts": f"<script>var t='</p><p>no';</script><style>p{{}}</style><!-- <p>no --><article>{STORY}"
               "<script>x('<p>')</script></article>",
}


@pytest.mark.parametrize("name", PAGES)
def test_only_the_story_is_left(name):
    assert html_text.main_text(PAGES[name], {}) == TEXT


def test_learnt_weights_leave_out_what_no_list_names(spark):
    """Marked pages teach that a teaser isn't main text; a page without marks profits from it."""
    teaser = "<div class='teaser'><p>Read how the town voted last night and why it matters</p></div>"
    marked = spark.createDataFrame([(f"<body><article><div class='story'>{STORY}</div></article>{teaser}{i}</body>",)
                                    for i in range(20)], "html string")
    page = f"<body><div class='story'>{STORY}</div>{teaser}</body>"
    assert html_text.main_text(page, html_text.learnt_weights(marked)) == TEXT
    assert html_text.main_text(page, {}) != TEXT


def test_odd_pages():
    for page in ("", "   ", "<p>", "<", "<div", "<!--", "<script>", "</p></p>", '<a href="'):
        assert html_text.main_text(page, {}) == "" or "<" in page
    assert html_text.main_text("just words", {}) == "just words"
    assert html_text.main_text("a<br>b &lt;i&gt; c&nbsp;d", {}) == "a b <i> c d"
    assert len(html_text.main_text("<p>word</p>" * 50_000, {})) == 6 * 50_000 - 2


@pytest.mark.parametrize("part", ["<aside>", "<script ", "<div>", "</b>", "<b class=x>", "<li>", "<p ", '<a href="', "<!-", "<nav><p>a",
                                  "<script '", "<style/", "<b id=a><li></li>", "<i class=ad>x"])
def test_long_broken_pages_take_no_longer_than_others(part):
    times = []
    for size in (100_000, 400_000):
        page = "<article>" + part * (size // len(part)) + STORY
        start = time.process_time()
        html_text.main_text(page, {})
        html_text.main_text(page + '">', {})
        times.append(time.process_time() - start)
    assert times[0] < 2 and times[1] < 8 * max(times[0], 0.1)


def test_stored_pages(spark, mid_dir):
    """In these pages the article is one element, and its blocks are headings and paragraphs."""
    pages = {r.page_id: r for r in spark.read.parquet(f"{mid_dir}/pages.parquet").collect()}
    out = html_text.page_texts(spark, mid_dir).collect()
    assert len(out) == len(pages)
    for r in out:
        article = re.search("<article>(.*?)(</article>|$)", pages[r.page_id].html, re.S)[1]
        parts = re.split(r"</?(?:p|h1)>", article)
        texts = [" ".join(html.unescape(re.sub("<br>", " ", re.sub("</?b>", "", x))).split()) for x in parts]
        assert r.text == "\n\n".join(x for x in texts if x)
        assert (r.url, r.n_chars) == (pages[r.page_id].url, len(r.text))


def test_null_pages_and_no_pages(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (1, "u", STORY, "y")],
                                  "page_id long, url string, html string, text string")
    weights = html_text.learnt_weights(pages)
    assert [tuple(r) for r in html_text.with_main_text(pages, weights).collect()] == [(1, None, ""), (1, "u", TEXT)]
    assert html_text.with_main_text(pages.limit(0), html_text.learnt_weights(pages.limit(0))).count() == 0
