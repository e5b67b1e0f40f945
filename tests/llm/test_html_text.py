"""Main text of made-up pages."""

from __future__ import annotations

import pytest

from tessera.llm.html_text import extract_text, main_text

AROUND = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><div class="logo">Shop</div></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, as every site does, and ask.</div>
<div class="sidebar"><p>Most read stories of this long and eventful week, in full</p></div>%s
<div id="comments"><p>First! What a long and thoughtful article this was, thank you.</p></div><form><label>Mail</label></form><footer>&copy; all rights</footer></body></html>"""


@pytest.mark.parametrize(
    ("article", "text"),
    [
        ("<article><h1>A &amp; B</h1><p>One\n  <b>bold</b>&nbsp;word.<p>Two<br>lines</article>", "A & B\nOne bold word.\nTwo lines"),
        ("<main><section><p>Part one is here.</p><p>More of it.</p></section><section><p>Part two.</p></section></main>", "Part one is here.\nMore of it.\nPart two."),
        ("<div class=content><h2>Head</h2>loose text<ul><li>x<li>y</ul>after <a href=#>a link</a></div>", "Head\nloose text\nx\ny\nafter a link"),
        ("<article><p>Text.</p><aside>Advert</aside><div class='ad'>Buy</div><p>End &#8212; ok</p></article>", "Text.\nEnd — ok"),
        ("<article></article>", ""),
    ],
)
def test_article_without_what_stands_around_it(article, text):
    assert main_text(AROUND % article) == text


LONG = "<h2>Head</h2><p>A first paragraph that tells at some length what happened on that day in town.</p><p>And a second one, about as long as the first, that tells what people there made of it.</p>"
TEXT = "Head\nA first paragraph that tells at some length what happened on that day in town.\nAnd a second one, about as long as the first, that tells what people there made of it."


@pytest.mark.parametrize(
    "article",
    [
        f"<div class='content has-sidebar'>{LONG}<div class='sidebar'><p>Other stories.</p></div></div>",
        f"<article><div class='has-sidebar'>{LONG}</div></article>",
        f"<div class='post comments-open'>{LONG}</div>",
        f"<span class='widget'>{LONG}</span>",
        "<div class='page'>" + "".join(f"<div class='x-widget x-widget-{'heading' if 'h2' in part else 'text'}'>{part}</div>" for part in LONG.replace("><", ">|<").split("|")) + "<div class='x-widget x-widget-share'>Tell friends</div></div>",
    ],
)
def test_wrappers_named_like_what_stands_around_keep_the_article(article):
    assert main_text(AROUND % article) == TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<body><form id='aspnetForm' action='/'><div id='menu'><a href='/'>Home</a></div><div>{LONG}</div><label>Search</label><input></form></body>", TEXT),
        (f"<article><h1>Title</h1><p>Lead.</p><div class='entry-content'>{LONG}</div></article>", f"Title\nLead.\n{TEXT}"),
        (f"<article>{LONG}<section class='search-algorithms'><p>They look things up.</p></section><div id='social-policy'>It helps.</div></article>", f"{TEXT}\nThey look things up.\nIt helps."),
        (f"<article>{LONG}<p id='notice'>Take note.</p><p id='comment-on-law'>The law is new.</p></article>", f"{TEXT}\nTake note.\nThe law is new."),
        (f"<article>{LONG}<div class='sd-sharing-on'><a href='/a'>Post it</a></div><div id='comments'>{LONG}</div><ul class='related-posts'><li>More</ul></article>", TEXT),
    ],
)
def test_whole_articles_stay(page, text):
    assert main_text(page) == main_text(AROUND % page) == text


def test_comments_notices_and_adverts_longer_than_the_article_are_dropped():
    assert main_text(f"<div class='ad'>{LONG}</div><article><h1>A short report</h1><p>It tells in one line that nothing at all has happened here today.</p></article>").startswith("A short report\nIt tells")
    more = "<div id='comments'>" + "<p>A long comment on it all, by a reader with much time.</p>" * 30 + "</div><div class='cookie-notice'>" + "<p>We keep cookies.</p>" * 200 + "</div>"
    assert main_text(AROUND % f"<article>{LONG * 3}</article>{more}") == "\n".join([TEXT] * 3)


def test_broken_empty_and_deep_pages(spark):
    pages = [None, "", "no tags at all", "</p></div><p>a", "<div>" * 3000 + "deep", "<p>x</p", "&#xZZ; <<>>"]
    rows = spark.createDataFrame([(i, h, "t") for i, h in enumerate(pages)], "page_id long, html string, text string")
    got = {r.page.page_id: r.text for r in extract_text(rows).collect()}
    assert [got[i] for i in range(5)] == ["", "", "no tags at all", "a", "deep"] and len(got) == len(pages)
    assert extract_text(rows.limit(0)).collect() == []
