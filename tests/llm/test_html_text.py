"""Main text of pages built for the test."""

from __future__ import annotations

import time

from pixelstats.llm.html_text import extract_text, main_text

STORY = "It was the first of the days on which they were not with the others in the old house. "


def test_article_page():
    html = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <script>var t = "</p><p>no</p>";</script><!-- no <p>no</p> -->
    <div class="ad">{STORY}</div><div id="cookie-notice">{STORY * 4}</div>
    <article><header><h2>A &amp; B</h2></header><p>{STORY}<b>bold</b>&nbsp;text<br>more
      words<p>Short.</p><aside>{STORY * 3}</aside><ul><li>Point &lt;1&gt;</li></ul>
    <form>{STORY}<input></form><pre>x $$$ %%%</pre></article>
    <section class="comments"><p>{STORY * 5}</p></section>
    <footer>{STORY * 3}</footer></body></html>"""
    story = STORY.strip()
    assert main_text(html).split("\n\n") == [
        "A & B", f"{story} bold text more words", "Short.", "Point <1>", "x $$$ %%%"]


def test_page_without_article_element():
    html = f"""<div class="menu"><a href="a">One</a> <a href="b">Two</a></div>
    <div><a href="x">Latest story that everybody reads today</a></div>
    <h1>Title</h1><div>{STORY * 4}</div><div>Yes.</div><div>{STORY * 4}</div>
    <div class="sidebar">{STORY * 4}</div><div>{'<a href="q">link of some length</a> ' * 9}</div>"""
    long = (STORY * 4).strip()
    assert main_text(html).split("\n\n") == ["Title", long, "Yes.", long]


def test_wrappers_of_the_whole_page_are_no_marks():
    long = (STORY * 8).strip()
    beside = f'<div class="sidebar">{STORY * 3}</div><div id="comments"><p>{STORY * 3}</p></div>'
    for page in (f'<div class="content-sidebar-wrap"><main><p>{long}</p></main>{beside}</div>',
                 f'<div class="has-sidebar"><div>{long}</div>{beside}</div>',
                 f'<form id="page"><div class="has-sidebar"><p>{long}</p></div>{beside}</form>'):
        assert main_text(f"<body>{page}<footer>{long}</footer></body>") == long
    short = [f"<p>{STORY}{n}</p>" for n in range(9)]
    notice = f'<div id="cookie-notice">{long}</div>'
    assert long not in main_text("".join(short) + notice)


def test_marks_of_small_elements_and_parts_of_names_hide_nothing():
    story = STORY.strip()
    for mark in ('<img class="promo-banner">', '<input class="search">', '<a class="share">x</a>'):
        assert main_text(f"<article><p>{STORY}</p>{mark}<p>{STORY}</p></article>").count(story) == 2
    code = '<pre>x = 1 <span class="hljs-comment"># the first</span></pre>'
    price = '<p class="share-price">It fell by 3.</p>'
    assert main_text(f"<article>{code}{price}</article>") == "x = 1 # the first\n\nIt fell by 3."


def test_languages_without_stop_words():
    for text in ("Nel mezzo cammin nostra vita mi ritrovai selva oscura. " * 5,
                 "Litwo, Ojczyzno moja! ty jesteś jak zdrowie; ile cię trzeba cenić. " * 5,
                 "天地玄黃宇宙洪荒日月盈昃辰宿列張" * 20):
        html = f'<div>{text}</div><div class="cookie-notice">{text}</div>'
        assert main_text(f'<div><a href="/">Home</a></div>{html}') == text.strip()


def test_tags_that_never_end():
    start = time.process_time()
    assert main_text("<article>one " + "<a " * 40_000) == "one"
    assert main_text("<article>one " + "<a href='" * 40_000) == "one"
    assert main_text('<article><p title="5" tall">one</p><a href="x">two</a></article>') == "one"
    assert time.process_time() - start < 1


def test_odd_pages(spark):
    assert [main_text(x) for x in (None, "", "<", "<p", "<!--", "<script>x")] == [
        "", "", "", "", "", ""]
    assert main_text("<article>" + "<div>" * 5000 + "deep") == "deep"
    pages = spark.createDataFrame(
        [(1, None, "a"), (2, "<article>x</article>", None), (2, "<article>x</article>", None)],
        "page_id long, html string, text string")
    out = extract_text(pages)
    assert out.columns == ["page_id", "text"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, ""), (2, "x"), (2, "x")]
    assert extract_text(pages.limit(0)).collect() == []
