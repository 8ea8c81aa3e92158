"""Line frequency and quality rules on small invented pages."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pixelstats.llm.line_dedup import drop_boilerplate
from pixelstats.llm.quality import judge_documents

SCHEMA = "doc_id long, text string, source string, page string, keys string, kept int"


def _pages(spark, rows):
    return spark.createDataFrame([(i, t, h, "p", "k", 1) for i, t, h in rows], SCHEMA)


def test_boilerplate_goes_and_everything_else_stays(spark):
    rows = [(i, f"Home  Page\n\nstory {i} one\n own text {i} ", "a") for i in range(20)]
    rows += [(100 + i, f"home  page\nother {i}", "b") for i in range(3)]
    rows += [(200, None, "a"), (201, "", "a"), (202, "home  page ", "a"), (203, "x\ny", None)]
    rows += [rows[0]]
    out = drop_boilerplate(_pages(spark, rows), max_share=0.2, min_pages=5)
    assert out.columns == ["doc_id", "text", "source", "page", "keys", "kept"]
    got = Counter((r.doc_id, r.text) for r in out.collect())
    want = Counter((i, None if t is None else "" if i == 202 else
                    t.replace("Home  Page\n", "") if h == "a" else t) for i, t, h in rows)
    assert got == want


def test_copies_of_a_page_keep_their_content(spark):
    rows = [(i, "alpha beta\ngamma delta\nepsilon", "a") for i in range(50)]
    out = drop_boilerplate(_pages(spark, rows), max_share=0.2, min_pages=5)
    assert {r.text for r in out.collect()} == {"alpha beta\ngamma delta\nepsilon"}


def test_a_menu_of_many_lines_goes_from_every_page(spark):
    rows = [(i, "\n".join([*(f"{h} menu {k}" for k in range(10)), f"{h} story {i}"]), h)
            for h in map(str, range(12)) for i in range(100)]
    out = drop_boilerplate(_pages(spark, rows), max_share=0.2)
    assert {(r.source, r.doc_id, r.text) for r in out.collect()} == {
        (h, i, f"{h} story {i}") for i, _, h in rows}


def test_copies_count_once_in_the_total_too(spark):
    rows = [(i, f"menu\nstory {i}", "a") for i in range(20)]
    rows += [(100 + i, "alpha\nbeta", "a") for i in range(200)]
    out = drop_boilerplate(_pages(spark, rows), max_share=0.5)
    assert {r.text for r in out.collect()} == {"alpha\nbeta", *(f"story {i}" for i in range(20))}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_boilerplate(empty).collect() == []
    assert judge_documents(empty).collect() == []


def _expected(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1
               for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text("ab \t\n\x0b #é|", max_size=60)), min_size=1))
def test_document_counts_match_a_plain_count(spark, texts):
    rows = judge_documents(_pages(spark, [(i, t, "a") for i, t in enumerate(texts)])).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words").collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: _expected(t) for i, t in enumerate(texts)}


def test_verdicts(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(30)]
    menu = "\n".join(" ".join(f"m{n}n{k}" for k in range(30)) for n in range(8))
    rows = [(i, t, "a") for i, t in enumerate(own)]
    rows += [(1000 + i, f"{menu}\nstory {i}", "a") for i in range(300)]
    rows += [(200, "too short", "a"), (201, "one two three " * 40, "a"), (202, None, None)]
    out = {r["document"].doc_id: r for r in judge_documents(_pages(spark, rows)).collect()}
    assert all(out[i].kept and not out[i].base_failed for i in range(30))
    assert not any(out[1000 + i].kept or out[1000 + i].base_failed for i in range(300))
    assert all(out[i].base_failed and not out[i].kept for i in (200, 201, 202))
