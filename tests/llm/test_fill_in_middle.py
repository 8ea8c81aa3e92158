"""Fill-in-the-middle texts against a plain version, and back to the documents they came from."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pixelstats.llm.fill_in_middle import UnitIndex, fill_in_middle, restored

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plain(key, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", text, None, None
    if h[3] % 100 < 80:
        return (len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle))
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@given(st.text("aé\U0001f600 \n\t ", max_size=60), st.integers(1, 7))
def test_cuts_are_found_at_any_block_size(text, block_bytes):
    units = UNIT.findall(text)
    index = UnitIndex(text.encode(), block_bytes)
    assert index.n_units == len(units)
    for n in range(len(units) + 1):
        assert index.code_points(n) == len("".join(units[:n]))


def test_texts_forms_and_the_way_back(spark):
    texts = ["one two three", "  leadé \n\n and trail \t ", "", None, " \n ", "a", "x <S> y",
             "a <P", "S> b < c > M>", "\U0001f600 é b c " * 5000, "word"]
    rows = [(i, texts[i % len(texts)], "f", 1, "o") for i in range(300)]
    rows += [(None, "no key at all", "f", 1, "o"), rows[0]]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, form string, n int, output string")
    out = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    got = out.collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        want = _plain(r.document.doc_id, r.document.text)
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == want
        assert r.back == (r.document.text or "")
    assert fill_in_middle(docs.limit(0)).collect() == []
