"""Phrase counts and collocations against a plain version that counts every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from pixelstats.llm.collocations import (
    _CHUNK,
    _count_chunk,
    _distinct,
    _numbered,
    collocations,
    phrase_counts,
)


def _plain_counts(rows):
    totals, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3, 4):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return totals, counts


def _plain(rows, least, top=2000):
    totals, counts = _plain_counts(rows)
    out = []
    for lang, f in counts.items():
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in long.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        found = []
        for p, a in long.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -s))
    return sorted(out)


def _rows():
    rng = random.Random(5)
    fixed = ["New York City", "in spite of", "a b a b", "ÉTÉ  x", "x\x00y z", "the"]
    rows = []
    for i in range(300):
        words = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice("abcdefghij") + rng.choice(
            ["", ".", ",", " \t", "\n"]) for _ in range(rng.randrange(40))]
        rows.append((rng.choice(["en", "en", "fr", None]), " ".join(words)))
    return rows + [("en", None), ("en", ""), ("de", "one two"), ("und", "the the the"), rows[0]]


def test_counts_and_phrases(spark):
    rows = _rows()
    docs = spark.createDataFrame([(a, b, 1, "p") for a, b in rows],
                                 "lang string, text string, n int, phrase string")
    totals, counts = _plain_counts(rows)
    found = phrase_counts(docs, min_count=12, shards=3, filter_bits=1 << 10)
    want = {(lang, " ".join(p)): a for lang, f in counts.items() for p, a in f.items() if a >= 12}
    want |= {(lang, ""): n for lang, n in totals.items() if n >= 12}
    assert {(r.lang, r.phrase): r.n for r in found.collect()} == want
    got = collocations(docs, min_count=12, per_language=20, shards=1)
    assert sorted(tuple(r) for r in got.collect()) == _plain(rows, 12, 20)


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "a b")], "lang string, text string")
    assert collocations(docs).collect() == []
    assert collocations(docs.limit(0)).collect() == []


def test_phrases_of_many_different_words():
    rng = np.random.default_rng(2)
    words = rng.integers(1, 1 << 21, 3000)
    words[1000:2000] = words[:1000]
    words[0] = (1 << 21) - 1
    for length in (2, 3, 4, 7):
        starts = np.arange(len(words) - length)
        phrases, n = _distinct(words, starts, length)
        want = Counter(tuple(words[i:i + length].tolist()) for i in starts)
        assert dict(zip(map(tuple, phrases.tolist()), n.tolist())) == want


def test_scans_need_no_texts(spark):
    """Texts are cut into words once; a scan counts from the numbered words alone."""
    texts = [("en", "One two, one"), ("fr", "one two\tone"), ("en", "")]
    docs = spark.createDataFrame(texts, "lang string, text string").coalesce(1)
    chunks = docs.mapInArrow(lambda b: _numbered(b, 2), f"{_CHUNK}, shard int").collect()
    assert [c.shard for c in chunks] == [0]
    everything = [np.full(1, ~np.uint64(0))]  # a field that lists every phrase
    found = [r for b in _count_chunk(chunks[0].asDict(), 1, 2, 3, everything)
             for r in b.to_pylist()]
    totals, counts = _plain_counts(texts)
    want = {(lang, " ".join(p)): (n, 0 if len(p) == 1 else 1)
            for lang, f in counts.items() for p, n in f.items() if len(p) < 4}
    want |= {(lang, ""): (n, 0) for lang, n in totals.items()}
    assert {(r["lang"], r["phrase"]): (r["n"], r["start"]) for r in found} == want
    assert len(found) == len(want)
