"""The language model's word counts against plain ones, and its accuracy on held-out texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

from pixelstats.llm.context_mixing import Code, context_mixing
from pixelstats.llm.lm_scoring import score_documents


def _trained(spark, texts, bits):
    mixing = context_mixing(spark)
    letters = Counter("".join(texts).encode())
    code = Code.fit([letters[b] for b in range(256)])
    rows = spark.createDataFrame([(t.encode(),) for t in texts], "text binary")
    return mixing, mixing.train(rows._jdf, 1, bits, code.lengths, code.nodes, code.bits)


def test_probabilities_of_all_continuations_sum_to_one(spark):
    mixing, model = _trained(spark, ["to be or not to be " * 20], 12)
    start, *options = mixing.bits(model, [b"to b", *(b"to b" + bytes([b]) for b in range(256))])
    assert math.isclose(sum(2 ** (start - bits) for bits in options), 1, rel_tol=1e-9)


def test_learns_within_a_text(spark):
    mixing, model = _trained(spark, ["to be or not to be"], 12)
    once, often = mixing.bits(model, [b"zyxwv quark", b"zyxwv quark " * 50])
    assert often < 10 * once


def test_scores(spark):
    rng = random.Random(8)
    parts = ["ka", "lo", "mi", "ne", "tus", "ra"]
    vocabulary = ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(5, 90))).title())
            for i in range(400)]
    rows += [(400, None), (401, ""), (402, "unseen ÄÖ words"), (None, "ka lo"), (7, rows[7][1])]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows],
                                 "doc_id long, text string, score int, held_out string")
    out = score_documents(docs, max_bits=16).collect()
    plain = {k: [*(t or "").encode().lower().split(), b"\n"] for k, t in rows}
    held = {k: zlib.crc32(str("" if k is None else k).encode()) % 10 == 0 for k in plain}
    counts = Counter(w for k, _ in rows if not held[k] for w in plain[k])
    total = sum(counts.values())
    assert len(out) == len(rows)
    for r in out:
        words = plain[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[r.doc_id], len(words), sum(w in counts for w in words), total)
        want = sum(math.log10((counts[w] + .1) / (total + .1 * (len(counts) + 1))) for w in words)
        assert math.isclose(r.base_score, want, rel_tol=1e-9)
        assert r.score < 0
    new = [r for r in out if r.held_out and r.n_tokens > 5]
    letters = sum(len(b" ".join(plain[r.doc_id])) for r in new)
    assert -sum(r.score for r in new) / math.log10(2) / letters < 2.5
    assert score_documents(docs.limit(0), max_bits=12).collect() == []
