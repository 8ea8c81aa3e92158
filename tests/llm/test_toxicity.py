"""The toxicity model on invented texts in which made-up stems stand for insults."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pixelstats.llm.toxic_model import BLOCK_WORDS, PAD, ToxicModel, encoded
from pixelstats.llm.toxicity import _best_threshold, judge_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, score string, toxic int"
STEMS = {"aa": ["grumblo", "snarkel"], "bb": ["vexiro", "drolmu"]}


def _texts(n, seed):
    rng = random.Random(seed)
    plain = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    rows = []
    for i in range(n):
        words, lang = rng.choices(plain, k=rng.randrange(5, 60)), rng.choice(["aa", "bb"])
        toxic = i % 4 == 0
        if toxic:
            for _ in range(3):
                ending = "".join(rng.choices("klmnop", k=2))
                words.insert(rng.randrange(len(words)), rng.choice(STEMS[lang]).title() + ending)
        rows.append((i, " ".join(words) + ".", lang, "s", int(toxic)))
    return rows


def test_words_do_not_depend_on_their_neighbours():
    texts = ["One, two-THREE", None, "", "été averylongwordwithmanyparts_x", "one"]
    rows, starts = encoded(texts)
    assert np.diff([*starts, len(rows)]).tolist() == [3 + PAD, PAD, PAD, 3 + PAD, 1 + PAD]
    for text, a, b in zip(texts, starts, [*starts[1:], len(rows)]):
        assert (encoded([text])[0] == rows[a:b]).all()
    assert (rows[0] == rows[-1 - PAD]).all()


def test_long_texts_score_like_short_ones():
    model = ToxicModel(seed=3)
    rng = random.Random(1)
    words = ["".join(rng.choices("abcd", k=4)) for _ in range(3 * BLOCK_WORDS)]
    texts = [" ".join(words), "", " ".join(words[:50]), "a b", None]
    edge = [" ".join(words[:BLOCK_WORDS - n]) for n in range(2 * PAD)]
    assert all(np.isfinite(model.scores([t])[0]) for t in edge)
    rows, starts = encoded(texts)
    for score, a, b in zip(model.scores(texts), starts, [*starts[1:], len(rows)]):
        found = model._responses(model._embedded(rows[a:b]))[:b - a - PAD + 1].max(axis=0)
        logit = np.maximum(found, 0) @ model.weights + model.bias[0]
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), rel=1e-4)


def test_thresholds():
    toxic = np.array([True, True, False, False])
    assert _best_threshold(np.array([0.9, 0.7, 0.3, 0.1]), toxic) == pytest.approx(0.5)
    assert _best_threshold(np.array([0.4, 0.4, 0.4, 0.1]), toxic) == pytest.approx(0.25)


def test_held_out_accuracy(spark):
    rows = _texts(1200, 7)
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.where("doc_id % 3 > 0").select("doc_id", "toxic")
    odd = spark.createDataFrame([(None, 1), (3, None), (10**9, 1)], "doc_id long, toxic int")
    judge = train_toxicity(docs, labels.unionAll(odd), min_labels=5)
    assert set(judge.by_language) == {"aa", "bb"}
    extra = spark.createDataFrame([(5000, None, None, None, 0), (5001, "", "aa", None, 0)], SCHEMA)
    got = judge_toxicity(docs.where("doc_id % 3 = 0").unionAll(extra), judge).collect()
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.toxic == (r.document.toxic == 1) for r in got]) > 0.97


def test_every_label_counts(spark):
    """Made-up insults of a second kind are so few that any sample would miss most of them."""
    rows = _texts(1200, 9)
    rare = [(2000 + i, f"{text} Quorbex{'abcde'[i % 5]} quorbex", lang, "s", 1)
            for i, (_, text, lang, _, toxic) in enumerate(rows[1:160]) if not toxic]
    docs = spark.createDataFrame(rows + rare, SCHEMA)
    judge = train_toxicity(docs, docs.select("doc_id", "toxic"), texts_per_task=250, min_labels=5)
    fresh = [t for _, t, _, _, toxic in _texts(200, 10) if not toxic]
    scores = judge.model.scores(fresh + [t + " quorbexa quorbex" for t in fresh])
    assert np.mean(scores[:len(fresh)] < 0.3) > 0.95 and np.mean(scores[len(fresh):] >= 0.3) > 0.95


def test_trained_parameters_survive_the_exchange():
    rng = np.random.default_rng(2)
    rows, starts = encoded(["a b c", "d e f", "a d"])
    one, other = ToxicModel(seed=1), ToxicModel(seed=1)
    state, copy = (m.start(np.ones(len(m.embedding), bool)) for m in (one, other))
    one.learn(rows, starts, np.array([True, False, True]), state, passes=3)
    numbers, values = one.changes(state)
    order = rng.permutation(len(numbers))
    other.take(numbers[order], values[order], copy)
    assert (one.scores(["a b", "d"]) == other.scores(["a b", "d"])).all()
    assert all((state[k] == copy[k]).all() for k in state)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(_texts(4, 1), SCHEMA)
    judge = train_toxicity(docs, docs.limit(0))
    assert judge.model is None
    assert {(r.score, r.toxic) for r in judge_toxicity(docs, judge).collect()} == {(0.0, False)}
    assert judge_toxicity(docs.limit(0), judge).collect() == []
