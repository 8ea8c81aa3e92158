"""Packing, mixing and the pipeline on small invented documents."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from pixelstats.llm.mixing import mix, rake
from pixelstats.llm.packing import pack, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, lang string, probability string, piece int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, g, "x", 9) for i, t, s, g in rows], SCHEMA)


def test_pack_fills_sequences_without_gaps():
    rng = random.Random(1)
    for n in (0, 1, 5, 3000):
        lengths = np.array([rng.choice([1, 3, 20, 33, 34, 50, 67, 100]) for _ in range(n)], int)
        number, offset = pack(lengths, 100)
        filled = {}
        for i in np.lexsort((offset, number)):
            assert offset[i] == filled.get(number[i], 0)
            filled[number[i]] = offset[i] + lengths[i]
        assert all(v <= 100 for v in filled.values())
        assert len(filled) <= 1.02 * max(lengths.sum() / 100, (lengths > 50).sum()) + 1


def test_pieces_hold_the_tokens_of_their_document(spark):
    rows = [(1, "one two " * 90, "a", "en"), (2, None, "a", "en"), (3, "", "b", None),
            (4, "short text", "b", "en"), (4, "short text", "b", "en"), (None, "x", None, "en")]
    out = pack_documents(_docs(spark, rows), TOKENIZER, capacity=64).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    want = []
    for key, text, *_ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for n, at in enumerate(range(0, len(ids), 64)):
            own = ids[at:at + 64]
            want.append((str(key), n, at, len(own), zlib.crc32(own.tobytes())))
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in out) == sorted(
        want)
    assert len({(r.sequence_id, r.offset) for r in out}) == len(out)
    assert pack_documents(_docs(spark, []), TOKENIZER).collect() == []


def test_raking_meets_all_targets():
    mass = np.array([60.0, 10, 20, 10])
    groups = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    targets = [np.array([0.5, 0.5]), np.array([0.7, 0.3])]
    chance = rake(mass, groups, targets, 0.3)
    for group, target in zip(groups, targets):
        assert np.allclose(np.bincount(group, chance * mass), 0.3 * mass.sum() * target)


def test_mix_reaches_given_shares(spark):
    rows = [(i, f"w{i} " * 10, "big" if i % 10 else "small", "en" if i % 3 else "fr")
            for i in range(6000)]
    rows += [(-1, None, None, None), (-2, "", "tiny", "en"), (5, "again", "big", "en")]
    out = mix(_docs(spark, rows), share=0.3, targets={"source": {"small": 0.25},
                                                      "lang": {"en": 0.5, "fr": 0.5}})
    found = out.collect()
    assert len(found) == len(rows)
    kept = [r for r in found if r.kept]
    total = sum(r.n_tokens for r in kept)
    assert abs(total / sum(r.n_tokens for r in found) - 0.3) < 0.03
    assert abs(sum(r.n_tokens for r in kept if r.source == "small") / total - 0.25) < 0.04
    assert abs(sum(r.n_tokens for r in kept if r.lang == "fr") / total - 0.5) < 0.04
    assert mix(_docs(spark, [])).collect() == []
