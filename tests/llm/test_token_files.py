"""Exact round trips through the coder and through token folders."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pixelstats.llm import rans
from pixelstats.llm.token_files import read_token_folder, write_token_folder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(deadline=None)
@given(st.lists(st.integers(0, 70), max_size=400), st.integers(1, 9), st.integers(1, 7))
def test_round_trip_from_every_checkpoint(ids, lanes, every):
    own = np.array(ids, np.uint32)
    table = rans.Frequencies(rans.Frequencies.fit(np.bincount(own, minlength=71)))
    block = rans.encode(own, table, lanes, every)
    assert rans.decode(block, table).tolist() == ids
    for i in range(len(block.positions)):
        at = i * every * block.lanes
        assert rans.decode(block, table, i).tolist() == ids[at:]
        assert rans.decode(block, table, i, 1).tolist() == ids[at:at + every * block.lanes]


def test_size_is_near_the_entropy():
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.geometric(0.02, 300_000), 40_000).astype(np.uint32)
    counts = np.bincount(ids)
    share = counts[counts > 0] / len(ids)
    bits = -(share * np.log2(share)).sum() * len(ids)
    block = rans.encode(ids, rans.Frequencies(rans.Frequencies.fit(counts)), every=1 << 30)
    assert 32 * len(block.words) + 64 * len(block.states) < 1.04 * bits + 64 * 2048


def test_folder_gives_back_every_document_in_order(spark, scratch):
    rows = [(7, "seven 7"), (3, None), (5, ""), (5, ""), (None, "no key"), (-1, "x  y\n\nz " * 900)]
    docs = spark.createDataFrame([(k, t, "s", "i") for k, t in rows],
                                 "doc_id long, text string, start string, ids string")
    write_token_folder(docs, f"{scratch}/tokens", TOKENIZER)
    plain, at, want = Tokenizer.from_file(TOKENIZER), 0, []
    for k, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 0]
        want.append((str(k), at, ids))
        at += len(ids)
    got = [(str(r.key), r.start, np.frombuffer(r.ids, "<u4").tolist())
           for r in read_token_folder(spark, f"{scratch}/tokens").collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    write_token_folder(docs.limit(0), f"{scratch}/none", TOKENIZER)
    assert read_token_folder(spark, f"{scratch}/none").collect() == []


def test_damage_is_noticed(spark, scratch):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    write_token_folder(docs, f"{scratch}/a", TOKENIZER)
    spark.read.parquet(f"{scratch}/a/frequencies").write.parquet(f"{scratch}/b/frequencies")
    spark.read.parquet(f"{scratch}/a/blocks").selectExpr(
        "* except (crc32)", "crc32 + 1 as crc32").write.parquet(f"{scratch}/b/blocks")
    with pytest.raises(Exception, match="damaged block"):
        read_token_folder(spark, f"{scratch}/b").collect()
