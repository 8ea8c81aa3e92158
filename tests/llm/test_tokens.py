"""Remembered words give the same ids as the tokenizers library on whole texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pixelstats.llm.tokens import Encoder, read_definition

PARTS = st.sampled_from(["a", "The", "word's", "é", "é", "́", "12", " ", "  ", "\n", "\n\n",
                         "\t", "\xa0", " ", "\x1c", "\x01", "Σ", "<|endoftext|>", "...", "日本",
                         "'ll", " x", "\r\n", "İ", "Straße.", " été,.", ",."])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_same_ids_as_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, own = Tokenizer.from_file(path), Encoder(read_definition(path), remembered=50)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(PARTS, max_size=14).map("".join), max_size=4))
    def same(texts):
        want = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(b, "<u4").tolist() for b in own.encode(texts)] == want

    same()
    assert own.encode([None, ""]) == [b"", b""]
