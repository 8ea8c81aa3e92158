"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them, but faster.

Tokenizers cut a text into words before they merge anything, so the ids of a text are those of its
words one after another. Words are encoded once and remembered.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
from tokenizers import Tokenizer

REMEMBERED_WORDS = 1_000_000

_TWO_SPACES = re.compile(r"\s\s")
_BEFORE_WORD = re.compile(r"(?= \S)")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(rf" ?[{_LETTERS}]+").fullmatch
_encoders: dict[tuple[int, int, int], Encoder] = {}


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens around them."""

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.remembered = remembered
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.drops_space = self._ids([" a b"]) == self._ids(["a b"])
        self.mark = "\x01" if self.drops_space else "\n"
        self.between = f" {self.mark} " if self.drops_space else self.mark
        exact = "|".join(map(re.escape, [self.mark, *self.special]))
        self.odd = re.compile(rf"^\s*$|(?s:.)\s|{exact}").search
        letters = [chr(c) for c in range(256) if _PLAIN_WORD(chr(c))]
        self.in_model = {ord(c): self._piece(c) for c in letters}
        self.in_model[32] = self._piece(" a").removesuffix(self._piece("a"))
        tests = ["été", " Straße", "Über", " at"]
        self.merges_words = all(array("I", self._merged(t)).tobytes() + end == both for t, end, both in
                                zip(tests, self._ids([".,"] * 4), self._ids([t + ".," for t in tests])))
        self.stems: dict[str, bytes] = {}
        self.ends = {"": b""}
        self.plain: dict = {}
        self.spaced: dict = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _piece(self, text: str) -> str:
        """A short text as the model sees it."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _merged(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.translate(self.in_model))]

    def _learn_plain(self, known: dict, words: list, text_of) -> list:
        """Learn words of letters, with or without stops after them, and return all others.

        Tokenizers that cut stops from letters merge the letters alone, so the same word before a
        stop costs nothing more.
        """
        other, stems = [], self.stems
        for word in words:
            text = text_of(word)
            stem = text.rstrip(".,")
            ids = stems.get(stem)
            if ids is None:
                if not _PLAIN_WORD(stem):
                    other.append(word)
                    continue
                ids = stems[stem] = array("I", self._merged(stem)).tobytes()
            end = text[len(stem):]
            if end not in self.ends:
                self.ends[end] = self._ids([end])[0]
            known[word] = ids + self.ends[end]
        return other

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of many words from one call, cut at the marks between them."""
        mark = np.frombuffer(self._ids([self.mark])[0], "<u4")
        found = self._ids([self.between.join([*words, ""])])[0]
        cuts = 4 * np.flatnonzero(np.frombuffer(found, "<u4") == mark[0])
        if len(mark) != 1 or len(cuts) != len(words):
            return self._ids(words)
        return [found[a:b] for a, b in zip([0, *(cuts[:-1] + 4).tolist()], cuts.tolist())]

    def _learn(self, known: dict, words: set, text_of) -> None:
        new = [w for w in words if w not in known]
        if len(known) + len(new) > self.remembered:
            known.clear()
            self.stems.clear()
            self.ends = {"": b""}
            new = list(words)
        if self.merges_words:
            new = self._learn_plain(known, new, text_of)
        texts = [text_of(w) for w in new]
        odd = [i for i, t in enumerate(texts) if self.odd(t)]
        known.update(zip([new[i] for i in odd], self._ids([texts[i] for i in odd])))
        skip = set(odd)
        new = [w for i, w in enumerate(new) if i not in skip]
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            known.update(zip(part, self._word_ids([text_of(w) for w in part])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out: list[bytes] = []
        for at in range(0, len(texts), 256):
            part = [t or "" for t in texts[at:at + 256]]
            out += self._without_space(part) if self.drops_space else self._with_space(part)
        return out

    def _without_space(self, texts: list[str]) -> list[bytes]:
        cut = [[t.encode()] if any(s in t for s in self.special) else t.encode().split()
               for t in texts]
        self._learn(self.plain, set().union(*cut), bytes.decode)
        get = self.plain.__getitem__
        return [b"".join(map(get, words)) for words in cut]

    def _with_space(self, texts: list[str]) -> list[bytes]:
        """A space belongs to the word after it; single line ends are tokens of their own."""
        cut: list[tuple[list[str], list[list[str]]]] = []
        first, later = {"\n"}, set()
        for t in texts:
            if any(s in t for s in self.special):
                heads, tails = [t], []
            elif _TWO_SPACES.search(t):
                heads, tails = _BEFORE_WORD.split(t), []
            else:
                lines = [line.split(" ") for line in t.split("\n")]
                heads, tails = [x[0] for x in lines], [x[1:] for x in lines]
                later.update(*tails)
            first.update(heads)
            cut.append((heads, tails))
        self._learn(self.plain, first, str)
        self._learn(self.spaced, later, " ".__add__)
        plain, get, end = self.plain.__getitem__, self.spaced.__getitem__, self.plain["\n"]
        return [end.join([plain(h) + b"".join(map(get, x)) for h, x in zip(heads, tails)])
                if tails else b"".join(map(plain, heads)) for heads, tails in cut]


def encoder(definition: str, remembered: int = REMEMBERED_WORDS) -> Encoder:
    """The encoder of a tokenizer's JSON text, kept for later tasks of the same Python worker."""
    key = (len(definition), hash(definition), remembered)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition, remembered)
    return _encoders[key]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
