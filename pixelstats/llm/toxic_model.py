"""A small convolutional text classifier in numpy.

A word's embedding is the sum of those of the whole word and of its beginnings, found by hash, so
that unknown forms of a known stem still count. Filters of several widths slide over the words, the
strongest response of each filter in the text is kept, and a logistic layer weighs them.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 1 << 18
STEM_BYTES = (4, 5, 6)
WIDTHS = (1, 2, 3)
PAD = max(WIDTHS)
BLOCK_WORDS = 1 << 14
TEXT_BYTES = 1 << 22

_LETTERS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def _word_buckets(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and the buckets of the word and of its beginnings."""
    raw = np.frombuffer(data + bytes(16), np.uint8)
    letter = raw != 32
    letter[len(data):] = False
    edge = np.flatnonzero(np.diff(letter, prepend=False))
    starts, sizes = edge[::2], edge[1::2] - edge[::2]
    eight = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))

    def first(at: np.ndarray, n: np.ndarray) -> np.ndarray:
        drop = (64 - 8 * np.minimum(n, 8)).astype(np.uint64)
        return (eight[at] << drop) >> drop

    def mix(value: np.ndarray, salt: int) -> np.ndarray:
        value = (value + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
        return value ^ (value >> np.uint64(32))

    whole, done = mix(first(starts, sizes), 1), 8
    while (more := np.flatnonzero(sizes > done)).size:
        whole[more] = mix(whole[more] ^ first(starts[more] + done, sizes[more] - done), 2)
        done += 8
    keys = [whole, *(mix(first(starts, np.minimum(sizes, n)), 2 + n) for n in STEM_BYTES)]
    return starts, np.stack([(k & np.uint64(BUCKETS - 1)).astype(np.int32) for k in keys], axis=1)


def encoded(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words of the texts, with padding after each text, and where each text starts.

    A text of n words takes n + ``PAD`` rows. Padding has the bucket ``BUCKETS``.
    """
    data = [(t or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS) for t in texts]
    starts, buckets = _word_buckets(b" ".join(data))
    ends = np.cumsum([len(d) + 1 for d in data])
    text = np.searchsorted(ends, starts, "right")
    rows = np.full((len(starts) + PAD * len(data), buckets.shape[1]), BUCKETS, np.int32)
    rows[np.arange(len(starts)) + PAD * text] = buckets
    n = np.bincount(text, minlength=len(data)) + PAD
    return rows, np.cumsum(n) - n


class ToxicModel:
    """Embeddings, filters and the logistic layer; scores are probabilities."""

    def __init__(self, size: int = 16, filters: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.1, (BUCKETS + 1, size)).astype(np.float32)
        self.embedding[BUCKETS] = 0
        self.filters = [rng.normal(0, 0.4, (w, size, filters)).astype(np.float32) for w in WIDTHS]
        self.offsets = [np.zeros(filters, np.float32) for _ in WIDTHS]
        self.weights = rng.normal(0, 0.1, len(WIDTHS) * filters).astype(np.float32)
        self.bias = np.array([-2], np.float32)

    def _responses(self, words: np.ndarray) -> np.ndarray:
        """Every filter's response at each word but the last ``PAD`` - 1."""
        n = len(words) - PAD + 1
        return np.concatenate([
            sum((words[j:j + n] @ f[j] for j in range(len(f))), start=b)
            for f, b in zip(self.filters, self.offsets)], axis=1)

    def _embedded(self, rows: np.ndarray) -> np.ndarray:
        return self.embedding[rows].sum(axis=1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic; texts of any length, in bounded memory."""
        out, at = [np.empty(0)], 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size < TEXT_BYTES):
                size += len(texts[end] or "")
                end += 1
            out.append(self.scores_of(*encoded(texts[at:end])))
            at = end
        return np.concatenate(out)

    def scores_of(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores of encoded texts."""
        strongest = np.full((len(starts), len(self.weights)), -np.inf, np.float32)
        # A text's windows start at its words and at the first row of its padding.
        cuts = np.stack((starts, np.append(starts[1:], len(rows)) - PAD + 1), axis=1).ravel()
        for a in range(0, len(rows) - PAD + 1, BLOCK_WORDS):
            found = self._responses(self._embedded(rows[a:a + BLOCK_WORDS + PAD - 1]))
            inner = cuts[np.searchsorted(cuts, a, "right"):np.searchsorted(cuts, a + len(found))]
            part = np.concatenate(([a], inner))
            piece = np.searchsorted(cuts, part, "right") - 1  # even: within a text
            top = np.maximum.reduceat(found, part - a, axis=0)
            own = piece % 2 == 0
            text = piece[own] // 2
            strongest[text] = np.maximum(strongest[text], top[own])
        logit = np.maximum(strongest, 0) @ self.weights + self.bias
        return 1 / (1 + np.exp(-logit.astype(np.float64)))

    def _step(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray,
              state: dict, rate: float) -> float:
        """One step of Adagrad on the mean cross-entropy of some texts; returns that."""
        words = self._embedded(rows)
        found = self._responses(words)
        ends = np.append(starts[1:], len(rows)) - PAD + 1
        place = np.stack([a + found[a:b].argmax(axis=0) for a, b in zip(starts, ends)])
        top = np.take_along_axis(found, place, axis=0)
        pooled = np.maximum(top, 0)
        p = 1 / (1 + np.exp(-(pooled @ self.weights + self.bias)))
        error = ((p - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.weights * (top > 0)
        changes = [("weights", self.weights, pooled.T @ error), ("bias", self.bias, error.sum())]
        moved, steps, at = [], [], 0
        for i, (f, b) in enumerate(zip(self.filters, self.offsets)):
            n = f.shape[2]
            own, where = back[:, at:at + n], place[:, at:at + n]
            changes.append((f"offset{i}", b, own.sum(axis=0)))
            grad = np.empty_like(f)
            for j in range(len(f)):
                seen = words[where + j]
                grad[j] = np.einsum("tfd,tf->df", seen, own)
                moved.append((where + j).ravel())
                steps.append((own[:, :, None] * f[j].T).reshape(-1, f.shape[1]))
            changes.append((f"filter{i}", f, grad))
            at += n
        buckets = rows[np.concatenate(moved)]
        which, inverse = np.unique(buckets, return_inverse=True)
        grad = np.zeros((len(which), words.shape[1]), np.float32)
        steps = np.concatenate(steps)
        for j in range(buckets.shape[1]):
            np.add.at(grad, inverse.reshape(buckets.shape)[:, j], steps)
        grad[~state["common"][which]] = 0
        seen = state["embedding"]
        seen[which] += (grad ** 2).mean(axis=1)
        self.embedding[which] -= rate * grad / np.sqrt(seen[which])[:, None]
        for name, value, change in changes:
            past = state[name] = state[name] + change ** 2
            value -= rate * change / np.sqrt(past)
        return float(-np.log(np.where(labels, p, 1 - p) + 1e-9).mean())

    def _dense(self) -> dict[str, np.ndarray]:
        """All parameters but the embeddings, by name."""
        return {"weights": self.weights, "bias": self.bias,
                **{f"offset{i}": x for i, x in enumerate(self.offsets)},
                **{f"filter{i}": x for i, x in enumerate(self.filters)}}

    def start(self, common: np.ndarray) -> dict:
        """The state of a training that has not begun.

        Words and stems other than ``common`` ones are left out: they would only be learnt by heart.
        """
        self.embedding[~common] = 0
        return {"common": common, "embedding": np.full(BUCKETS + 1, 1e-8, np.float32),
                **{k: np.full_like(v, 1e-8) for k, v in self._dense().items()}}

    def learn(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray, state: dict,
              passes: int = 1, batch: int = 32, rate: float = 0.05) -> None:
        """Go through encoded texts in random order, ``passes`` times."""
        ends, order = np.append(starts[1:], len(rows)), np.random.default_rng(1)
        for _ in range(passes):
            for some in np.array_split(order.permutation(len(starts)), -(-len(starts) // batch)):
                parts = [rows[starts[i]:ends[i]] for i in some]
                n = np.array([len(x) for x in parts])
                self._step(np.concatenate(parts), np.cumsum(n) - n, labels[some], state, rate)

    def changes(self, state: dict) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and values of the rows of parameters that were trained, with their state.

        Rows of embeddings come first; the other parameters are laid out in rows of the same size.
        """
        moved = np.flatnonzero(state["embedding"] > 1e-8)
        size, dense = self.embedding.shape[1] + 1, self._dense()
        rest = np.concatenate([x.ravel() for k in dense for x in (dense[k], state[k])])
        rest = np.pad(rest, (0, -len(rest) % size)).reshape(-1, size)
        own = np.column_stack((self.embedding[moved], state["embedding"][moved]))
        return (np.append(moved, BUCKETS + 1 + np.arange(len(rest))).astype(np.int32),
                np.concatenate((own, rest)).astype(np.float32))

    def take(self, numbers: np.ndarray, values: np.ndarray, state: dict) -> None:
        """Set parameters and state from rows like those of :meth:`changes`, in any order."""
        own = numbers <= BUCKETS
        self.embedding[numbers[own]] = values[own, :-1]
        state["embedding"][numbers[own]] = values[own, -1]
        rest, at = values[~own][np.argsort(numbers[~own])].ravel(), 0
        for name, value in self._dense().items():
            for x in (value, state[name]):
                x[...] = rest[at:at + x.size].reshape(x.shape)
                at += x.size
