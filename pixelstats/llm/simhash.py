"""SimHash fingerprints, and near duplicates as fingerprints within a few bits of each other.

Fingerprints are compared as a binary trie: pairs of trie nodes are followed down together, the
bits in which they differ are added up, and a pair is given up once they exceed the limit. To
spread this over a cluster, the 64 bits are cut into blocks. Two fingerprints that differ in k bits
agree on all but k of the blocks, so for every choice of blocks that must agree, those blocks are
the top of a trie of their own, whose branches are joined independently of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelstats.operators.components import connected_components
from pixelstats.session import ship_package, stage

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the word shingles of a text in lower case (A-Z only); 0 without a word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    hash64 = xxhash.xxh64_intdigest
    total, at = np.zeros(BITS, np.int64), 0
    while at < n:  # in pieces, so that a very long text needs little memory
        pairs = zip(starts[at:min(at + 65536, n)].tolist(), last[at:at + 65536].tolist())
        hashes = np.fromiter((hash64(joined[a:b], 42) for a, b in pairs), np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
        at += 65536
    return int.from_bytes(np.packbits(total * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """``key`` and ``fingerprint`` (a signed long) of every row."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select(docs[key].alias("key"), of(docs[text].cast("string")).alias("fingerprint"))


def trie_links(values: np.ndarray, prefix_bits: int, max_bits: int) -> np.ndarray:
    """Links between sorted, different 64-bit values that agree in their first bits.

    Follows pairs of trie nodes, each a range of ``values``, from the roots of the branches given
    by the first ``prefix_bits`` down. Returns index pairs that connect all values within
    ``max_bits`` bits of each other, one for each value but the first of its component.
    """
    n = len(values)
    if n < 2:
        return np.empty((0, 2), np.int64)
    top = values >> np.uint64(BITS - prefix_bits)
    cut = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1], [True])))
    keep = np.diff(cut) > 1
    lo, hi = cut[:-1][keep], cut[1:][keep]
    found: list[np.ndarray] = []
    pending = [(prefix_bits, lo, hi, lo, hi, np.zeros(len(lo), np.int64))]
    while pending:
        depth, a0, a1, b0, b1, errors = pending.pop()
        if len(a0) > 1 << 18:  # depth first in parts, so that the pairs at hand stay few
            half = len(a0) // 2
            pending += [(depth, *(x[part] for x in (a0, a1, b0, b1, errors)))
                        for part in (slice(half), slice(half, None))]
            continue
        if errors.size and int(errors.min()) + BITS - depth <= max_bits:
            near = errors + BITS - depth <= max_bits
            for i in np.flatnonzero(near):
                leaves = np.concatenate((np.arange(a0[i], a1[i]), np.arange(b0[i], b1[i])))
                found.append(np.stack((np.full(len(leaves), a0[i]), leaves), axis=1))
            a0, a1, b0, b1, errors = (x[~near] for x in (a0, a1, b0, b1, errors))
        few = (a1 - a0) * (b1 - b0) <= 16
        found.append(_compared(values, *(x[few] for x in (a0, a1, b0, b1)), max_bits))
        a0, a1, b0, b1, errors = (x[~few] for x in (a0, a1, b0, b1, errors))
        if not len(a0):
            continue
        am, bm, cross = _middle(values, a0, a1, depth), _middle(values, b0, b1, depth), a0 != b0
        children = [(a0, am, b0, bm, errors), (am, a1, bm, b1, errors), (a0, am, bm, b1, errors + 1),
                    tuple(x[cross] for x in (am, a1, b0, bm, errors + 1))]
        step = [np.concatenate(x) for x in zip(*children)]
        alive = (step[0] < step[1]) & (step[2] < step[3]) & (step[4] <= max_bits)
        pending.append((depth + 1, *(x[alive] for x in step)))
        if sum(map(len, found)) > 1 << 20:
            found = [_forest(np.concatenate(found), n)]
    return _forest(np.concatenate(found), n)


def _forest(links: np.ndarray, n: int) -> np.ndarray:
    """As few links as connect the same indices: each to the smallest of its component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[links[:, 0]], root[links[:, 1]])
        new = root.copy()
        for ends in (root[links[:, 0]], root[links[:, 1]]):
            np.minimum.at(new, ends, low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    own = np.flatnonzero(root != np.arange(n))
    return np.stack((root[own], own), axis=1)


def _compared(values: np.ndarray, a0, a1, b0, b1, max_bits: int) -> np.ndarray:
    """The near pairs between nodes of few leaves, by comparing each with each."""
    wide = b1 - b0
    sizes = (a1 - a0) * wide
    node = np.repeat(np.arange(len(a0)), sizes)
    at = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    a, b = a0[node] + at // wide[node], b0[node] + at % wide[node]
    ok = (a < b) & (np.bitwise_count(values[a] ^ values[b]) <= max_bits)
    return np.stack((a[ok], b[ok]), axis=1)


def _middle(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, depth: int) -> np.ndarray:
    """Where the next bit of a node's values turns from 0 to 1."""
    shift = np.uint64(BITS - 1 - depth)
    first = ((values[lo] >> shift) | np.uint64(1)) << shift
    return np.clip(np.searchsorted(values, first), lo, hi)


def _blocks(count: int) -> list[tuple[int, int]]:
    """Shift and width of each block, from the top bit down."""
    edges = [round(i * BITS / count) for i in range(count + 1)]
    return [(BITS - b, b - a) for a, b in zip(edges, edges[1:])]


def _arranged(values: np.ndarray, first: tuple[int, ...], blocks: list[tuple[int, int]]):
    """The values with the blocks ``first`` moved to the top, and how many bits those hold."""
    out = np.zeros_like(values)
    order = [*first, *(i for i in range(len(blocks)) if i not in first)]
    for i in order:
        shift, width = blocks[i]
        piece = (values >> np.uint64(shift)) & np.uint64((1 << width) - 1)
        out = (out << np.uint64(width)) | piece
    return out, sum(blocks[i][1] for i in first)


def near_links(values: DataFrame, max_bits: int, agreeing: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of ``fingerprint`` within ``max_bits`` bits.

    ``values`` holds different fingerprints. More ``agreeing`` blocks give smaller branches and
    more tries: 15 tries with 21 agreeing bits for 4 bits and 2 blocks.
    """
    ship_package(values.sparkSession)
    blocks = _blocks(max_bits + agreeing)
    choices = list(combinations(range(len(blocks)), agreeing))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for t, choice in enumerate(choices):
                moved, width = _arranged(own, choice, blocks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), t, np.int32)),
                     pa.array((moved >> np.uint64(BITS - width)).astype(np.int64)),
                     pa.array(own.view(np.int64))], ["trie", "branch", "fingerprint"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come sorted by branch; a branch that goes on in the next batch waits for it."""
        rest = None

        def links(keys, own):
            for t in np.unique(keys[:, 0]):
                part = own[keys[:, 0] == t].view(np.uint64)
                moved, width = _arranged(part, choices[int(t)], blocks)
                order = np.argsort(moved)
                pairs = order[trie_links(moved[order], width, max_bits)]
                if len(pairs):
                    ends = part[pairs].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ends.min(axis=1)), pa.array(ends.max(axis=1))], ["a", "b"])

        for batch in batches:
            keys = np.stack((batch.column(0).to_numpy().astype(np.int64),
                             batch.column(1).to_numpy()), axis=1)
            own = batch.column(2).to_numpy()
            if rest is not None:
                keys, own = np.concatenate((rest[0], keys)), np.concatenate((rest[1], own))
            open_from = int(np.argmax((keys == keys[-1]).all(axis=1))) if len(keys) else 0
            yield from links(keys[:open_from], own[:open_from])
            rest = keys[open_from:], own[open_from:]
        if rest is not None:
            yield from links(*rest)

    keyed = values.select("fingerprint").mapInArrow(
        spread, "trie int, branch long, fingerprint long")
    return (keyed.repartition("trie", "branch").sortWithinPartitions("trie", "branch")
            .mapInArrow(join, "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked through steps of at most ``max_bits`` bits.

    Returns one row per input row: ``key``, ``fingerprint`` as 16 hex digits, and
    ``component_id``, the smallest key of its group. Null and wordless texts share the fingerprint
    zero, which is linked like any other. Rows whose key is null belong to groups but never name
    them; a group of only such rows has a null id. Repeated rows are all returned.
    """
    hashed = stage(fingerprints(docs, key, text, shingle_words), "fingerprints")
    own = stage(hashed.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct")
    groups = connected_components(near_links(own, max_bits).distinct())
    named = own.join(groups, own.fingerprint == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = stage(named.join(smallest, "component").select("fingerprint", "component_id"),
                  "fingerprint-groups")
    return hashed.join(names, "fingerprint").select(
        "key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest key of each group; the columns stay as they are.

    Rows without a key cannot be told apart and all stay.
    """
    found = near_duplicates(docs.where(docs[key].isNotNull()), key, text, shingle_words, max_bits)
    first = found.where("key = component_id").select(F.col("key").alias(key)).distinct()
    kept = docs.join(first, key, "left_semi").dropDuplicates([key])
    return kept.select(docs.columns).union(docs.where(docs[key].isNull()))
