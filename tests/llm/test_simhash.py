"""Fingerprints and their groups against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from pixelstats.llm.simhash import fingerprint, near_duplicates, one_of_each_group, trie_links
from pixelstats.operators.components import connected_components


def _groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {n: find(n) for n in nodes}


def _plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint():
    for text in (None, "", " \n", "One", "a b c", "A b c D", "É a\x0bb  c d e F g h i a b c d e"):
        assert fingerprint(text) == _plain_fingerprint(text)


def test_trie_links_connect_what_all_pairs_connect():
    rng = random.Random(3)
    for spread in (3, 8, 20, 60):
        bits = rng.sample(range(60), spread)
        values = {sum(1 << b for b in bits if rng.random() < 0.3) for _ in range(400)}
        own = sorted(values)
        pairs = [(a, b) for i, a in enumerate(own) for b in own[i + 1:]
                 if (a ^ b).bit_count() <= 4 and a >> 60 == b >> 60]
        links = trie_links(np.array(own, np.uint64), 4, 4)
        found = [(own[a], own[b]) for a, b in links]
        assert len(found) < len(own)
        assert _groups(own, found) == _groups(own, pairs)


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    links += [(200, 201), (200, 201), (None, 5)]
    got = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    nodes = {n for a, b in links if a and a != b for n in (a, b)}
    want = _groups(nodes, [(a, b) for a, b in links if a])
    assert len(got) == len(nodes) and {r.node: r.component for r in got} == want
    assert connected_components(spark.createDataFrame([], "x long, y long")).collect() == []


def test_documents_group_like_all_pairs(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefghijklmnop") * 3 for _ in range(80)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)]
    for i in range(12, 90):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(80)] = "new"
        rows.append((i, " ".join(words)))
    rows += [(90, None), (91, ""), (92, "short"), (92, "short"), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 as key", "2 as fingerprint", "3 as component_id")
    prints = [_plain_fingerprint(t) for _, t in rows]
    links = [(i, k) for i in range(len(rows)) for k in range(i)
             if (prints[i] ^ prints[k]).bit_count() <= 4]
    root = _groups(range(len(rows)), links)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[root[i]] = min(key, least.get(root[i], key))
    want = sorted((str(k), f"{prints[i]:016x}", least[root[i]]) for i, (k, _) in enumerate(rows))
    got = near_duplicates(docs).collect()
    assert sorted((str(r.key), r.fingerprint, r.component_id) for r in got) == want
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(
        [*map(str, set(least.values())), "None"])
    assert near_duplicates(docs.limit(0)).collect() == []
