"""Labeller reliability, palette matches and archives, against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

from pixelstats.operators.archives import write_archives
from pixelstats.operators import palettes
from pixelstats.operators.palettes import matching_images, wanted_mixes
from pixelstats.operators.reliability import accuracies, most_probable_labels
from pixelstats.plans import label_jobs as L
from pixelstats.plans import picture_jobs as P


def _reliability(votes):
    """Accuracies and label probabilities in plain loops over (image, labeller, label)."""
    labels = sorted({label for _, _, label in votes})
    by_image, by_labeller = defaultdict(list), defaultdict(list)
    for image, who, label in votes:
        by_image[image].append((who, label))
        by_labeller[who].append((image, label))
    p = {i: {x: Counter(v for _, v in vs)[x] / len(vs) for x in labels} for i, vs in by_image.items()}
    before = {}
    for _ in range(100):
        a = {w: (1 + sum(p[i][x] for i, x in vs)) / (2 + len(vs)) for w, vs in by_labeller.items()}
        for i, vs in by_image.items():
            raw = {x: math.prod(a[w] if v == x else (1 - a[w]) / (len(labels) - 1) for w, v in vs)
                   for x in labels}
            p[i] = {x: v / sum(raw.values()) for x, v in raw.items()}
        if before and max(abs(a[w] - before[w]) for w in a) <= 1e-6:
            break
        before = a
    return a, p


def test_reliability_matches_plain_loops(spark, sf001, scratch):
    got = L.labeller_reliability(spark, sf001, scratch).collect()
    votes = [tuple(r) for r in L.usable_votes(spark.read.parquet(
        f"{sf001}/image_labels.parquet")).select("image_path", "labeller", "label").collect()]
    want, p = _reliability(votes)
    assert {r.labeller: r.accuracy for r in got} == pytest.approx(want, abs=1e-9)
    assert {r.labeller: r.votes for r in got} == Counter(w for _, w, _ in votes)
    best = spark.read.parquet(f"{scratch}/{L.RELIABLE_LABELS}").collect()
    assert len(best) == len(p)
    for r in best:
        assert r.probability == pytest.approx(max(p[r.image_path].values()), abs=1e-9)
        assert p[r.image_path][r.label] == pytest.approx(r.probability, abs=1e-9)


def test_reliability_of_few_votes(spark):
    """Made-up votes: one label only, none at all, and a label that nobody chose."""
    schema = "image_path string, labeller string, label string"
    one = spark.createDataFrame([("a", "x", "dusk"), ("b", "x", "dusk")], schema)
    rows = accuracies(one)
    assert [tuple(r) for r in rows.collect()] == [("x", 2, 0.75)]
    assert {tuple(r) for r in most_probable_labels(one, rows).collect()} == {
        ("a", "dusk", 1.0), ("b", "dusk", 1.0)}
    assert accuracies(one.limit(0)).collect() == []
    votes = spark.createDataFrame([("a", "x", "b"), ("b", "y", "a"), ("c", "y", "c")], schema)
    low = spark.createDataFrame([("x", 1, 0.1), ("y", 2, 0.9)], accuracies(one).schema)
    best = {r.image_path: (r.label, round(r.probability, 9))
            for r in most_probable_labels(votes, low).collect()}
    assert best == {"a": ("a", 0.45), "b": ("a", 0.9), "c": ("c", 0.9)}


def _matches(specs, shares, k):
    out = set()
    for image_id, palette in specs.items():
        mix = defaultdict(float)
        for colour, share in palette:
            if share:
                mix[tuple(int(colour[i:i + 2], 16) // 16 * 16 for i in (1, 3, 5))] += share
        total, found = sum(mix.values()), []
        for path, colours in shares.items():
            got = defaultdict(float)
            for colour, share in colours.items():
                rgb = (colour >> 16, colour >> 8 & 255, colour & 255)
                distance, nearest = min((math.dist(rgb, w), w) for w in mix)
                if distance <= 32:
                    got[nearest] += share
            similarity = sum(min(mix[w] / total, s) for w, s in got.items())
            if similarity > 0:
                found.append((-round(similarity, 9), path))
        out |= {(image_id, i + 1, path, -s) for i, (s, path) in enumerate(sorted(found)[:k])}
    return out


def _check_archives(rows, files, folder, archive_bytes):
    assert {r.image_path for r in rows} == set(files) and len(rows) == len(files)
    parts = defaultdict(list)
    for r in rows:
        with open(os.path.join(folder, r.archive), "rb") as f:
            f.seek(r.start)
            assert f.read(r.length) == files[r.image_path]
        assert r.sha256 == hashlib.sha256(files[r.image_path]).hexdigest()
        parts[r.archive].append((r.start, r.start + r.length))
    for pieces in parts.values():
        pieces.sort()
        assert all(a[1] <= b[0] for a, b in zip(pieces, pieces[1:]))
        filled = [b - a for a, b in pieces if b > a]
        assert sum(filled) <= archive_bytes or len(pieces) == 1
    assert len(parts) <= 2 * sum(map(len, files.values())) / archive_bytes + 1


@pytest.mark.parametrize("archive_bytes", [1, 7, 64, 1000])
def test_archives_hold_every_file_in_one_piece(spark, scratch, archive_bytes):
    files = {f"/f{i:02}": bytes([i]) * (i * i % 23) for i in range(40)} | {"/large": b"x" * 150}
    table = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()],
                                  "image_path string, content binary")
    _check_archives(write_archives(table, scratch, archive_bytes).collect(), files, scratch,
                    archive_bytes)


def test_archives_of_the_store(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    files = {r.path: bytes(r.content) for r in spark.read.parquet(
        f"{root}/image_files.parquet").select("path", "content").collect()}
    rows = P.pack_files(spark, root, scratch, archive_bytes=50_000).collect()
    _check_archives(rows, files, f"{scratch}/archives", 50_000)


def test_palette_matches_do_not_depend_on_the_groups(spark, monkeypatch):
    """Made-up mixes, some with colours that compete for the same ones, and images that tie."""
    rng = random.Random(5)

    def colour(step=1):
        return sum(rng.randrange(0, 16, step) << s for s in (20, 12, 4))

    mixes = {i: sorted({colour(5 if i % 2 else 2) for _ in range(3)}) for i in range(40)}
    mixes |= {100 + i: [x << 20, (x << 20) + (2 << 12)] for i, x in enumerate(range(0, 16, 3))}
    rows = [(i, [(c, round(1 / len(m), 12)) for c in m]) for i, m in mixes.items()]
    specs = spark.createDataFrame(rows, "image_id long, mix array<struct<colour:int,share:double>>")
    looks = [{colour(): 0.125 for _ in range(8)} for _ in range(90)]
    images = {f"/{i:03}": looks[i % 90] for i in range(120)}
    shares = spark.createDataFrame([(p, c, s) for p, look in images.items()
                                    for c, s in look.items()],
                                   "image_path string, colour int, share double")
    monkeypatch.setattr(palettes, "MIXES_PER_GROUP", 7)
    monkeypatch.setattr(palettes, "IMAGES_PER_GROUP", 11)
    got = {(r.image_id, r.rank, r.image_path, round(r.similarity, 9))
           for r in matching_images(specs, shares, 3).collect()}
    want = {i: [(f"#{c:06x}", 1 / len(m)) for c in m] for i, m in mixes.items()}
    want = _matches(want, images, 3)
    assert {x[:3] for x in got} == {x[:3] for x in want}
    assert sorted(x[3] for x in got) == pytest.approx(sorted(x[3] for x in want), abs=2e-9)
    monkeypatch.setattr(palettes, "BLOCK_IMAGES", 13)
    frame = pd.DataFrame({"image_path": list(images), "colours": [[*x] for x in images.values()],
                          "shares": [[*x.values()] for x in images.values()]})
    wanted = pd.DataFrame({"key": list(mixes), "wanted": list(mixes.values()),
                           "limits": [[1 / len(m)] * len(m) for m in mixes.values()]})
    best = palettes.best_of_group(frame, wanted, 3)
    assert set(zip(best["key"], best["image_path"])) == {(i, p) for i, _, p, _ in want}
