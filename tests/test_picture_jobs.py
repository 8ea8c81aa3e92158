"""Jobs by subject, picture, folder and month, against plain versions over the same corpus."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelstats.operators.histogram import decoded_pixels
from pixelstats.plans import image_jobs as J
from pixelstats.plans import picture_jobs as P
from test_image_jobs import _files, png


def _subject(pixels):
    """Colours that a plain flood fill from the edge leaves over, of an array of colours."""
    h, w = pixels.shape
    edge = [(y, x) for y in range(h) for x in range(w) if y in (0, h - 1) or x in (0, w - 1)]
    counts = Counter(int(pixels[p]) for p in edge)
    colour = min(counts, key=lambda c: (-counts[c], c))
    seen = {p for p in edge if pixels[p] == colour}
    todo = list(seen)
    while todo:
        y, x = todo.pop()
        for p in ((y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)):
            if 0 <= p[0] < h and 0 <= p[1] < w and p not in seen and pixels[p] == colour:
                seen.add(p)
                todo.append(p)
    return Counter(int(pixels[y, x]) for y in range(h) for x in range(w) if (y, x) not in seen)


@pytest.fixture(scope="module")
def mazes(spark, tmp_path_factory):
    """Small images of two or three colours, each with its mirror image and turned by 90 degrees."""
    rng, extra = np.random.default_rng(4), []
    for i in range(40):
        h, w = rng.integers(1, 12, 2)
        grid = rng.choice([0x00, 0x50, 0xF0], size=(h, w), p=[0.6, 0.3, 0.1])
        if i == 0:
            grid[:] = 0x50
        for kind, g in (("as-is", grid), ("mirror", grid[:, ::-1]), ("turn", np.rot90(grid))):
            rows = [[int(v) for v in row] for row in g]
            extra.append((f"/mnt/corpus/maze/{i}-{kind}.png", png(g.shape[1], g.shape[0], 0, rows),
                          g * 0x010101))
    root = str(tmp_path_factory.mktemp("mazes"))
    _files(spark, root, [(p, c) for p, c, _ in extra])
    return root, {p: g for p, _, g in extra}


def test_subjects_match_a_plain_flood_fill(spark, mazes, scratch):
    root, grids = mazes
    got = defaultdict(Counter)
    for r in P.analyse_subjects(spark, root, scratch).collect():
        got[r.image_path][int(r.hex_colour[1:], 16)] = r.pixel_count
    want = {p: _subject(g) for p, g in grids.items()}
    assert {p: c for p, c in got.items() if p in grids} == {p: c for p, c in want.items() if c}
    plain = {r.image_path for r in spark.read.parquet(f"{scratch}/{P.PLAIN_IMAGES}").collect()}
    assert {p for p in plain if p in grids} == {p for p, c in want.items() if not c}
    for i in range(40):
        a, b, c = (got.get(f"/mnt/corpus/maze/{i}-{k}.png") for k in ("as-is", "mirror", "turn"))
        assert a == b == c
    rejected = spark.read.parquet(f"{scratch}/rejected_images").count()
    assert rejected == J.rejected_images(spark, root).count()


def test_folders_do_not_depend_on_each_other(spark, sf001, scratch):
    rows = P.analyse_folders(spark, sf001, scratch, top_colours=4).collect()
    detailed = J.detailed_colours(spark, sf001).collect()
    counts = defaultdict(Counter)
    for r in detailed:
        counts[r.image_path.rsplit("/", 1)[0]][r.hex_colour] += r.pixel_count
    want = {}
    for folder, c in counts.items():
        for i, (colour, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:4], 1):
            want[folder, i] = (colour, n)
    assert {(r.folder, r.rank): (r.hex_colour, r.total_pixel_count) for r in rows} == want
    assert spark.read.parquet(f"{scratch}/detailed_colours").count() == len(detailed)


def test_no_files_leave_earlier_output_alone(spark, scratch):
    full, empty, out = (os.path.join(scratch, x) for x in ("full", "empty", "out"))
    _files(spark, full)
    spark.read.parquet(f"{full}/image_files.parquet").limit(0).write.parquet(
        f"{empty}/image_files.parquet")
    for write in (J.write_global_colours, J.write_per_image_stats, J.write_detailed_colours,
                  P.analyse_folders):
        before = write(spark, full, out).count()
        assert before and write(spark, empty, out).count() == 0
    assert spark.read.parquet(f"{out}/{P.FOLDER_REPORT}").count() == before
    assert spark.read.parquet(f"{out}/global_colours").count() > 0


def test_trend_fills_colours_but_not_months(spark, scratch):
    red, blue = (png(1, 1, 2, [c]) for c in ([240, 0, 0], [0, 0, 240]))
    months = {"2026-01": red, "2026-02": blue, "2026-04": red}
    rows = [(f"/mnt/corpus/a/{m}.png", f"{m}-10 00:00:00", c) for m, c in months.items()]
    rows += [("/mnt/corpus/a/more.png", "2026-02-11 00:00:00", red),
             ("/mnt/corpus/a/bad.png", "2026-03-11 00:00:00", b"")]
    spark.createDataFrame(rows, "path string, t string, content binary").select(
        "path", F.col("t").cast("timestamp_ntz").alias("modification_time"), "content",
    ).write.parquet(f"{scratch}/image_files.parquet")
    got = {(str(r.month)[:7], r.rank, r.hex_colour): (r.coverage_percentage, r.change)
           for r in P.collection_colour_trend(spark, scratch).collect()}
    assert got == {
        ("2026-01", 1, "#f00000"): (100.0, None), ("2026-01", 2, "#0000f0"): (0.0, None),
        ("2026-02", 1, "#f00000"): (50.0, -50.0), ("2026-02", 2, "#0000f0"): (50.0, 50.0),
        ("2026-04", 1, "#f00000"): (100.0, None), ("2026-04", 2, "#0000f0"): (0.0, None)}


def test_strips_count_what_the_whole_image_holds(spark, scratch):
    """An image of more pixels than one strip holds, with a colour of its own in each corner."""
    w, h = 9000, 8000
    rows = [bytes(w)] * h
    rows[0] = b"\x10" + bytes(w - 2) + b"\x20"
    rows[-1] = b"\x30" + bytes(w - 2) + b"\x40"
    _files(spark, scratch, [("/mnt/corpus/big/wide.png", png(w, h, 0, rows))])
    got = {r.colour & 0xFF: r.pixel_count for r in J.image_histogram(spark, scratch).where(
        "image_path like '%wide.png'").collect()}
    assert got == {0: w * h - 4, 0x10: 1, 0x20: 1, 0x30: 1, 0x40: 1}


def test_converted_files_hold_the_same_pixels(spark, sf001, scratch):
    runs = [{r.image_path: tuple(r) for r in P.convert_corpus(spark, sf001, scratch).collect()}
            for _ in range(2)]
    assert runs[0] == runs[1]
    source = decoded_pixels(J.image_files(spark, sf001).select(
        F.col("path").alias("image_path"), "content")).where("reason is null").collect()
    want = {}
    for r in source:
        rgb = np.frombuffer(bytes(r.data), np.uint8).reshape(-1, 3).sum(axis=0, dtype=np.int64)
        want[r.image_path] = (r.width, r.height, *rgb.tolist())
    assert {p: x[2:] for p, x in runs[0].items()} == want
    names = {x[1] for x in runs[0].values()}
    assert len(names) == len(want) and names == {
        f for f in os.listdir(f"{scratch}/images") if not f.startswith(".")}
    rejected = spark.read.parquet(f"{scratch}/rejected_images").count()
    assert rejected == J.image_files(spark, sf001).count() - len(want)


def _objects(pixels, least):
    """Connected parts of what a plain flood fill from the edge leaves over."""
    h, w = pixels.shape
    edge = [(y, x) for y in range(h) for x in range(w) if y in (0, h - 1) or x in (0, w - 1)]
    counts = Counter(int(pixels[p]) for p in edge)
    colour = min(counts, key=lambda c: (-counts[c], c))

    def fill(start, allowed):
        seen, todo = set(start), list(start)
        while todo:
            y, x = todo.pop()
            for p in ((y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)):
                if 0 <= p[0] < h and 0 <= p[1] < w and p not in seen and allowed(p):
                    seen.add(p)
                    todo.append(p)
        return seen

    done = fill({p for p in edge if pixels[p] == colour}, lambda p: pixels[p] == colour)
    out = []
    for first in ((y, x) for y in range(h) for x in range(w)):
        if first not in done:
            part = fill({first}, lambda p: p not in done)
            done |= part
            ys, xs = zip(*part)
            if len(part) >= least:
                out.append((first[1], first[0], max(xs) - min(xs) + 1, max(ys) - min(ys) + 1,
                            len(part), round(sum(int(pixels[p]) for p in part) / len(part), 9)))
    return sorted(out)


@pytest.mark.parametrize("least", [1, 4])
def test_objects_match_a_plain_fill(spark, mazes, scratch, least):
    root, grids = mazes
    got = defaultdict(list)
    for r in P.measure_objects(spark, root, scratch, min_pixels=least).collect():
        assert r.mean_r == r.mean_g == r.mean_b or r.image_path not in grids
        got[r.image_path].append((r.x, r.y, r.width, r.height, r.pixel_count, round(r.mean_r, 9)))
    want = {p: _objects(g & 0xFF, least) for p, g in grids.items()}
    assert {p: sorted(got[p]) for p in grids} == want
    counts = spark.read.parquet(f"{scratch}/{P.OBJECT_COUNTS}").collect()
    assert {r.image_path: r.objects for r in counts if r.image_path in grids} == {
        p: len(v) for p, v in want.items()}


@pytest.mark.parametrize("max_side", [1, 5, 128])
def test_previews_are_means_of_areas(spark, mazes, scratch, max_side):
    root, grids = mazes
    rows = {r.image_path: r for r in P.make_previews(spark, root, scratch, max_side).collect()}
    assert len({r.file_name for r in rows.values()}) == len(rows)
    for path, grid in grids.items():
        grid, r = grid & 0xFF, rows[path]
        (h, w), longer = grid.shape, max(grid.shape)
        if longer > max_side:
            h, w = (max(1, (2 * n * max_side + longer) // (2 * longer)) for n in (h, w))
        # Each source pixel is repeated so that every preview pixel covers whole ones.
        fine = np.repeat(np.repeat(grid, h, axis=0), w, axis=1)
        means = fine.reshape(h, grid.shape[0], w, grid.shape[1]).mean(axis=(1, 3))
        assert (r.width, r.height) == (w, h)
        assert r.r_sum == r.g_sum == r.b_sum == np.floor(means + 0.5 + 1e-9).sum()
