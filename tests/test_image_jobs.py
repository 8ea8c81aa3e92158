"""Image jobs on tiny hand-built files covering every format and failure case, plus the laws
that tie the tables together on the sf0.01 corpus."""

from __future__ import annotations

import datetime as dt
import os
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from pixelstats.plans import image_jobs as J
from pixelstats.plans import image_stats as S

# Two pixels: (255, 128, 1) and (16, 32, 48); quantised #f08000 and #102030.
TWO = [(255, 128, 1), (16, 32, 48)]


def png(width, height, colour_type, rows, palette=None, trns=None, bit_depth=8):
    """Minimal PNG encoder for test inputs (filter 0 on every row)."""

    def chunk(kind, data):
        return (struct.pack(">I", len(data)) + kind + data
                + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF))

    raw = b"".join(b"\x00" + bytes(r) for r in rows)
    out = b"\x89PNG\r\n\x1a\n" + chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, 0))
    if palette:
        out += chunk(b"PLTE", b"".join(bytes(c) for c in palette))
    if trns:
        out += chunk(b"tRNS", bytes(trns))
    return out + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


RGB = png(2, 1, 2, [[255, 128, 1, 16, 32, 48]])
RGBA = png(2, 1, 6, [[255, 128, 1, 0, 16, 32, 48, 255]])
PALETTE = png(2, 1, 3, [[0, 1]], palette=TWO, trns=[0])
GREY = png(2, 1, 0, [[128, 64]])
GREY_ALPHA = png(2, 1, 4, [[128, 0, 64, 255]])
TRUNCATED = RGB[:40]
# Made-up text posing as an image, for the rejection path.
TEXT = b"upload interrupted, not an image"


def _files(spark, root, extra=()):
    when = dt.datetime(2026, 4, 1, 12, 0)
    rows = [
        ("/mnt/corpus/a/rgb.png", RGB),
        ("/mnt/corpus/a/rgba.png", RGBA),
        ("/mnt/corpus/a/palette.gif.png", PALETTE),
        ("/mnt/corpus/a/grey.png", GREY),
        ("/mnt/corpus/b/grey_alpha.png", GREY_ALPHA),
        ("/mnt/corpus/b/png_named.jpg", RGB),
        ("/mnt/corpus/b/sp ace%.png", RGB),
        ("/mnt/corpus/b/text.jpg", TEXT),
        ("/mnt/corpus/b/truncated.png", TRUNCATED),
        ("/mnt/corpus/b/empty.png", b""),
        ("/mnt/corpus/b/.hidden.png", RGB),
        ("/mnt/corpus/b/UP.PNG", RGB),
        ("/mnt/corpus/b/notes.txt", TEXT),
        ("/mnt/corpus/b/thumbs/nested.png", RGB),
        *extra,
    ]
    df = spark.createDataFrame(
        [(p, when, len(c), bytearray(c)) for p, c in rows],
        "path string, modification_time timestamp_ntz, length long, content binary",
    )
    df.write.mode("overwrite").parquet(os.path.join(root, "image_files.parquet"))
    return root


@pytest.fixture()
def tiny(spark, scratch):
    return _files(spark, scratch)


def test_discovery_follows_the_name_rule(spark, tiny):
    got = {r.image_path.rsplit("/", 1)[1] for r in J.discover_images(spark, tiny).collect()}
    assert got == {"rgb.png", "rgba.png", "palette.gif.png", "grey.png", "grey_alpha.png",
                   "png_named.jpg", "sp ace%.png", "text.jpg", "truncated.png", "empty.png",
                   "nested.png"}
    only_png = J.discover_images(spark, tiny, file_pattern="*.png").count()
    assert only_png == len(got) - 2


def test_every_layout_gives_the_same_colours(spark, tiny):
    rows = J.image_histogram(spark, tiny).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.image_path.rsplit("/", 1)[1], {})[r.colour] = r.pixel_count
    two = {0xF08000: 1, 0x102030: 1}
    for name in ("rgb.png", "rgba.png", "palette.gif.png", "png_named.jpg", "sp ace%.png",
                 "nested.png"):
        assert by_file[name] == two, name
    assert by_file["grey.png"] == {0x808080: 1, 0x404040: 1}
    assert by_file["grey_alpha.png"] == {0x808080: 1, 0x404040: 1}
    exact = {r.colour for r in J.image_histogram(spark, tiny, quantise=False).collect()}
    assert {0xFF8001, 0x102030, 0x808080, 0x404040} == exact


def test_unreadable_files_are_listed_not_counted(spark, tiny):
    rejected = {r.image_path.rsplit("/", 1)[1]: r.reason for r in
                J.rejected_images(spark, tiny).collect()}
    assert set(rejected) == {"text.jpg", "truncated.png", "empty.png"}
    assert all(rejected.values())
    total = J.corpus_total_pixels(spark, tiny).collect()[0]
    assert (total.total_pixels, total.n_images) == (16, 8)
    decoded = {r.image_path.rsplit("/", 1)[1]: r for r in J.decode_images(spark, tiny).collect()}
    assert decoded["png_named.jpg"].format == "png"
    assert decoded["notes.txt"].decoded is False and decoded["notes.txt"].width is None


def test_empty_corpus_writes_nothing(spark, scratch):
    root = os.path.join(scratch, "tables")
    empty = spark.createDataFrame(
        [], "path string, modification_time timestamp_ntz, length long, content binary")
    empty.write.parquet(os.path.join(root, "image_files.parquet"))
    out = os.path.join(scratch, "out")
    assert J.analyse_images(spark, root, out).count() == 0
    assert not os.path.exists(out)
    assert J.corpus_total_pixels(spark, root).collect()[0].total_pixels == 0


def test_sinks_overwrite_with_a_smaller_corpus(spark, tiny, sf001, scratch):
    out = os.path.join(scratch, "out")
    big = J.write_global_colours(spark, sf001, out).count()
    small = J.write_global_colours(spark, tiny, out).collect()
    assert big > len(small)
    assert {r.hex_colour for r in small} == {"#f08000", "#102030", "#808080", "#404040"}
    assert {r.pixel_count for r in J.write_per_image_stats(spark, tiny, out).collect()} == {2}
    stored = [r.hex_colour for r in spark.read.parquet(os.path.join(out, "global_colours")).collect()]
    assert stored == [r.hex_colour for r in J.colours_by_coverage(spark, tiny).orderBy("rank").collect()]


@pytest.fixture(scope="module")
def corpus_tables(spark, sf001):
    hist = J.colour_coverage(spark, sf001).collect()
    return hist


def test_laws_on_the_corpus(spark, sf001, corpus_tables):
    total = J.corpus_total_pixels(spark, sf001).collect()[0].total_pixels
    assert sum(r.total_pixel_count for r in corpus_tables) == total
    assert abs(sum(r.coverage_percentage for r in corpus_tables) - 100.0) < 1e-9
    per_image = {r.image_path: r.pixel_count for r in J.per_image_stats(spark, sf001).collect()}
    sizes = {r.image_path: r.total_pixels for r in J.image_total_pixels(spark, sf001).collect()}
    assert per_image == sizes
    exact = J.colour_coverage(spark, sf001, quantise=False).collect()
    merged = {}
    for r in exact:
        q = int(r.hex_colour[1:], 16) & 0xF0F0F0
        merged[q] = merged.get(q, 0) + r.total_pixel_count
    assert merged == {int(r.hex_colour[1:], 16): r.total_pixel_count for r in corpus_tables}


def test_ranking_and_top_k(spark, sf001, corpus_tables):
    ranked = J.colours_by_coverage(spark, sf001).orderBy("rank").collect()
    expected = sorted(corpus_tables, key=lambda r: (-r.total_pixel_count, r.hex_colour))
    assert [r.hex_colour for r in ranked] == [r.hex_colour for r in expected]
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    top = J.top_colours(spark, sf001, 10).orderBy("rank").collect()
    assert [r.hex_colour for r in top] == [r.hex_colour for r in expected[:10]]
    assert J.top_colours(spark, sf001, 0).count() == 0
    assert J.top_colours(spark, sf001, 100000).count() == len(expected)
    report = J.top_colours_report(spark, sf001).orderBy("rank").collect()
    assert [r.coverage_label for r in report] == [
        f"{r.coverage_percentage:.1f}%" for r in expected[:10]]


def test_profiles_agree_with_histogram(spark, sf001):
    profiles = {r.image_path: r.image_data for r in J.colour_profile(spark, sf001).collect()}
    for path, data in profiles.items():
        assert sum(c.pixel_count for c in data.colours) == data.total_pixels
        keys = [int(c.hex_colour[1:], 16) for c in data.colours]
        assert keys == sorted(keys)


def test_per_image_statistics(spark, sf001):
    diversity = S.colour_diversity_per_image(spark, sf001).collect()
    for r in diversity:
        assert 1 <= r.quantised_colours <= r.exact_colours <= r.pixel_count
    entropy = S.colour_entropy_per_image(spark, sf001).collect()
    assert all(0 <= r.entropy_bits <= 12 for r in entropy)
    dominant = S.dominant_colour_per_image(spark, sf001).collect()
    top1 = {r.image_path: r.hex_colour for r in
            S.image_top_colours(spark, sf001).where("rank = 1").collect()}
    assert {r.image_path: r.hex_colour for r in dominant} == top1
    grey = S.greyscale_images(spark, sf001).collect()
    means = {r.image_path: r for r in S.mean_colour_per_image(spark, sf001).collect()}
    for r in grey:
        m = means[r.image_path]
        assert m.mean_r == m.mean_g == m.mean_b


def test_collections_sum_to_the_corpus(spark, sf001, corpus_tables):
    per = S.collection_colour_coverage(spark, sf001).groupBy("hex_colour").agg(
        F.sum("total_pixel_count").alias("n")).collect()
    assert {r.hex_colour: r.n for r in per} == {
        r.hex_colour: r.total_pixel_count for r in corpus_tables}


def test_manifest_of_files_matches_a_folder_scan(spark, scratch):
    from pixelstats.operators.coverage import colour_coverage
    from pixelstats.operators.histogram import colour_histogram
    from pixelstats.sources.corpus import read_files, scan_image_folder

    folder = os.path.join(scratch, "images")
    os.makedirs(folder)
    for name, blob in (("a.png", RGB), ("b.png", GREY), ("c.png", RGBA), ("bad.jpg", TEXT)):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(blob)
    scanned = scan_image_folder(spark, folder).withColumnRenamed("path", "image_path")
    paths = [os.path.join(folder, n) for n in ("a.png", "b.png", "c.png", "bad.jpg", "a.png")]
    manifest = spark.createDataFrame([(p,) for p in paths + ["/no/such/file.png"]], "image_path string")
    read = read_files(manifest)
    missing = read.where("reason IS NOT NULL").collect()
    assert [r.image_path for r in missing] == ["/no/such/file.png"]
    from_manifest = colour_coverage(colour_histogram(read.where("reason IS NULL")))
    from_scan = colour_coverage(colour_histogram(scanned.select("image_path", "content")))
    assert sorted(from_manifest.collect()) == sorted(from_scan.collect())


def test_rejections_by_reason_add_up(spark, tiny, sf001):
    rows = S.rejected_images_by_reason(spark, tiny).collect()
    assert {r.reason: r.files for r in rows} == {
        "not a JPEG, PNG, GIF or BMP image": 1, "undecodable png": 1, "empty file": 1}
    total = sum(r.files for r in S.rejected_images_by_reason(spark, sf001).collect())
    assert total == J.rejected_images(spark, sf001).count()


def test_built_in_image_source_agrees_with_the_codec(spark, scratch):
    from pixelstats.operators.coverage import colour_coverage
    from pixelstats.operators.histogram import colour_histogram, histogram_of, raster_pixels
    from pixelstats.sources.corpus import scan_decoded_folder, scan_image_folder

    folder = os.path.join(scratch, "images")
    os.makedirs(folder)
    for name, blob in (("a.png", RGB), ("b.png", GREY), ("c.png", RGBA), ("d.png", PALETTE)):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(blob)
    via_source = colour_coverage(histogram_of(raster_pixels(scan_decoded_folder(spark, folder))))
    files = scan_image_folder(spark, folder).withColumnRenamed("path", "image_path")
    via_codec = colour_coverage(colour_histogram(files.select("image_path", "content")))
    assert sorted(via_source.collect()) == sorted(via_codec.collect())


def test_format_drift_agrees_with_the_census(spark, sf001):
    images = ("png", "gif", "bmp", "jpg", "jpeg")
    census = [r for r in S.format_census(spark, sf001).collect() if r.extension in images]
    drift = S.collection_format_drift(spark, sf001).collect()
    assert sum(r.files for r in drift) == sum(r.files for r in census)
    assert sum(r.mismatched_files for r in drift) == sum(r.files for r in census if r.mismatched)
    assert all(0 <= r.mismatched_share <= 1 for r in drift)


def test_months_sum_to_the_corpus(spark, sf001, corpus_tables):
    per_month = S.coverage_by_month(spark, sf001).collect()
    totals = {}
    for r in per_month:
        totals[r.hex_colour] = totals.get(r.hex_colour, 0) + r.total_pixel_count
        assert r.month.day == 1
    assert totals == {r.hex_colour: r.total_pixel_count for r in corpus_tables}
    months = {}
    for r in per_month:
        months[r.month] = months.get(r.month, 0.0) + r.coverage_percentage
    assert all(abs(v - 100.0) < 1e-9 for v in months.values())


def test_exposure_flags_on_hand_built_images(spark, scratch):
    dark = png(2, 2, 0, [[0, 10], [20, 200]])
    light = png(2, 1, 2, [[250, 250, 250, 240, 240, 255]])
    root = _files(spark, scratch, [("/mnt/corpus/e/dark.png", dark),
                                    ("/mnt/corpus/e/light.png", light)])
    got = {r.image_path.rsplit("/", 1)[1]: r for r in S.image_exposure_flags(spark, root).collect()}
    assert got["dark.png"].exposure == "under" and abs(got["dark.png"].dark_share - 0.75) < 1e-12
    assert got["light.png"].exposure == "over" and got["light.png"].bright_share == 1.0
    assert "rgb.png" not in got
