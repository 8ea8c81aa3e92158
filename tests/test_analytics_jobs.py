"""Similarity, palettes, approximate summaries and labels against brute-force versions."""

from __future__ import annotations

import itertools
import math
import random
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelstats.operators import kmeans
from pixelstats.plans import approx_jobs as A
from pixelstats.plans import image_jobs as J
from pixelstats.plans import label_jobs as L
from pixelstats.plans import palette_jobs as P


def _l1(a, b):
    return sum(abs(a.get(c, (0, 1))[0] / a.get(c, (0, 1))[1] - b.get(c, (0, 1))[0] / b.get(c, (0, 1))[1])
               for c in set(a) | set(b))


def test_corpus_palette_matches_numpy(spark, sf001):
    coverage = J.colour_coverage(spark, sf001).collect()
    ranked = sorted(coverage, key=lambda r: (-r.total_pixel_count, r.hex_colour))
    rgb = np.array([[int(r.hex_colour[i:i + 2], 16) for i in (1, 3, 5)] for r in ranked], float)
    w = np.array([r.total_pixel_count for r in ranked], float)
    centres, assigned = kmeans.kmeans_numpy(rgb, w, rgb[:8])
    got = P.corpus_palette_kmeans(spark, sf001).orderBy("centre").collect()
    assert len(got) == 8
    for row, c, a in zip(got, centres, assigned):
        assert np.allclose([row.r, row.g, row.b], c, atol=1e-6)
        assert row.pixel_count == int(a)
    assert math.isclose(sum(r.share for r in got), 1.0, abs_tol=1e-9)


def test_points_are_shuffled_into_one_partition(spark):
    counts = spark.range(100).groupBy((F.col("id") % 7).cast("int").alias("colour")).agg(
        F.sum("id").alias("total_pixel_count"))
    points = P.weighted_points(counts)
    assert points.rdd.getNumPartitions() == 1 and points.count() == 7
    plan = points._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" in plan and "Coalesce 1" not in plan


def test_image_palettes_are_found_where_images_are_decoded(spark, sf001):
    palettes = P.image_palette_kmeans(spark, sf001)
    assert "hashpartitioning" not in palettes._jdf.queryExecution().executedPlan().toString()


def test_image_palettes_cover_each_image(spark, sf001):
    rows = P.image_palette_kmeans(spark, sf001).collect()
    per_image = {}
    for r in rows:
        per_image[r.image_path] = per_image.get(r.image_path, 0.0) + r.share
        assert 0 <= r.centre < 5
    assert all(math.isclose(s, 1.0, abs_tol=1e-9) for s in per_image.values())


def test_approximate_summaries_are_within_bounds(spark, sf001):
    exact = J.image_histogram(spark, sf001, quantise=False).select("colour").distinct().count()
    est = {r.collection: r.distinct_colours for r in A.approx_distinct_colours(spark, sf001).collect()}
    assert abs(est["*"] - exact) <= 0.05 * exact
    truth = {r.hex_colour: r.coverage_percentage for r in J.colour_coverage(spark, sf001).collect()}
    top = {r.hex_colour: r.estimated_pixels for r in A.approx_top_colours(spark, sf001).collect()}
    assert set(top) == {h for h, p in truth.items() if p >= 1.0}
    sampled = A.sampled_colour_coverage(spark, sf001, 0.05, seed=11).collect()
    total = J.corpus_total_pixels(spark, sf001).collect()[0].total_pixels
    n = 0.05 * total
    for r in sampled:
        p = truth[r.hex_colour] / 100
        assert abs(r.coverage_percentage - truth[r.hex_colour]) <= 400 * math.sqrt(
            p * (1 - p) / n) + 0.01
    q = A.approx_image_size_quantiles(spark, sf001).collect()
    sizes = sorted(r.total_pixels for r in J.image_total_pixels(spark, sf001).collect())
    for r in q:
        rank = sizes.index(r.pixels)
        assert abs(rank - r.q * len(sizes)) <= 0.01 * len(sizes) + 1


def test_classifier_beats_the_quality_bar_on_held_out_images(spark, data_root):
    d = f"{data_root}/sf0.1"
    feats = L.colour_features(J.histogram(spark, d)).cache()
    labels = L.label_consensus(spark, d).cache()
    scores = []
    # About 75 held-out images per split, so single splits vary by several points; the bar is
    # checked on the mean of independent random 80/20 splits.
    for seed in (5, 7, 11, 13):
        train, test = labels.randomSplit([0.8, 0.2], seed=seed)
        indexer, model = L.train_classifier(feats, train)
        predicted = L.predict(indexer, model, feats.join(test.select("image_path"), "image_path"))
        scored = predicted.join(test.select("image_path", F.col("label").alias("truth")),
                                "image_path")
        scores.append(scored.where(F.col("label") == F.col("truth")).count() / scored.count())
    assert sum(scores) / len(scores) >= 0.75, scores


def test_outliers_rank_each_collection(spark, sf001):
    from pixelstats.plans import image_stats

    rows = image_stats.colour_outlier_images(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.collection, []).append(r)
    for group in by.values():
        group.sort(key=lambda r: r.rank)
        assert [r.rank for r in group] == list(range(1, len(group) + 1))
        keys = [(-r.distance, r.path) for r in group]
        assert keys == sorted(keys)
        assert all(0 <= r.distance <= 2 for r in group)
