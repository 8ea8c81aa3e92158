"""How well images match wanted mixes of colours.

A mix is a set of quantised colours with shares that add up to 1.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelstats.functions.colour import parse_hex_colour, quantise
from pixelstats.operators.synth import validity_reason
from pixelstats.session import ship_package

# Quantised channels are 16 apart; these steps lead to all colours at a distance of at most 32.
REACH = np.array([d for d in product(range(-2, 3), repeat=3) if sum(x * x for x in d) <= 4])
# The colour cube with a border as wide as the reach, so that steps never leave it.
SIDE = 16 + 4
# How many mixes and images one task compares, and how many images at a time.
MIXES_PER_GROUP = 100_000
IMAGES_PER_GROUP = 1 << 15
BLOCK_IMAGES = 1 << 11


def wanted_mixes(specs: DataFrame) -> DataFrame:
    """image_id and ``mix``, an ordered array of colour and share, of valid image specifications."""
    bands = specs.where(validity_reason().isNull()).select("image_id", F.inline("palette")).where(
        F.col("share") > 0)
    colours = bands.groupBy("image_id", quantise(parse_hex_colour("colour")).alias("colour")).agg(
        F.sum("share").alias("share"))
    mixes = colours.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct("colour", "share"))).alias("mix"),
        F.sum("share").alias("total"))
    return mixes.select("image_id", F.transform("mix", lambda c: F.struct(
        c["colour"].alias("colour"), F.round(c["share"] / F.col("total"), 12).alias("share"))
    ).alias("mix"))


def _cells(colours: np.ndarray) -> np.ndarray:
    """Places of packed colours in the flattened cube."""
    r, g, b = ((colours >> s & 15) + 2 for s in (20, 12, 4))
    return (r * SIDE + g) * SIDE + b


def _own_cells(wanted: np.ndarray) -> list[np.ndarray] | None:
    """The cells that belong to each wanted colour of a mix, or None if no two colours compete."""
    at = np.stack([wanted >> s & 15 for s in (20, 12, 4)], axis=1)
    apart = ((at[:, None] - at) ** 2).sum(axis=2)
    np.fill_diagonal(apart, 17)
    if apart.min() > 16:
        return None
    near = at[:, None] + REACH
    distance = ((near[:, :, None] - at) ** 2).sum(axis=3)
    # Wanted colours ascend, so the first of equally near ones is the smallest.
    own = distance.argmin(axis=2) == np.arange(len(at))[:, None]
    cells = ((near[..., 0] + 2) * SIDE + near[..., 1] + 2) * SIDE + near[..., 2] + 2
    return [c[o] for c, o in zip(cells, own)]


def _level(similarity: np.ndarray) -> np.ndarray:
    """Equal similarities can differ in their last digits. Levels of 1e-9 make them tie; the odd
    offset keeps the borders between levels away from round shares."""
    return np.floor(similarity * 1e9 + 0.3183).astype(np.int64)


def _matched(cube: np.ndarray, cells: list[np.ndarray], limits: np.ndarray,
             images: np.ndarray) -> np.ndarray:
    """How well some images match a mix, given the cells that belong to each of its colours."""
    return sum(np.minimum(cube[np.ix_(c, images)].sum(axis=0), s) for c, s in zip(cells, limits))


def best_of_group(images: pd.DataFrame, mixes: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of some images for each of some mixes: key, image_path, level, similarity.

    How much of an image lies near each colour is found once for all mixes. That is what counts for
    a mix unless two of its colours compete for the same ones; it is then an upper bound, and only
    the images that it leaves in the running are looked at closely.
    """
    images = images.sort_values("image_path", ignore_index=True)
    wanted = [np.asarray(c, np.int64) for c in mixes["wanted"]]
    limits = [np.asarray(s, np.float64)[:, None] for s in mixes["limits"]]
    rows = [((w >> 20 & 15) << 8) + ((w >> 12 & 15) << 4) + (w >> 4 & 15) for w in wanted]
    contested = [_own_cells(w) for w in wanted]
    best = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)) for _ in wanted]
    least = np.zeros(len(wanted))  # what a later image must exceed to be among the best
    for start in range(0, len(images), BLOCK_IMAGES):
        some = images.iloc[start:start + BLOCK_IMAGES]
        cube = np.zeros((SIDE ** 3, len(some)))
        np.add.at(cube, (_cells(np.concatenate(some["colours"].to_numpy()).astype(np.int64)),
                         np.repeat(np.arange(len(some)), some["colours"].map(len))),
                  np.concatenate(some["shares"].to_numpy()))
        space, near = cube.reshape(SIDE, SIDE, SIDE, -1), np.zeros((16, 16, 16, len(some)))
        for r, g, b in REACH + 2:
            near += space[r:r + 16, g:g + 16, b:b + 16]
        near = near.reshape(16 ** 3, -1)
        for m, (row, limit, cells) in enumerate(zip(rows, limits, contested)):
            similarity = np.minimum(near[row], limit).sum(axis=0)
            at = np.flatnonzero(similarity > least[m])
            if len(at) > 4 * k:  # the k-th of the most promising ones rules out most others
                lead = at[np.argpartition(-similarity[at], 4 * k)[:4 * k]]
                known = _matched(cube, cells, limit, lead) if cells else similarity[lead]
                at = at[similarity[at] > np.partition(known, -k)[-k] - 2e-9]
            if cells and len(at):
                similarity[at] = _matched(cube, cells, limit, at)
                at = at[similarity[at] > least[m]]
            if not len(at):
                continue
            level, place, value = (np.concatenate(x) for x in zip(
                best[m], (_level(similarity[at]), at + start, similarity[at])))
            if len(level) > k:
                top = np.argpartition(-((level << 24) - place), k - 1)[:k]
                level, place, value = level[top], place[top], value[top]
            if len(level) == k:  # later paths lose ties, so they need a higher level
                least[m] = max(0.0, (int(level.min()) + 1 - 0.3183) / 1e9 - 1e-12)
            best[m] = level, place, value
    level, place, value = (np.concatenate(x) for x in zip(*best))
    return pd.DataFrame({
        "key": np.repeat(mixes["key"].to_numpy(), [len(b[0]) for b in best]),
        "image_path": images["image_path"].to_numpy()[place], "level": level, "similarity": value})


def matching_vectors(mixes: DataFrame, images: DataFrame, k: int) -> DataFrame:
    """The ``k`` images most similar to each mix: image_id, rank, image_path, similarity.

    ``images`` has image_path and the arrays ``colours`` and ``shares``. Every colour counts for the
    nearest wanted one at a distance of at most 32, and each wanted colour up to its wanted share.
    Equal mixes are compared once. Every group of mixes meets every group of images in a task of
    its own, which passes on only its best images.
    """
    ship_package(mixes.sparkSession)
    if k < 1:
        return mixes.select("image_id", F.lit(1).alias("rank"), F.lit("").alias("image_path"),
                            F.lit(0.0).alias("similarity")).limit(0)
    m = max(1, -(-mixes.count() // MIXES_PER_GROUP))
    n = max(mixes.sparkSession.sparkContext.defaultParallelism,
            -(-images.count() // IMAGES_PER_GROUP))

    def group(column: str, groups: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(groups)).cast("int")

    def every(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    different = mixes.groupBy("mix").agg(F.min("image_id").alias("key"))
    wanted = different.select(
        "key", F.col("mix.colour").alias("wanted"), F.col("mix.share").alias("limits"),
        group("key", m).alias("m"), every(n).alias("n"))
    dealt = images.select("image_path", "colours", "shares", group("image_path", n).alias("n"),
                          every(m).alias("m"))

    def compare(some: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if some.empty or own.empty:
            return pd.DataFrame({"key": [], "image_path": [], "level": [], "similarity": []})
        return best_of_group(some, own, k)

    found = dealt.groupBy("m", "n").cogroup(wanted.groupBy("m", "n")).applyInPandas(
        compare, "key long, image_path string, level long, similarity double")
    order = Window.partitionBy("key").orderBy(F.desc("level"), "image_path")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return mixes.join(different, "mix").select("image_id", "key").join(best, "key").select(
        "image_id", "rank", "image_path", "similarity")


def matching_images(mixes: DataFrame, shares: DataFrame, k: int) -> DataFrame:
    """:func:`matching_vectors` for images given as rows of image_path, colour and share."""
    entries = F.collect_list(F.struct("colour", "share"))
    images = shares.groupBy("image_path").agg(entries.alias("c")).select(
        "image_path", F.col("c.colour").alias("colours"), F.col("c.share").alias("shares"))
    return matching_vectors(mixes, images, k)
