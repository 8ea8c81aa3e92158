"""Weighted k-means over colours in RGB space.

Corpus palettes iterate Lloyd steps as Spark jobs over the aggregated colour counts (one row per
colour), collecting only the k centres between steps. Per-image palettes run the same steps in
NumPy, in the task that has decoded the image and thus holds all its exact colours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 100


def _assign(points: DataFrame, centres: list[tuple[float, float, float]]) -> DataFrame:
    """Index of the nearest centre by squared distance, ties to the lower index."""
    dists = [
        (F.col("r") - r) ** 2 + (F.col("g") - g) ** 2 + (F.col("b") - b) ** 2
        for r, g, b in centres
    ]
    arr = F.array(*dists)
    return points.withColumn("centre", (F.array_position(arr, F.array_min(arr)) - 1).cast("int"))


def weighted_kmeans(points: DataFrame, initial: list[tuple[float, float, float]]):
    """Lloyd's algorithm on (r, g, b, weight) rows from the given centres.

    Each step assigns points, then moves each centre to the weighted mean of its points; a
    centre with no points stays. Stops when the centres (hence the assignment) stop changing, or
    after MAX_STEPS. Returns the final centres and the assigned points.
    """
    centres = [tuple(map(float, c)) for c in initial]
    for _ in range(MAX_STEPS):
        assigned = _assign(points, centres)
        sums = {
            row.centre: row
            for row in assigned.groupBy("centre")
            .agg(
                F.sum(F.col("r") * F.col("weight")).alias("sr"),
                F.sum(F.col("g") * F.col("weight")).alias("sg"),
                F.sum(F.col("b") * F.col("weight")).alias("sb"),
                F.sum("weight").alias("w"),
            )
            .collect()
        }
        moved = [
            (sums[i].sr / sums[i].w, sums[i].sg / sums[i].w, sums[i].sb / sums[i].w)
            if i in sums and sums[i].w > 0 else centres[i]
            for i in range(len(centres))
        ]
        # Unchanged assignments give the same centres up to the order of floating-point sums.
        if all(abs(a - b) <= 1e-9 * max(1.0, abs(a)) for m, c in zip(moved, centres)
               for a, b in zip(m, c)):
            centres = moved
            break
        centres = moved
    return centres, _assign(points, centres)


def _nearest(channels: list[np.ndarray], centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre of each point, ties to the lower index."""
    best = np.zeros(len(channels[0]), np.intp)
    for i, centre in enumerate(centres):
        r, g, b = ((x - c) ** 2 for x, c in zip(channels, centre))
        distance = r + g + b
        if i:
            closer = distance < least
            best[closer] = i
            least = np.minimum(least, distance)
        else:
            least = distance
    return best


def kmeans_numpy(rgb: np.ndarray, weight: np.ndarray, initial: np.ndarray):
    """The same steps in NumPy; returns centres (k, 3) and assigned weight per centre.

    Channels and weights are whole numbers, so sums are exact in any order.
    """
    centres, k = initial.astype(np.float64).copy(), len(initial)
    channels = [np.ascontiguousarray(rgb[:, c], np.float64) for c in range(3)]
    weighted = [c * weight for c in channels]
    assign = None
    for _ in range(MAX_STEPS):
        new_assign = _nearest(channels, centres)
        if assign is not None and np.array_equal(new_assign, assign):
            break
        assign = new_assign
        total = np.bincount(assign, weight, k)
        used = total > 0
        for c, w in enumerate(weighted):
            centres[used, c] = np.bincount(assign, w, k)[used] / total[used]
    assign = _nearest(channels, centres)
    return centres, np.bincount(assign, weight, k)


def image_palettes(k: int):
    """mapInPandas function: images with their exact colours -> their non-empty k-means centres.

    Images have image_path and the arrays ``colours`` (packed, ascending) and ``pixels``.
    """

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, colours, pixels in zip(batch["image_path"], batch["colours"],
                                             batch["pixels"]):
                colour, weight = np.asarray(colours, np.int64), np.asarray(pixels, np.float64)
                rgb = np.stack([colour >> 16 & 255, colour >> 8 & 255, colour & 255], axis=1)
                first = np.argsort(-weight, kind="stable")[:k]
                centres, assigned = kmeans_numpy(rgb, weight, rgb[first])
                idx = np.flatnonzero(assigned > 0)
                yield pd.DataFrame({
                    "image_path": path, "centre": idx.astype(np.int32), "r": centres[idx, 0],
                    "g": centres[idx, 1], "b": centres[idx, 2],
                    "share": assigned[idx] / weight.sum()})

    return per_batch
