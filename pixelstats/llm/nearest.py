"""Nearest neighbours by largest inner product, with collision-counting hashing.

Vectors are projected on single random lines. A query opens a window around its own place on each
line and counts, for every vector, the windows it falls in. Vectors with enough collisions are
verified with the exact product. Too few of them widen all windows, which is the same as hashing
again with larger buckets, without a second index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelstats.session import ship_package

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192
STEP = 64


class LineIndex:
    """Sorted projections of one block of vectors.

    An extra component lifts every vector to the length ``longest``, after which the vectors with
    the largest inner product are the nearest ones. For every 64th place on a line, a set of bits
    holds the vectors before it, so the vectors in a window are the difference of two such sets.
    """

    def __init__(self, vectors: np.ndarray, longest: float, lines: int, seed: int):
        rng = np.random.default_rng(seed)
        self.lines = rng.standard_normal((vectors.shape[1] + 1, lines))
        lift = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
        places = (np.column_stack((vectors, lift)) @ self.lines).T
        order = np.argsort(places, axis=1)
        cuts = np.arange(0, len(vectors) + STEP, STEP)
        self.n, self.longest = len(vectors), longest
        self.cuts = np.take_along_axis(places, order, axis=1)[:, ::STEP]
        self.before = np.zeros((lines, len(cuts), -(-len(vectors) // 64) * 8), np.uint8)
        ranks = np.empty(len(vectors), np.int64)
        for own, line in zip(self.before, order):
            ranks[line] = np.arange(len(ranks))
            bits = np.packbits(ranks < cuts[:, None], axis=1, bitorder="little")
            own[:, :bits.shape[1]] = bits
        self.before = self.before.view(np.uint64)

    def candidates(self, queries: np.ndarray, wanted: int, collisions: float,
                   width: float) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, at least ``wanted`` vectors (or all) that are in enough windows."""
        least = int(np.ceil(collisions * len(self.cuts)))
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        own = (queries * (self.longest / lengths)) @ self.lines[:-1]
        pending, half = np.arange(len(queries)), width * self.longest
        while len(pending):
            again, line = [], np.arange(len(self.cuts))
            low, high = (np.stack([np.searchsorted(cuts, x + side) for cuts, x in
                                   zip(self.cuts, own[pending].T)], axis=1)
                         for side in (-half, half))
            low = np.maximum(low - 1, 0)
            for at in range(0, len(pending), 16):
                some = pending[at:at + 16]
                windows = (self.before[line[:, None], high[at:at + 16].T]
                           ^ self.before[line[:, None], low[at:at + 16].T])
                found = in_enough(windows, least)
                enough = np.bitwise_count(found).sum(axis=1) >= min(wanted, self.n)
                again.append(some[~enough])
                for query, bits in zip(some[enough], found[enough]):
                    yield query, np.flatnonzero(np.unpackbits(bits.view(np.uint8),
                                                              bitorder="little"))
            pending, half = np.concatenate(again), half * 1.3


def in_enough(sets: np.ndarray, least: int) -> np.ndarray:
    """The members of at least ``least`` of the sets of bits along the first axis.

    All members are counted at once, in binary: three sets of one digit add up to one set of that
    digit and one of the next. The count starts so high that ``least`` more reach the last digit.
    """
    digits = len(sets).bit_length()
    start = (1 << digits) - least
    for digit in range(digits):
        carried = []
        if start >> digit & 1:
            sets = np.concatenate((sets, np.full_like(sets[:1], ~np.uint64(0))))
        while len(sets) > 1:
            third = len(sets) // 3
            if third:
                a, b, c = sets[:third], sets[third:2 * third], sets[2 * third:3 * third]
                either = a ^ b
                carried.append(a & b | c & either)
                sets = np.concatenate((either ^ c, sets[3 * third:]))
            else:
                carried.append(sets[:1] & sets[1:])
                sets = sets[:1] ^ sets[1:]
        sets = np.concatenate(carried) if carried else np.zeros_like(sets[:1])
    return np.bitwise_or.reduce(sets, axis=0)


def _usable(vector: Column) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & whole & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
                    vector: str = "embedding", lines: int = 96, collisions: float = 0.8,
                    width: float = 0.5, verified: float = 0.05, seed: int = 11) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, other than itself.

    Both tables have ``key`` and ``vector``. Vectors and queries meet in blocks, so a task holds a
    bounded number of both; in each block, at least ``k`` and the share ``verified`` of its vectors
    are compared exactly. The defaults find over nine tenths of the true neighbours even among
    random directions. Vectors that are null, zero, or hold nulls or non-finite components take
    no part. Returns ``query_id``, ``rank`` from 1, the found key and ``score``; ties go to the
    smaller key. Repeated rows of a key count once.
    """
    ship_package(vectors.sparkSession)

    def clean(df: DataFrame, name: str) -> DataFrame:
        own = df.select(df[key].cast("long").alias(name),
                        df[vector].cast("array<double>").alias("v"))
        return own.where(F.col(name).isNotNull() & _usable(F.col("v"))).dropDuplicates([name])

    rows, asked = clean(vectors, "id"), clean(queries, "query")
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    size = rows.agg(F.count(F.lit(1)), F.sqrt(F.max(square))).first()
    n_queries = asked.count()
    parts = max(1, -(-size[0] // BLOCK_VECTORS))
    query_parts = max(1, -(-n_queries // BLOCK_QUERIES))
    longest = size[1] or 1.0

    def spread(df: DataFrame, name: str, own: int, other: int) -> DataFrame:
        at, across = ("part", "query_part") if name == "id" else ("query_part", "part")
        return df.withColumn(at, F.pmod(F.xxhash64(name), F.lit(own))).withColumn(
            across, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))))

    def search(block: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(questions):
            block = block.sort_values("id")
            ids, own = block["id"].to_numpy(), np.stack(block["v"].to_numpy())
            index = LineIndex(own, longest, lines, seed)
            wanted = k + 1 + int(verified * len(ids))
            queries, asking = np.stack(questions["v"].to_numpy()), questions["query"].to_numpy()
            for i, near in index.candidates(queries, wanted, collisions, width):
                near = near[ids[near] != asking[i]]
                score = own[near] @ queries[i]
                if len(near) > k:
                    best = score >= np.partition(score, -k)[-k]
                    near, score = near[best], score[best]
                best = np.lexsort((ids[near], -score))[:k]
                found.append(pd.DataFrame({"query_id": asking[i], key: ids[near[best]],
                                           "score": score[best]}))
        columns = ["query_id", key, "score"]
        return pd.concat(found) if found else pd.DataFrame(columns=columns)

    met = spread(rows, "id", parts, query_parts).groupBy("part", "query_part").cogroup(
        spread(asked, "query", query_parts, parts).groupBy("part", "query_part"))
    best = met.applyInPandas(search, f"query_id long, {key} long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", key, "score")
