"""The code in which the language model writes bytes, and access to the model itself.

The model, ``ContextMixing.java``, handles every bit of every text and therefore runs in the JVM. It
is compiled at first use; ``spark.pixelstats.mixingJar`` may name a built jar instead.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession

from pixelstats.jvm import java_object


@dataclass
class Code:
    """Huffman code of bytes: per byte its length, and per place the tree node and the bit."""

    lengths: bytes
    nodes: bytes
    bits: bytes

    @staticmethod
    def fit(counts: list[int]) -> Code:
        heap = [(int(c) + 1, b, b) for b, c in enumerate(counts)]
        heapq.heapify(heap)
        parent: dict[int, tuple[int, int]] = {}
        node = len(heap)
        while len(heap) > 1:
            (n, _, a), (m, _, b) = heapq.heappop(heap), heapq.heappop(heap)
            parent[a], parent[b] = (node, 0), (node, 1)
            heapq.heappush(heap, (n + m, node, node))
            node += 1
        paths = []
        for b in range(256):
            path = []
            while b in parent:
                b, bit = parent[b]
                path.append((b - 256, bit))
            paths.append(path[::-1])
        longest = max(map(len, paths))
        padded = [step for p in paths for step in p + [(0, 0)] * (longest - len(p))]
        return Code(bytes(map(len, paths)), bytes(n for n, _ in padded),
                    bytes(b for _, b in padded))


def context_mixing(spark: SparkSession):
    """The JVM object that counts words, learns the model and scores texts."""
    source = os.path.join(os.path.dirname(__file__), "ContextMixing.java")
    return java_object(spark, [source], "mixing", "pixelstats.llm.ContextMixing")
