"""Pack tokenised documents into as few training sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelstats.llm.tokens import REMEMBERED_WORDS, encoder, read_definition
from pixelstats.session import ship_package, stage

SHARD_PIECES = 1 << 16


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length.

    At most two lengths above a third of the capacity share a sequence: from the largest down,
    each is matched with the largest other that still fits. The smaller lengths then fill the
    gaps, largest first, each into the smallest gap that takes it, or open new sequences.
    """
    order = np.argsort(-lengths, kind="stable").tolist()
    size = lengths.tolist()
    large = [i for i in order if 3 * size[i] > capacity]
    waiting: dict[int, list[int]] = {}
    for i in reversed(large):
        waiting.setdefault(size[i], []).append(i)
    sizes = sum(1 << s for s in waiting)  # bit s: a length s is waiting
    number, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
    gaps: dict[int, list[int]] = {}
    count = 0

    def take(s: int) -> int:
        nonlocal sizes
        i = waiting[s].pop()
        if not waiting[s]:
            sizes ^= 1 << s
        return i

    while sizes:
        s = sizes.bit_length() - 1
        number[take(s)] = count
        partner = (sizes & ((2 << (capacity - s)) - 1)).bit_length() - 1
        if partner > 0:
            i = take(partner)
            number[i], offset[i] = count, s
            s += partner
        gaps.setdefault(capacity - s, []).append(count)
        count += 1
    room = sum(1 << g for g in gaps)  # bit g: a sequence with g tokens free
    for i in order[len(large):]:
        s = size[i]
        fitting = room >> s
        if fitting:
            gap = (fitting & -fitting).bit_length() - 1 + s
            own = gaps[gap].pop()
            if not gaps[gap]:
                room ^= 1 << gap
        else:
            gap, own, count = capacity, count, count + 1
        number[i], offset[i] = own, capacity - gap
        gaps.setdefault(gap - s, []).append(own)
        room |= 1 << gap - s
    return number, offset


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   capacity: int = 4096, end_id: int = 1,
                   remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Tokenise whole texts and place them in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file on the submitting machine. Every
    document ends with ``end_id``, so a null or empty text has one token. Only documents longer
    than a sequence are cut, into full pieces and a last one. Pieces are packed in shards of about
    65,000, which wastes a fraction of a sequence per shard and keeps every task small.

    Each Python worker remembers the ids of up to ``remembered_words`` words: a million take about
    0.4 GB, fewer save memory and cost time.

    Returns one row per piece: the key, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Repeated rows are packed each.
    """
    ship_package(docs.sparkSession)
    definition, end = read_definition(tokenizer), np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for k, ids in zip(batch["key"], encoder(
                    definition, remembered_words).encode(batch["text"].tolist())):
                ids += end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    found.append((k, n, at // 4, len(own) // 4, zlib.crc32(own)))
            yield pd.DataFrame(found, columns=["key", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    cut = stage(
        docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text")).mapInPandas(
            pieces, f"key {kind}, piece int, start long, length long, ids_crc32 long"), "pieces")
    shards = max(1, round(cut.count() / SHARD_PIECES))

    def placed(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["key", "piece", "ids_crc32"], ignore_index=True)
        number, offset = pack(shard["length"].to_numpy(), capacity)
        shard["sequence_id"] = shard.pop("shard") + shards * number
        shard["offset"] = offset
        return shard

    fields = f"key {kind}, piece int, start long, length long, ids_crc32 long"
    return (
        cut.withColumn("shard", F.monotonically_increasing_id() % shards)
        .groupBy("shard").applyInPandas(placed, f"{fields}, sequence_id long, offset long")
        .withColumnRenamed("key", key)
    )
