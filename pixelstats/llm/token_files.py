"""Store a corpus as token ids in compressed, independently readable blocks, and read it back.

A token folder has two tables: ``frequencies`` (``id``, ``slots``), shared by all blocks, and
``blocks``, whose rows are in the order of the documents' keys. A block row holds the keys and
lengths of whole documents, their ids coded by :mod:`pixelstats.llm.rans`, its checkpoints, and a
CRC-32 of the ids. Both are Parquet, so any store that Spark writes to can hold them, a lost
executor leaves no half-written file, and readers take blocks in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from pixelstats.llm import rans
from pixelstats.llm.tokens import encoder, read_definition
from pixelstats.session import ship_package, stage

BLOCK_IDS = 1 << 20


def _tokenised(docs: DataFrame, definition: str, key: str, text: str, end_id: int,
               width: str) -> DataFrame:
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        found = encoder(definition).encode(texts.tolist())
        return pd.Series([np.frombuffer(x + end, "<u4").astype(width).tobytes() for x in found])

    return docs.select(docs[key].alias("key"), ids(docs[text].cast("string")).alias("ids"))


def write_token_folder(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id",
                       text: str = "text", end_id: int = 0) -> None:
    """Tokenise whole texts and write them to a new token folder in ascending order of the key.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file on the submitting machine. Each
    document ends with ``end_id``; a null or empty text has only that. Null keys come first, and
    repeated rows are all written.
    """
    spark = ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    definition = read_definition(tokenizer)
    last_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    width = "<u2" if last_id < 1 << 16 else "<u4"  # bytes of an id on its way to the blocks
    tokenised = stage(_tokenised(docs, definition, key, text, end_id, width), "token-ids")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(last_id + 1, np.int64)
        for batch in batches:
            if batch.num_rows:
                whole = b"".join(batch.column(0).to_pylist())
                counts += np.bincount(np.frombuffer(whole, width), minlength=last_id + 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "n"])

    counts = (tokenised.select("ids").mapInArrow(counted, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())  # one row per vocabulary entry
    by_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, np.int64)
    by_id[counts["id"]] = counts["n"]
    slots = rans.Frequencies.fit(by_id)
    own = np.flatnonzero(slots)
    spark.createDataFrame([(int(i), int(slots[i])) for i in own], "id long, slots long").coalesce(
        1).write.parquet(f"{folder}/frequencies")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = rans.Frequencies(slots), TaskContext.get().partitionId()
        keys, ids, held, start, schema = [], [], 0, 0, None

        def block() -> pa.RecordBatch:
            whole = b"".join(ids)
            found = rans.encode(np.frombuffer(whole, "<u4"), table)
            columns = [
                [part], [start], [found.n_ids], [found.lanes], [found.every], [zlib.crc32(whole)],
                pa.array([keys], pa.list_(schema.field("key").type)),
                pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
                [found.words.astype("<u4").tobytes()], [found.states.astype("<u8").tobytes()],
                [found.positions.astype("<i8").tobytes()],
            ]
            return pa.RecordBatch.from_arrays(
                [pa.array(c) if isinstance(c, list) else c for c in columns],
                ["part", "start", "n_ids", "lanes", "every", "crc32", "keys", "lengths", "words",
                 "states", "positions"])

        for batch in batches:
            schema = batch.schema
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(k)
                ids.append(np.frombuffer(value.as_py(), width).astype("<u4").tobytes())
                held += len(ids[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    start += held
                    keys, ids, held = [], [], 0
        if ids:
            yield block()

    (tokenised.withColumn("row", F.monotonically_increasing_id())
     .repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("key", "ids")
     .mapInArrow(coded, f"part long, start long, n_ids long, lanes long, every long, crc32 long, "
                        f"keys array<{kind}>, lengths array<long>, words binary, states binary, "
                        f"positions binary")
     .write.option("parquet.block.size", 8 << 20).parquet(f"{folder}/blocks"))


def read_token_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``key``, ``start`` and ``ids`` (little-endian unsigned 32-bit) of every document.

    ``start`` is the number of ids of all documents before it. A block whose ids do not match
    their checksum fails the read.
    """
    ship_package(spark)
    shared = spark.read.parquet(f"{folder}/frequencies").toPandas()
    slots = np.zeros(int(shared["id"].max()) + 1 if len(shared) else 0, np.int64)
    slots[shared["id"]] = shared["slots"]
    blocks = spark.read.parquet(f"{folder}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    kind = StructType.fromDDL("x " + blocks.schema["keys"].dataType.elementType.simpleString())

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.Frequencies(slots)
        for batch in batches:
            for b in batch.to_pylist():
                block = rans.Block(b["n_ids"], b["lanes"], b["every"],
                                   np.frombuffer(b["words"], "<u4"),
                                   np.frombuffer(b["states"], "<u8"),
                                   np.frombuffer(b["positions"], "<i8"))
                whole = rans.decode(block, table).astype("<u4").tobytes()
                if zlib.crc32(whole) != b["crc32"]:
                    raise ValueError(f"damaged block at {b['start']} of part {b['part']}")
                ends = np.cumsum(b["lengths"])
                starts = ends - b["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["keys"], batch.schema.field("keys").type.value_type),
                     pa.array(starts + b["start"]),
                     pa.array([whole[4 * i:4 * k] for i, k in zip(starts, ends)], pa.binary())],
                    ["key", "start", "ids"])

    found = blocks.join(parts, "part").withColumn("start", F.col("start") + F.col("before")).drop(
        "before")
    return found.mapInArrow(decoded, f"key {kind[0].dataType.simpleString()}, start long, ids binary")
