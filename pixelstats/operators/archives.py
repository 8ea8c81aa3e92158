"""Packing many small files into few large archives, with an index of where each file lies.

An archive is the bytes of its files one after the other, with nothing around them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelstats.operators.synth import filesystem
from pixelstats.session import ship_package, stage

FILES_PER_BUCKET = 100_000
READ_BYTES = 8 << 20


def archive_places(files: DataFrame, archive_bytes: int) -> DataFrame:
    """Which archive takes each file (``image_path``, ``content``), and in which order.

    All files are laid end to end on one line that is cut every ``archive_bytes``. The files between
    two cuts share an archive; a file that a cut runs through gets one to itself, as does a larger
    file. So there is at most one archive for each piece of the line and one for each cut. Running
    sums within buckets of files, and over the buckets, find the positions.
    """
    sizes = files.select("image_path", F.octet_length("content").cast("bigint").alias("length"))
    n, total = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    bucket = F.pmod(F.xxhash64("image_path"), F.lit(n // FILES_PER_BUCKET + 1))
    placed = stage(sizes.withColumn("bucket", bucket), "file-sizes")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("bucket").agg(F.sum("length").alias("bytes")).select(
        "bucket", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bucket_start"))
    within = Window.partitionBy("bucket").orderBy("image_path").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = F.col("bucket_start") + F.sum("length").over(within)
    size, last = F.lit(archive_bytes), max(-(-total // archive_bytes) - 1, 0)
    piece = F.least(F.expr(f"position div {archive_bytes}"), F.lit(last))
    cut = (F.col("length") > 0) & (F.col("position") + F.col("length") > (piece + 1) * size)
    return placed.join(starts, "bucket").withColumn("position", end - F.col("length")).select(
        "image_path", "position",
        F.format_string("%s-%012d.pack", F.when(cut, "single").otherwise("files"), piece)
        .alias("archive"))


def _archive_writer(folder: str):
    """mapInArrow kernel: rows sorted by archive and position -> archives and their index rows.

    An archive gets its name when it is complete, and its files are then read back from it.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        root = root.rstrip("/")
        fs.create_dir(root, recursive=True)
        name, out, hidden, files, end = None, None, "", [], 0

        def finish() -> pa.RecordBatch:
            out.close()
            fs.move(hidden, f"{root}/{name}")
            digests = []
            with fs.open_input_file(f"{root}/{name}") as archive:
                for _, start, length in files:
                    archive.seek(start)
                    digest, left = hashlib.sha256(), length
                    while left:
                        piece = archive.read(min(left, READ_BYTES))
                        if not piece:
                            raise OSError(f"{root}/{name} ends too early")
                        digest.update(piece)
                        left -= len(piece)
                    digests.append(digest.hexdigest())
            paths, starts, lengths = zip(*files)
            return pa.RecordBatch.from_pydict({
                "image_path": pa.array(paths, pa.string()),
                "archive": pa.array([name] * len(files), pa.string()),
                "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()),
                "sha256": pa.array(digests, pa.string())})

        try:
            for batch in batches:
                for path, archive, content in zip(*(batch.column(c) for c in (
                        "image_path", "archive", "content"))):
                    if archive.as_py() != name:
                        if out:
                            yield finish()
                        name, files, end = archive.as_py(), [], 0
                        hidden = f"{root}/.{uuid.uuid4().hex}"
                        out = fs.open_output_stream(hidden)
                    data = content.as_buffer()
                    out.write(data)
                    files.append((path.as_py(), end, data.size))
                    end += data.size
            if out:
                yield finish()
        except BaseException:
            if hidden and fs.get_file_info(hidden).is_file:
                fs.delete_file(hidden)
            raise

    return kernel


def write_archives(files: DataFrame, folder: str, archive_bytes: int) -> DataFrame:
    """Pack files (``image_path``, ``content``) into archives under ``folder``; returns the index:
    image_path, archive, start, length and the sha256 of the bytes as read back."""
    ship_package(files.sparkSession)
    placed = files.select("image_path", "content").join(
        archive_places(files, archive_bytes), "image_path")
    ordered = placed.repartition("archive").sortWithinPartitions(
        "archive", "position", "image_path").select("image_path", "archive", "content")
    return ordered.mapInArrow(
        _archive_writer(folder),
        "image_path string, archive string, start bigint, length bigint, sha256 string")
