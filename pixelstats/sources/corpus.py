"""The image corpus: which files a job analyses, and their bytes.

A corpus is a DataFrame with one row per file and at least ``image_path`` and ``content``. It can
come from a table shaped like a directory listing (``path, modification_time, length, content``),
from a live folder scan with Spark's ``binaryFile`` source, or from an explicit manifest of paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelstats.functions.paths import file_name, glob_to_regex

# Patterns a folder scan always adds to the user's pattern: the four other image extensions.
ALWAYS_ADDED_PATTERNS = ("*.png", "*.jpeg", "*.gif", "*.bmp")
DEFAULT_FILE_PATTERN = "*.jpg"


def name_rule(
    path: Column | str,
    file_pattern: str = DEFAULT_FILE_PATTERN,
    extra_patterns: Sequence[str] = ALWAYS_ADDED_PATTERNS,
) -> Column:
    """True when the file name matches one of the patterns, case-sensitively, and is not hidden."""
    name = file_name(path)
    patterns = [file_pattern, *extra_patterns]
    matches = [name.rlike(glob_to_regex(p)) for p in patterns]
    any_match = matches[0]
    for m in matches[1:]:
        any_match = any_match | m
    return any_match & ~name.startswith(".")


def discover_images(
    listing: DataFrame,
    file_pattern: str = DEFAULT_FILE_PATTERN,
    extra_patterns: Sequence[str] = ALWAYS_ADDED_PATTERNS,
) -> DataFrame:
    """Paths of a listing (column ``path``) that a folder scan picks up by name.

    Content is not inspected. A listing holds each path once, so a path matching several
    patterns still appears once; the filter runs in the scan, with no shuffle.
    """
    return listing.where(name_rule("path", file_pattern, extra_patterns)).select(
        F.col("path").alias("image_path")
    )


def corpus_files(
    listing: DataFrame,
    file_pattern: str = DEFAULT_FILE_PATTERN,
    extra_patterns: Sequence[str] = ALWAYS_ADDED_PATTERNS,
) -> DataFrame:
    """The corpus of a listing: ``image_path`` and ``content`` plus any other listing columns."""
    return listing.where(name_rule("path", file_pattern, extra_patterns)).withColumnRenamed(
        "path", "image_path"
    )


def read_image_bytes(corpus: DataFrame) -> DataFrame:
    """Path, size and bytes of each corpus file; empty files keep an empty content."""
    return corpus.select(
        "image_path",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        "content",
    )


def scan_image_folder(
    spark: SparkSession,
    folder: str,
    file_pattern: str = DEFAULT_FILE_PATTERN,
    extra_patterns: Sequence[str] = ALWAYS_ADDED_PATTERNS,
) -> DataFrame:
    """List one folder (not its sub-folders) with ``binaryFile``, keeping names the rule accepts.

    The glob filter runs during listing, before any byte is read, and the reader splits work by
    file size. Paths are returned as plain paths rather than ``file:`` URIs.
    """
    patterns = ",".join([file_pattern, *extra_patterns])
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "{" + patterns + "}")
        .option("recursiveFileLookup", "false")
        .load(folder)
    )
    plain = F.regexp_replace("path", r"^file:(//)?", "")
    return raw.select(
        plain.alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    ).where(~file_name("path").startswith("."))


def rebalance_images(corpus: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread files over at least ``min_partitions`` tasks before decoding.

    Decoding expands each file many times over, so a scan that yields fewer partitions than the
    cluster has cores leaves cores idle (a small table is often one Parquet row group). Only then
    is the corpus round-robin repartitioned; a large scan, already split by row groups, is left
    as it is so its bytes are never shuffled. Defaults to the context's default parallelism.
    """
    target = min_partitions or corpus.sparkSession.sparkContext.defaultParallelism
    if corpus.rdd.getNumPartitions() >= target:
        return corpus
    return corpus.repartition(target)


READ_BATCH_BYTES = 32 << 20


def _read_files_batches(batches):
    """mapInArrow kernel: image_path -> (image_path, content, length, reason) read on executors."""
    import pyarrow as pa
    import pyarrow.fs as pafs

    schema = pa.schema(
        [
            pa.field("image_path", pa.string(), False),
            pa.field("content", pa.binary()),
            pa.field("length", pa.int64()),
            pa.field("reason", pa.string()),
        ]
    )
    systems = {}
    for batch in batches:
        out, held = {"image_path": [], "content": [], "length": [], "reason": []}, 0
        for path in batch.column("image_path").to_pylist():
            if held >= READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pydict(out, schema=schema)
                out, held = {name: [] for name in out}, 0
            content, reason = None, None
            try:
                if "://" in path:
                    scheme = path.split("://", 1)[0]
                    if scheme not in systems:
                        systems[scheme] = pafs.FileSystem.from_uri(path)[0]
                    fs, inner = systems[scheme], pafs.FileSystem.from_uri(path)[1]
                else:
                    fs, inner = systems.setdefault("", pafs.LocalFileSystem()), path
                with fs.open_input_stream(inner) as f:
                    content = f.readall()
            except (OSError, ValueError) as e:
                reason = f"cannot read file: {e}"
            out["image_path"].append(path)
            out["content"].append(content)
            out["length"].append(None if content is None else len(content))
            out["reason"].append(reason)
            held += len(content or b"")
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def read_files(paths: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Read the files an explicit list names (column ``image_path``) on the executors.

    Works for any file system PyArrow reaches (local, HDFS, S3, GCS). Each distinct path is read
    once; files that cannot be read keep a null content and a reason. Unlike a folder scan this
    also reads names a listing skips, such as names starting with '_'.
    """
    from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

    from pixelstats.session import prepare

    prepare(paths.sparkSession)
    schema = StructType(
        [
            StructField("image_path", StringType(), False),
            StructField("content", BinaryType(), True),
            StructField("length", LongType(), True),
            StructField("reason", StringType(), True),
        ]
    )
    distinct = paths.select("image_path").where(F.col("image_path").isNotNull()).distinct()
    return rebalance_images(distinct, min_partitions).mapInArrow(_read_files_batches, schema)


def scan_decoded_folder(spark: SparkSession, folder: str, drop_invalid: bool = False) -> DataFrame:
    """Decode a folder of image files with Spark's built-in ``image`` data source.

    Returns rows shaped like a ``rasters`` table (``origin, height, width, n_channels, mode,
    data``), ready for the raster jobs and kernels. Undecodable files keep width -1 unless
    ``drop_invalid``. The source decodes with the same JDK readers as the codec UDF, but only
    for files on a file system, not for a column of bytes.
    """
    images = (
        spark.read.format("image")
        .option("dropInvalid", str(drop_invalid).lower())
        .load(folder)
    )
    return images.select(
        F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        F.col("image.mode").alias("mode"),
        F.col("image.data").alias("data"),
    )
