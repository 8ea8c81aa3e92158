"""Session helpers: shipping the package and codec to executors, and a shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

from pixelstats.jvm import register_image_codec

_lock = threading.Lock()
_zip_path: str | None = None
_shipped: set[int] = set()


def _package_zip() -> str:
    """Zip this package once per driver process so executors can import its Arrow kernels."""
    global _zip_path
    with _lock:
        if _zip_path and os.path.exists(_zip_path):
            return _zip_path
        root = os.path.dirname(os.path.abspath(__file__))
        work = tempfile.mkdtemp(prefix="pixelstats-py-")
        path = os.path.join(work, "pixelstats.zip")
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        _zip_path = path
        return path


def ship_package(spark: SparkSession) -> SparkSession:
    """Let the executors import this package (idempotent)."""
    key = spark._jsparkSession.hashCode()
    if key not in _shipped:
        spark.sparkContext.addPyFile(_package_zip())
        _shipped.add(key)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Ship the package to executors and register the image codec UDFs (idempotent)."""
    ship_package(spark)
    register_image_codec(spark)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    A session without one gets a fresh local folder only when it runs in local mode; on a
    cluster the setting is required, since executors cannot see a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="pixelstats-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once under the shared scratch root and read it back.

    Later steps then start from files that outlive lost executors, and Spark knows the table's
    size when it chooses how to join it.
    """
    path = new_scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared scratch root."""
    return f"{scratch_root(spark)}/pixelstats-{purpose}-{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run, on any Hadoop file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
