"""Keyed upsert tables for foreachBatch sinks, without a table format that supports MERGE.

Each micro-batch writes the new versions of the keys it touched into its own folder
``<table>/batch_id=<n>``, replacing that folder if the batch is replayed after a restart, so a
replay is idempotent. A key's current row is the one from the highest batch that touched it; a
row whose ``_deleted`` flag is set removes the key. Readers resolve this with one partial/final
aggregation per key; batch folders let readers prune to the batches they need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
DELETED = "_deleted"


def write_batch(
    rows: DataFrame,
    batch_id: int,
    table: str,
    deleted: bool | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Replace the rows of one micro-batch (idempotent on replay)."""
    out = rows if DELETED in rows.columns else rows.withColumn(DELETED, F.lit(bool(deleted)))
    # One file per partition value per batch rather than one per shuffle partition and value;
    # micro-batches run without adaptive execution, which would otherwise merge small files.
    if partition_by:
        out = out.repartition(*partition_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table.rstrip('/')}/{BATCH}={batch_id}")


def has_rows(spark: SparkSession, table: str) -> bool:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(path) and len(fs.listStatus(path)) > 0


def earlier_batches(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (pruned on the batch folder), or None."""
    if not has_rows(spark, table):
        return None
    log = spark.read.parquet(table).where(F.col(BATCH) < batch_id)
    return log


def read_current(
    spark: SparkSession, table: str, key: Sequence[str], before: int | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Current row per key: from the highest batch that touched it, dropping deleted keys.

    With ``before``, only batches before that one count (the state a replayed batch starts from).
    With ``only``, a table of keys, no others are read.
    """
    log = spark.read.parquet(table)
    if before is not None:
        log = log.where(F.col(BATCH) < before)
    if only is not None:
        log = log.join(only, list(key), "left_semi")
    values = [c for c in log.columns if c not in (*key, BATCH)]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_row")
    return (
        log.groupBy(*key)
        .agg(latest)
        .select(*key, "_row.*")
        .where(~F.col(DELETED))
        .drop(DELETED)
    )


def read_current_groups(spark: SparkSession, table: str, key: Sequence[str]) -> DataFrame:
    """Like :func:`read_current` for tables holding several rows per key (such as an image's colours).

    A key's rows are those of the highest batch that wrote the key; the batch's tombstone row for
    a removed key carries ``_deleted`` and drops the key entirely.
    """
    log = spark.read.parquet(table)
    last = log.groupBy(*key).agg(F.max(BATCH).alias(BATCH))
    current = log.join(last, [*key, BATCH])
    return current.where(~F.col(DELETED)).drop(DELETED, BATCH)
