"""An upsert table built from micro-batch outputs.

Each micro-batch of a streaming aggregation in update mode carries the current values of
the keys it changed. ``ChangelogWriter`` stores them under ``batch_id=<n>`` of the output
folder, overwriting that one folder, so a batch replayed after a failure rewrites the same
files and never counts twice. ``read_latest`` returns, per key, the row of the latest
batch that touched it: the up-to-date table.

The checkpoint of the streaming query records which input files and batches are done, so
a restart neither loses nor repeats input.

``compact`` stores the up-to-date table once, as a snapshot beside the batches. Readers then
take the snapshot and only the batches after it; the folders of earlier batches are not read
any more and may be archived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sinks.versions import current_version, publish

# Spark passes over folders whose name starts with an underscore when it lists the batches.
SNAPSHOTS = "_snapshots"

# Upper bound on the files of one batch.
WRITE_TASKS = 256


class ChangelogWriter:
    """``foreachBatch`` callback that writes each batch to ``<path>/batch_id=<n>``.

    A batch has a partition per partition of the running state, most with few rows; they are
    gathered into one file per core at most, since every file costs time here and in each later read.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tasks = min(batch.sparkSession.sparkContext.defaultParallelism, WRITE_TASKS)
        batch.repartition(tasks).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def _latest(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch, from the last snapshot and the batches after it."""
    schema += ", batch_id bigint"
    rows = spark.read.schema(schema).parquet(path)
    snapshot = current_snapshot(spark, path)
    if snapshot is not None:
        compacted = spark.read.schema(schema).parquet(snapshot)
        last = compacted.agg(F.max("batch_id")).first()[0]
        if last is not None:
            rows = compacted.unionByName(rows.where(F.col("batch_id") > last))
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [*values, "batch_id"]])


def read_latest(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch; one row per key ever written."""
    return _latest(spark, path, schema, keys).drop("batch_id")


def compact(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> str:
    """Stores each key's latest row once and returns the folder of that snapshot.

    To be run between two batches. Readers see the same rows before, during and after; a
    compaction that is stopped changes nothing, and later batches update the snapshot's keys.
    """
    latest = _latest(spark, path, schema, keys)
    return publish(spark, f"{path}/{SNAPSHOTS}", latest.write.parquet)


def current_snapshot(spark: SparkSession, path: str) -> str | None:
    """Folder of the last snapshot, or None before the first compaction."""
    return current_version(spark, f"{path}/{SNAPSHOTS}")


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row of an append-only batch table (each batch folder written once)."""
    return spark.read.schema(schema + ", batch_id bigint").parquet(path).drop("batch_id")
