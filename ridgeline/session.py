"""Session helpers: where jobs keep their outputs and checkpoints.

Jobs write intermediate and final tables under the shared folder that the cluster names
in ``spark.checkpoint.dir``. The setting is read from the session; the library never sets
it, so a cluster keeps control of where data lands.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from the session settings."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/ridgeline/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder when the context has none yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/ridgeline/rdd-checkpoints")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared folder and read again.

    This ends its lineage, and Spark then knows its size in bytes, so that a join
    broadcasts it only while it is small.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
