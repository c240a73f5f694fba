"""Outputs that are replaced as a whole, and only by a run that succeeds.

Each run writes a new folder below the output path. Its last step adds a small record that
names the folder; readers take the folder of the latest record. A run that fails or is
stopped adds none, so readers keep the earlier output. Old folders stay until they are no
longer needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PUBLISHED = "version string, published_at timestamp"


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Runs ``write`` on a new folder below ``root``, makes that folder the current version
    and returns its path."""
    version = f"version-{uuid.uuid4().hex}"
    write(f"{root}/{version}")
    record = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    record.coalesce(1).write.mode("append").parquet(f"{root}/published")
    return f"{root}/{version}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the version that was published last, or None before the first one."""
    try:
        records = spark.read.schema(PUBLISHED).parquet(f"{root}/published")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return f"{root}/{records.agg(F.max_by('version', 'published_at')).first()[0]}"
