"""Column types of raw files: where files disagree and which type is safe for all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.inference import types_by_file
from ridgeline.plans.reviews import raw_reviews
from ridgeline.plans.trips import raw_trips


def raw_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Types found per column over all raw trip files and all raw review files."""
    found = []
    for name, raw in (("trips", raw_trips(spark, root)), ("reviews", raw_reviews(spark, root))):
        found.append(types_by_file(raw).select(F.lit(name).alias("dataset"), "*"))
    return found[0].unionByName(found[1])
