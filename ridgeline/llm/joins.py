"""Joins on keys of which one may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``per_key``, an aggregate with one row for each integer ``key``.

    Adaptive execution can split the rows of a hot key over many tasks only if both sides
    are shuffled for this join. An aggregate is already partitioned by its key and would not
    be; so the join is on the key's complement, which brings about that small shuffle.
    """
    other = per_key.withColumn("complement", F.bitwise_not(key)).drop(key)
    return rows.join(other, F.bitwise_not(key) == F.col("complement"), how).drop("complement")
