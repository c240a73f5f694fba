"""Top-k per group and global row numbering.

``top_k_per_group`` ranks with ``row_number`` and keeps ranks up to k. Spark plans this
filter as a window group limit that already keeps only the first k rows per group inside
each map task, before the shuffle, so a group's final ranking task sees at most k rows per
upstream task however large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.session import ensure_checkpoint_dir


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group of ``by`` in ``order``, with a 1-based int rank.

    ``order`` must be a total order inside a group (add a unique tie-breaker), so that the
    result is deterministic.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.filter(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int"))


def sorted_row_numbers(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Adds the 1-based position of each row in ``order`` over the whole table.

    The table is range-partitioned on ``order`` and sorted within partitions; each row's
    position is its rank inside its partition plus the row count of all earlier
    partitions. Only the per-partition counts (one row per partition) cross partitions, so
    no task ever holds more than one partition. The partition assignment is checkpointed,
    so both uses of it see the same rows even if a task is rerun.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = tagged.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy("_part").orderBy(*order)),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_part", "_local", "_offset"
    )
