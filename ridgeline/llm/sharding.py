"""Rendezvous hashing of records over weighted shards, with DataFrame functions only.

Every shard draws a score from the hash of the record's key and its own number; the highest
score wins. A new shard can only win records for itself, so growing from n to n + 1 equal
shards moves about one record in n + 1 and none between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ridgeline.llm.columns import unused

#: Parts of a shard that are numbered on their own. Their counts, at most this many per
#: shard, are the only thing that is broadcast.
PARTS = 1024


def _score(key: str, shard: int, weight: float) -> Column:
    """Weight over an exponential draw: the shard's share of wins equals its share of weight."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(shard)), 11) + 0.5) / float(1 << 53)
    return F.struct((-weight / F.log(draw)).alias("score"), F.lit(shard).alias("shard"))


def shard_of(key: str, weights: Sequence[float]) -> Column:
    """The shard, 0 to len(weights) - 1, of the row's key; null keys share one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("give every shard a weight above 0")
    scores = [_score(key, shard, weight) for shard, weight in enumerate(weights)]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return best["shard"].cast("int")


def assign_shards(
    rows: DataFrame, weights: Sequence[float], key: str = "doc_id", new_weight: float = 1.0
) -> DataFrame:
    """Add ``shard``, ``slot`` (0, 1, ... within the shard) and ``grown_shard``.

    ``grown_shard`` is the shard once one more, of weight ``new_weight``, is there. Only the
    key and the weights decide on shards, so repeated keys stay together, whatever the data
    size or layout. Slots follow the keys' order; rows with equal keys are ordered by their
    other columns (maps aside), and wholly equal rows are interchangeable. Existing columns with the
    names of the new ones are replaced. An empty table stays empty.
    """
    rows = rows.drop("shard", "slot", "grown_shard")
    part, start, rank = (unused(rows, name) for name in ("part", "start", "rank"))
    placed = rows.select(
        "*",
        shard_of(key, weights).alias("shard"),
        shard_of(key, [*weights, new_weight]).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(PARTS)).cast("int").alias(part),
    )
    before = W.partitionBy("shard").orderBy(part).rowsBetween(W.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", part)
        .agg(F.count("*").alias("rows"))
        .select("shard", part, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(start))
    )
    order = [key] + [c for c, kind in rows.dtypes if c != key and "map<" not in kind]
    within = W.partitionBy("shard", part).orderBy(*order)
    return (
        placed.withColumn(rank, F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", part])
        .select(*rows.columns, "shard", (F.col(start) + F.col(rank) - 1).alias("slot"), "grown_shard")
    )
