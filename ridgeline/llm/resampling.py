"""Importance resampling towards a target text: hashed n-gram weights, then a draw.

Every run of one to three words is a feature, hashed into buckets. A bucket's gain is the
log ratio of its share in the target's features to that in the documents'. A document's
weight is the sum of its features' gains, looked up in an array. With Gumbel noise added to the
weights, the highest scores are a draw without replacement in proportion to the importance.

The lowest drawn score is found by weighted median of medians: each partition reports the
median of the keys that are still in question and their number; the weighted median of these
splits the keys, and at least a quarter of them is out of the question after each round. No
task sees more than its own partition, and only the drawn documents are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ridgeline.llm.columns import renamed
from ridgeline.llm.text import ALPHANUMERIC, blocks, words
from ridgeline.operators.ranking import sorted_row_numbers
from ridgeline.session import stored

LONGEST = 3
#: Bytes of a word that are hashed for all words at once; the rest of longer words follows one by one.
TOGETHER = 32

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_STEP = np.array([zlib.crc32(bytes([c]), 0xFFFFFFFF) ^ 0xFFFFFFFF for c in range(256)], np.uint32)


def _continued(state: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Inner CRC-32 states after the bytes from each start to its end have been added."""
    length = ends - starts
    order = np.argsort(TOGETHER + 1 - np.minimum(length, TOGETHER + 1).astype(np.uint8), kind="stable")
    state, at, length = state[order], starts[order], length[order]
    longer = len(order) - np.cumsum(np.bincount(np.minimum(length, TOGETHER + 1), minlength=TOGETHER + 2))
    for k in range(TOGETHER):
        n = longer[k]
        state[:n] = _STEP[(state[:n] ^ data[at[:n] + k]) & 255] ^ (state[:n] >> 8)
    for row in range(longer[TOGETHER]):
        rest = data[at[row] + TOGETHER : at[row] + length[row]].tobytes()
        state[row] = zlib.crc32(rest, int(state[row]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    out = np.empty_like(state)
    out[order] = state
    return out


def feature_buckets(
    data: np.ndarray, bounds: np.ndarray, buckets: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Bounds of each text's words, and for runs of 1, 2 and 3 words: first word and bucket.

    A bucket is the CRC-32 of the run's lower-case words, joined by blanks, modulo ``buckets``.
    """
    data = _LOWER[data]
    starts, ends, _, firsts = words(data, bounds, ALPHANUMERIC)
    text_end = np.repeat(firsts[1:], np.diff(firsts))
    first = np.arange(len(starts))
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    found = []
    for n in range(LONGEST):
        inside = first + n < text_end[first]
        first, state = first[inside], state[inside]
        if n:
            state = _STEP[(state ^ 32) & 255] ^ (state >> 8)
        state = _continued(state, data, starts[first + n], ends[first + n])
        found.append((first, (state ^ np.uint32(0xFFFFFFFF)) % np.uint32(buckets)))
    return firsts, found


def bucket_counts(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """Number of features of all texts in each bucket; added up per task, then by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, bounds in blocks(batch.column(0)):
                for _, bucket in feature_buckets(data, bounds, buckets)[1]:
                    total += np.bincount(bucket, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in the documents.

    Every bucket counts one feature more than it has, so that none is empty.
    """
    s, t = float(documents.sum()) + len(documents), float(target.sum()) + len(target)
    ratios = (target + 1.0) * s / ((documents + 1.0) * t)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _weights(gains: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in blocks(batch.column("text")):
                firsts, found = feature_buckets(data, bounds, len(gains))
                gain, number = np.zeros((2, firsts[-1] + 1), np.int64)
                for first, bucket in found:
                    gain[first + 1] += gains[bucket]
                    number[first + 1] += 1
                sums = (np.diff(np.cumsum(x)[firsts]) for x in (number, gain))
                ids = batch.column("id").slice(rows.start, rows.stop - rows.start)
                arrays = [ids, *map(pa.array, (np.diff(firsts), *sums))]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "n_words", "n_features", "weight"])

    return run


def importance_scores(
    documents: DataFrame,
    target: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document.

    ``score`` is the weight with Gumbel noise, which depends on ``seed`` and the id alone.
    Null and empty texts have no features and weight 0. A null id draws its noise as an empty
    one. Repeated rows are scored alike; other columns are left out.
    """
    gains = bucket_gains(bucket_counts(documents, text, buckets), bucket_counts(target, target_text, buckets))
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = rows.mapInArrow(_weights(gains), schema).withColumn("score", F.col("weight") + noise)
    return scored.withColumnRenamed("id", id)


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and lower median of the keys of a partition, on either side of the last split."""
    batches = [*batches]
    if batches:
        keys = pa.Table.from_batches(batches)
        for side in (False, True):
            part = keys.filter(pa.compute.equal(keys["above"], side))
            if len(part):
                order = [(name, "ascending") for name in ("score", "id", "row")]
                ranks = pa.compute.sort_indices(part, order, null_placement="at_start")
                median = part.take(ranks.slice((len(part) - 1) // 2, 1))
                yield from median.append_column("n", pa.array([len(part)])).to_batches()


def _middle(medians: list[Row]) -> Row:
    """The median that has half of all keys in partitions with medians up to it."""
    ordered = sorted(medians, key=lambda m: (m.score, m.id is not None, m.id, m.row))
    half, seen = sum(m.n for m in ordered) / 2, 0
    for median in ordered:
        seen += median.n
        if seen >= half:
            return median
    raise ValueError("no keys")


def nth_key(keys: DataFrame, n: int) -> Row:
    """The ``n``-th smallest of the distinct keys ``score``, ``id``, ``row``, counted from 1.

    One pass over ``keys`` for each round; the rounds grow with the logarithm of their number.
    """
    schema = f"{_ddl(keys)}, above boolean, n long"
    left, above = keys, F.lit(False)
    lowest = highest = middle = None
    while True:
        found = left.withColumn("above", above).mapInArrow(_medians, schema).collect()
        below = sum(m.n for m in found if not m.above)
        upper = below < n
        if upper:
            n, lowest = n - below, middle
        else:
            highest = middle or highest
        medians = [m for m in found if m.above == upper]
        middle = _middle(medians)
        if sum(m.n for m in medians) == 1:
            return middle
        left, above = keys, ~up_to(middle, keys)
        if lowest:
            left = left.where(~up_to(lowest, keys))
        if highest:
            left = left.where(up_to(highest, keys))


def up_to(last: Row, keys: DataFrame) -> Column:
    """Whether a key is not behind ``last``; null ids go before all others."""
    return F.struct(*keys.columns) <= _literal(last, keys)


def _literal(row: Row, keys: DataFrame) -> Column:
    return F.struct(*(F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in keys.schema))


def _ddl(frame: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frame.schema)


def draw_highest(scored: DataFrame, percent: int = 5, min_words: int = 20, id: str = "doc_id") -> DataFrame:
    """Add ``rank``, counted from 1, to the ``percent`` of documents with the highest scores.

    Only documents of at least ``min_words`` words are counted and drawn; all others have
    null. Of equal scores the smaller id goes first (null ids before all), and rows that are
    equal in both are drawn one by one. The scores are stored once, so that every round reads
    the same rows.
    """
    apart = renamed(scored, "row", "key", "rank")
    rows = stored(scored.withColumnsRenamed(apart).withColumn("row", F.monotonically_increasing_id()), "scores")
    long_enough = F.col("n_words") >= min_words
    number = rows.where(long_enough).count() * percent // 100
    rows = rows.withColumn("key", F.struct((-F.col("score")).alias("score"), F.col(id).alias("id"), "row"))
    keys = rows.where(long_enough).select("key.*")
    drawn = F.lit(False)
    if number:
        drawn = long_enough & (F.col("key") <= _literal(nth_key(keys, number), keys))
    ranked = sorted_row_numbers(rows.where(drawn), [F.desc("score"), F.asc(id), F.asc("row")], "rank")
    others = rows.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    back = {new: old for old, new in apart.items() if old.lower() != "rank"}
    return ranked.unionByName(others).drop("row", "key").withColumnsRenamed(back)
