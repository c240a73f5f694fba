"""Key-by-key comparison of two result tables within an absolute tolerance.

Each side is first reduced to one row per key with its row count (one aggregation per
side), which marks presence and exposes keys that occur more than once; then a single
full outer join on null-safe key equality lines the sides up. Statuses:

- ``duplicate_key``: either side has the key on more than one row (values are ambiguous
  and reported as null);
- ``left_only`` / ``right_only``: one side lacks the key;
- ``match``: exact columns equal and tolerance columns within ``tol`` (null equals only
  null);
- ``mismatch``: anything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUSES = ("match", "mismatch", "left_only", "right_only", "duplicate_key")


def _one_row_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], tag: str):
    aggs = [F.count(F.lit(1)).alias(f"_{tag}_rows")]
    aggs += [F.first(v, ignorenulls=False).alias(f"_{tag}_{v}") for v in values]
    return df.groupBy(*keys).agg(*aggs)


def _within(left: Column, right: Column, tol: float) -> Column:
    both_null = left.isNull() & right.isNull()
    close = F.abs(left - right) <= F.lit(tol)
    return both_null | F.coalesce(close, F.lit(False))


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    exact: Sequence[str] = (),
    approx: Sequence[str] = (),
    tol: float = 1e-6,
) -> DataFrame:
    """One row per key of either side: the keys, ``status``, both sides' values,
    ``max_abs_diff`` (largest absolute difference over the ``approx`` columns) and
    ``left_rows`` / ``right_rows``, the number of rows with the key on each side (0 when
    absent), so that the sides' row counts are sums over this table.

    Value columns come out as ``left_<col>`` and ``right_<col>``; they are null when the
    side lacks the key or has it more than once.
    """
    keys = list(keys)
    values = list(exact) + list(approx)
    lagg = _one_row_per_key(left, keys, values, "l")
    ragg = _one_row_per_key(right, keys, values, "r")
    for i, k in enumerate(keys):
        ragg = ragg.withColumnRenamed(k, f"_rk{i}")
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_rk{i}"))
    joined = lagg.join(ragg, cond, "full_outer")
    lrows, rrows = F.col("_l_rows"), F.col("_r_rows")
    single = (lrows == 1) & (rrows == 1)
    same = F.lit(True)
    for v in exact:
        same = same & F.col(f"_l_{v}").eqNullSafe(F.col(f"_r_{v}"))
    for v in approx:
        same = same & _within(F.col(f"_l_{v}"), F.col(f"_r_{v}"), tol)
    status = (
        F.when((lrows > 1) | (rrows > 1), F.lit("duplicate_key"))
        .when(lrows.isNull(), F.lit("right_only"))
        .when(rrows.isNull(), F.lit("left_only"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    diffs = [F.abs(F.col(f"_l_{v}") - F.col(f"_r_{v}")) for v in approx]
    if not diffs:
        max_diff = F.lit(None).cast("double")
    elif len(diffs) == 1:
        max_diff = diffs[0]
    else:
        max_diff = F.greatest(*diffs)
    key_cols = [F.coalesce(F.col(k), F.col(f"_rk{i}")).alias(k) for i, k in enumerate(keys)]
    out = [
        *key_cols,
        status.alias("status"),
        *[F.when(lrows == 1, F.col(f"_l_{v}")).alias(f"left_{v}") for v in values],
        *[F.when(rrows == 1, F.col(f"_r_{v}")).alias(f"right_{v}") for v in values],
        F.when(single, max_diff).cast("double").alias("max_abs_diff"),
        F.coalesce(lrows, F.lit(0)).alias("left_rows"),
        F.coalesce(rrows, F.lit(0)).alias("right_rows"),
    ]
    return joined.select(*out)


def reconcile_verdict(diff: DataFrame) -> DataFrame:
    """One row from the output of ``reconcile``: both sides' row counts, keys per status,
    the largest difference and ``passed`` (equal row counts and every key a match).

    Everything comes from the diff itself (row counts are sums of the per-key counts), so
    the sides are not computed again; it is one global aggregate with a partial
    aggregate per task.
    """
    row = diff.agg(
        F.coalesce(F.sum("left_rows"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("right_rows"), F.lit(0)).cast("bigint").alias("right_rows"),
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in STATUSES],
        F.max("max_abs_diff").alias("max_abs_diff"),
        F.count(F.lit(1)).alias("_keys"),
    )
    passed = (F.col("left_rows") == F.col("right_rows")) & (F.col("n_match") == F.col("_keys"))
    return row.select(
        "left_rows",
        "right_rows",
        *[f"n_{s}" for s in STATUSES],
        "max_abs_diff",
        passed.alias("passed"),
    )
