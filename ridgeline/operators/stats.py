"""Group statistics of latency samples: mean and deviation, t intervals, pooled t-tests,
outlier trimming and the fastest stack.

Every statistic comes from Spark's partial aggregates (count, mean, sample variance), so
groups of any size are summarised without gathering their values; the t distribution is
evaluated once per aggregated group (see ``ridgeline.functions.student_t``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.student_t import t_quantile, t_two_sided_p
from ridgeline.session import stored


def latency_samples(
    runs: DataFrame,
    value: str = "latency_total_s",
    by: Sequence[str] = ("dataset_group", "stack"),
) -> DataFrame:
    """Rows with non-null group keys and a value that is neither null nor NaN."""
    cond = F.col(value).isNotNull() & ~F.isnan(value)
    for k in by:
        cond = cond & F.col(k).isNotNull()
    return runs.filter(cond)


def mean_stddev(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group: ``n``, ``mean`` and the sample standard deviation (null when n = 1)."""
    return df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
    )


def mean_ci(df: DataFrame, value: str, by: Sequence[str], confidence: float = 0.95) -> DataFrame:
    """Per group: n, mean, stddev and the two-sided Student-t interval of the mean."""
    base = mean_stddev(df, value, by)
    ok = F.col("n") >= 2
    t_crit = F.when(ok, t_quantile(0.5 + confidence / 2, F.col("n") - 1))
    half = F.col("t_crit") * F.col("stddev") / F.sqrt(F.col("n"))
    return (
        base.withColumn("stddev", F.when(ok, F.col("stddev")))
        .withColumn("t_crit", t_crit)
        .withColumn("ci_low", F.col("mean") - half)
        .withColumn("ci_high", F.col("mean") + half)
    )


def ttest_ind(
    df: DataFrame,
    value: str,
    arm: str,
    a: str,
    b: str,
    by: Sequence[str],
    alpha: float = 0.05,
) -> DataFrame:
    """Two-sided two-sample t-test with pooled variance, arm ``a`` against arm ``b``.

    One row per group with a sample in either arm. ``t`` has the sign of mean_a - mean_b.
    t, dof, p_value and significant are null when an arm has fewer than 2 values; t,
    p_value and significant are null when the pooled variance is 0.
    """
    is_a = F.col(arm) == a
    is_b = F.col(arm) == b
    x = F.col(value)
    agg = df.filter(is_a | is_b).groupBy(*by).agg(
        F.count(F.when(is_a, x)).alias("n_a"),
        F.count(F.when(is_b, x)).alias("n_b"),
        F.avg(F.when(is_a, x)).alias("mean_a"),
        F.avg(F.when(is_b, x)).alias("mean_b"),
        F.var_samp(F.when(is_a, x)).alias("_var_a"),
        F.var_samp(F.when(is_b, x)).alias("_var_b"),
    )
    enough = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    dof = F.when(enough, F.col("n_a") + F.col("n_b") - 2)
    s2 = ((F.col("n_a") - 1) * F.col("_var_a") + (F.col("n_b") - 1) * F.col("_var_b")) / F.col(
        "dof"
    )
    se = F.sqrt(F.col("_s2") * (F.lit(1.0) / F.col("n_a") + F.lit(1.0) / F.col("n_b")))
    t = F.when(F.col("_s2") > 0, (F.col("mean_a") - F.col("mean_b")) / se)
    return (
        agg.withColumn("dof", dof.cast("bigint"))
        .withColumn("_s2", s2)
        .withColumn("t", t)
        .withColumn("p_value", t_two_sided_p(F.col("t"), F.col("dof")))
        .withColumn("significant", F.when(F.col("t").isNotNull(), F.col("p_value") < alpha))
        .select(*by, "n_a", "n_b", "mean_a", "mean_b", "t", "dof", "p_value", "significant")
    )


def fastest(summary: DataFrame, by: Sequence[str], item: str = "stack") -> DataFrame:
    """Per group of ``by``: the item with the smallest mean (ties to the item that sorts
    first), its mean and the number of items."""
    best = F.min(F.struct(F.col("mean"), F.col(item)))
    agg = summary.filter(F.col("mean").isNotNull()).groupBy(*by).agg(
        best.alias("_best"), F.count(F.lit(1)).alias("n_stacks")
    )
    return agg.select(
        *by,
        F.col("_best")[item].alias(f"fastest_{item}"),
        F.col("_best")["mean"].alias("best_mean"),
        "n_stacks",
    )


def trim_outliers(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    k: float = 3.0,
    min_values: int = 3,
) -> DataFrame:
    """Repeatedly drops values farther than ``k`` sample deviations from the mean, per
    group, until a round drops nothing or fewer than ``min_values`` remain.

    What a round keeps lies within two bounds, so between rounds only one row per group is
    stored: its bounds, count, mean and deviation. A round is one aggregation of ``df``
    joined to that table; no sample is ever written. Returns per group n_initial, n_kept,
    rounds (rounds that dropped something), and mean and stddev of the kept values.
    """
    by = list(by)
    rows = df.select(*by, F.col(value).alias("_x"))
    groups = _kept_values(rows, by, F.lit(True), F.count(F.lit(1)), F.lit(0))
    groups = stored(groups, "trimmed-groups")
    while True:
        within = F.coalesce(F.col("_x").between(F.col("_low"), F.col("_high")), F.lit(False))
        far = F.abs(F.col("_x") - F.col("_mean")) > k * F.col("_stddev")
        dropped = F.coalesce((F.col("_n") >= min_values) & far, F.lit(False))
        kept = F.col("_x").isNull() | (within & ~dropped)
        left = F.count_if(kept)
        rounds = F.max("_rounds") + F.when(left < F.max("_n"), 1).otherwise(0)
        again = rows.join(_rename_keys(groups, by), _keys_match(by))
        before = groups.agg(F.sum("_n")).first()[0]
        groups = stored(_kept_values(again, by, kept, F.max("_n_initial"), rounds), "trimmed-groups")
        if groups.agg(F.sum("_n")).first()[0] == before:
            break
    return groups.select(
        *by,
        F.col("_n_initial").alias("n_initial"),
        F.col("_n").alias("n_kept"),
        F.col("_rounds").cast("int").alias("rounds"),
        F.col("_mean").alias("mean"),
        F.col("_stddev").alias("stddev"),
    )


def _kept_values(rows: DataFrame, by: Sequence[str], kept: Column, n_initial: Column, rounds: Column) -> DataFrame:
    """Per group: count, mean, deviation and bounds of the values that ``kept`` marks."""
    x = F.when(kept, F.col("_x"))
    return rows.groupBy(*by).agg(
        n_initial.alias("_n_initial"),
        rounds.alias("_rounds"),
        F.count_if(kept).alias("_n"),
        F.avg(x).alias("_mean"),
        F.stddev_samp(x).alias("_stddev"),
        F.min(x).alias("_low"),
        F.max(x).alias("_high"),
    )


def _rename_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({k: f"_rk{i}" for i, k in enumerate(keys)})


def _keys_match(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_rk{i}"))
    return cond
