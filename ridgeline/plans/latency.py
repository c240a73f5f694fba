"""Latency statistics over the consolidated run table ``run_summary``.

Samples are rows with a size group, a stack and a latency that is neither null nor NaN;
group and stack text are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.quantiles import approx_quantiles, exact_quantiles
from ridgeline.operators.stats import (
    fastest,
    latency_samples,
    mean_ci,
    mean_stddev,
    trim_outliers,
    ttest_ind,
)
from ridgeline.plans.runs import runs_report_from_folder
from ridgeline.schemas import RUN_MEASURES
from ridgeline.sources.files import summary_scan
from ridgeline.sources.tables import read_table

BY = ["dataset_group", "stack"]
VALUE = "latency_total_s"
ARM_A = "duckdb"
ARM_B = "spark"


def samples(spark: SparkSession, root: str) -> DataFrame:
    """Latency samples of the run summary table."""
    return latency_samples(read_table(spark, root, "run_summary"), VALUE, BY)


def latency_mean_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Sample size, mean and sample standard deviation per size group and stack."""
    return mean_stddev(samples(spark, root), VALUE, BY)


def latency_mean_ci(spark: SparkSession, root: str) -> DataFrame:
    """Two-sided 95% Student-t interval of mean latency per size group and stack."""
    return mean_ci(samples(spark, root), VALUE, BY, 0.95).select(
        *BY, "n", "mean", "stddev", "t_crit", "ci_low", "ci_high"
    )


def latency_ttest(spark: SparkSession, root: str) -> DataFrame:
    """Pooled two-sample t-test of latency, duckdb against spark, per size group."""
    return ttest_ind(samples(spark, root), VALUE, "stack", ARM_A, ARM_B, ["dataset_group"])


def latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact 95th and 99th percentile of latency per size group and stack."""
    return exact_quantiles(samples(spark, root), BY, VALUE, {"p95": 0.95, "p99": 0.99})


def latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 95th and 99th percentile of latency per size group and stack."""
    return approx_quantiles(samples(spark, root), BY, VALUE, {"p95": 0.95, "p99": 0.99})


def fastest_stack(spark: SparkSession, root: str) -> DataFrame:
    """The stack with the lowest mean latency at each size group."""
    return fastest(latency_mean_stddev(spark, root), ["dataset_group"], "stack")


def compare_stacks(spark: SparkSession, root: str) -> DataFrame:
    """Per size group: both stacks' intervals, the t-test between them and the faster one."""
    return compare_arms(samples(spark, root))


def compare_arms(s: DataFrame) -> DataFrame:
    """``compare_stacks`` for any latency samples with size group and stack."""
    test = ttest_ind(s, VALUE, "stack", ARM_A, ARM_B, ["dataset_group"])
    ci = mean_ci(s.filter(F.col("stack").isin(ARM_A, ARM_B)), VALUE, BY, 0.95)
    sides = ci.groupBy("dataset_group").agg(
        *[
            F.max(F.when(F.col("stack") == arm, F.col(c))).alias(f"{c}_{suffix}")
            for arm, suffix in ((ARM_A, "a"), (ARM_B, "b"))
            for c in ("n", "mean", "ci_low", "ci_high")
        ]
    )
    joined = test.select("dataset_group", "t", "dof", "p_value", "significant").join(
        sides, "dataset_group", "left"
    )
    ma, mb = F.col("mean_a"), F.col("mean_b")
    faster = F.when(ma < mb, F.lit(ARM_A)).when(mb < ma, F.lit(ARM_B))
    speedup = F.when(ma != mb, F.try_divide(F.greatest(ma, mb), F.least(ma, mb)))
    return joined.select(
        "dataset_group",
        "n_a",
        "mean_a",
        "ci_low_a",
        "ci_high_a",
        "n_b",
        "mean_b",
        "ci_low_b",
        "ci_high_b",
        "t",
        "dof",
        "p_value",
        "significant",
        faster.alias("faster"),
        speedup.alias("speedup"),
    )


def folder_study(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The whole study of a folder tree of JSON result files: reports, then both stacks compared.

    Writes the four reports of ``runs_report_job`` below ``out`` and takes the samples from the
    written summary of all runs, so that the comparison is that of the published figures.
    Files that are unreadable or no run records are passed over; without any record it fails.
    """
    reports = runs_report_from_folder(spark, folder, out)
    runs = summary_scan(spark, reports["summary_all"], RUN_MEASURES)
    return compare_arms(latency_samples(runs, VALUE, BY).where(F.abs(VALUE) < float("inf")))


def latency_outlier_trim(spark: SparkSession, root: str) -> DataFrame:
    """Latency summary per size group and stack after trimming 3-sigma outliers."""
    return trim_outliers(samples(spark, root), VALUE, BY, k=3.0, min_values=3)


SHARE_STAGES = ("ingest", "clean", "agg", "export")


def stage_time_shares(spark: SparkSession, root: str) -> DataFrame:
    """Mean stage times and each stage's share of total latency per size group and stack."""
    s = samples(spark, root)
    for st in SHARE_STAGES:
        s = s.filter(F.col(f"t_{st}_s").isNotNull())
    return s.groupBy(*BY).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f"t_{st}_s").alias(f"mean_{st}_s") for st in SHARE_STAGES],
        *[
            F.try_divide(F.sum(f"t_{st}_s"), F.sum(VALUE)).alias(f"share_{st}")
            for st in SHARE_STAGES
        ],
    )


def latency_scaling(spark: SparkSession, root: str, planned_gb: float = 100.0) -> DataFrame:
    """How each stack's latency grows with data volume, in one row.

    Per stack, a least-squares line through ln(latency) over ln(volume): an exponent of 1 means
    latency in proportion to volume. Adds the latency expected at ``planned_gb`` and the volume
    at which both stacks take equally long. Runs need a finite volume and latency above 0; a
    stack with fewer than two different volumes has no line.
    """
    volume, latency = F.col("volume_gb_disk"), F.col(VALUE)
    runs = read_table(spark, root, "run_summary")
    for c in (volume, latency):
        runs = runs.where((c > 0) & (c < float("inf")))
    fits = []
    for arm, suffix in ((ARM_A, "a"), (ARM_B, "b")):
        x, y = (F.when(F.col("stack") == arm, F.ln(c)) for c in (volume, latency))
        several = F.min(x) < F.max(x)
        fits += [
            F.count(x).alias(f"n_{suffix}"),
            F.when(several, F.regr_slope(y, x)).alias(f"exponent_{suffix}"),
            F.when(several, F.regr_intercept(y, x)).alias(f"_intercept_{suffix}"),
        ]
    columns = []
    for suffix in "ab":
        at_planned = F.col(f"_intercept_{suffix}") + F.col(f"exponent_{suffix}") * F.ln(F.lit(planned_gb))
        columns += [f"n_{suffix}", f"exponent_{suffix}", F.exp(at_planned).alias(f"latency_100gb_{suffix}")]
    apart = F.col("_intercept_a") - F.col("_intercept_b")
    crossover = F.exp(F.try_divide(apart, F.col("exponent_b") - F.col("exponent_a")))
    return runs.agg(*fits).select(*columns, crossover.alias("crossover_gb"))
