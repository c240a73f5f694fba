"""Stage-event reports: per-run stage latencies, stage quantiles and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.quantiles import exact_quantiles
from ridgeline.operators.reconcile import reconcile
from ridgeline.operators.runs import STAGES, parse_runs, stage_latency
from ridgeline.plans.runs import run_files
from ridgeline.session import stored
from ridgeline.sources.tables import read_table

LATE_AFTER_S = 3600.0
OUTLIER_SIGMAS = 3.0
# Every stage a complete run reports, in the order a run passes through them.
RUN_STAGES = ("setup", "ingest", "clean", "agg", "export")


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """The stage events table."""
    return read_table(spark, root, "stage_events")


def stage_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run: stage durations, end-to-end latency and distinct events."""
    return stage_latency(stage_events(spark, root))


def _seconds(start, end):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def stage_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact 95th and 99th percentile of each stage's duration over all runs.

    A stage holds a fifth of all events, so the quantiles are computed without gathering
    a stage's durations in one task (see ``exact_quantiles``).
    """
    events = stage_events(spark, root).select("event_id", "stage", "start_ts", "end_ts").distinct()
    durations = events.filter(F.col("end_ts").isNotNull()).select(
        "stage", _seconds(F.col("start_ts"), F.col("end_ts")).alias("duration_s")
    )
    return exact_quantiles(durations, ["stage"], "duration_s", {"p95": 0.95, "p99": 0.99})


def stage_events_late_arrivals(
    spark: SparkSession, root: str, late_after_s: float = LATE_AFTER_S
) -> DataFrame:
    """Events emitted more than ``late_after_s`` seconds after their stage ended (or
    started, when the end is unknown)."""
    cols = ["event_id", "run_id", "stage", "start_ts", "end_ts", "emitted_at"]
    events = stage_events(spark, root).select(*cols).distinct()
    ref = F.coalesce(F.col("end_ts"), F.col("start_ts"))
    delay = _seconds(ref, F.col("emitted_at"))
    return events.select("event_id", "run_id", "stage", delay.alias("delay_s")).filter(
        F.col("delay_s") > late_after_s
    )


def runs_latency_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Each run's recorded latency against the latency derived from its stage events."""
    left = (
        parse_runs(run_files(spark, root))
        .filter(F.col("run_id").isNotNull())
        .select("run_id", F.col("latency_total_s").alias("latency"))
    )
    right = stage_latency(stage_events(spark, root)).select(
        "run_id", F.col("latency_total_s").alias("latency")
    )
    diff = reconcile(left, right, ["run_id"], approx=["latency"], tol=1e-6)
    return diff.select(
        "run_id",
        "status",
        F.col("left_latency"),
        F.col("right_latency"),
        F.abs(F.col("left_latency") - F.col("right_latency")).alias("abs_diff"),
    )


def latest_run_labels(spark: SparkSession, root: str) -> DataFrame:
    """One (run_id, stack, dataset_group) per run id from the parsed run records.

    A run id written more than once takes the record of its most recently written file,
    ties going to the path that sorts last. The winner is a ``max`` over a struct, a plain
    aggregate that combines map-side, so a run id with many copies ships one partial row
    per task.
    """
    runs = parse_runs(run_files(spark, root), keep=("modified_at",)).filter(
        F.col("run_id").isNotNull()
    )
    best = runs.groupBy("run_id").agg(
        F.max(F.struct("modified_at", "_file", "stack", "dataset_group")).alias("_w")
    )
    return best.select("run_id", "_w.stack", "_w.dataset_group")


def runs_stage_outliers(
    spark: SparkSession, root: str, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Runs whose duration of a stage lies more than ``sigmas`` sample standard deviations
    from the mean duration of that stage over the runs of the same size group and stack.

    Stage durations come from the stage events (repeated events counted once, see
    ``stage_latency``), the stack and size group from the run records. Group statistics
    are one map-side combined aggregation. The per-run durations and the statistics, one row
    per (group, stack, stage), are stored before they are joined: the events are read once,
    and Spark broadcasts the statistics by their known size, so no group's durations meet in
    one task. A group of one run, or of equal durations, has no outliers.
    """
    events = stage_events(spark, root).filter(F.col("run_id").isNotNull())
    long = stage_latency(events).unpivot(
        "run_id", [f"t_{s}_s" for s in STAGES], "stage", "duration_s"
    ).filter(F.col("duration_s").isNotNull())
    long = long.withColumn("stage", F.regexp_extract("stage", r"^t_(.*)_s$", 1))
    labelled = long.join(latest_run_labels(spark, root), "run_id").filter(
        F.col("stack").isNotNull()
    )
    labelled = stored(labelled, "stage-durations")
    keys = ["dataset_group", "stack", "stage"]
    stats = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("duration_s").alias("mean_s"),
        F.stddev_samp("duration_s").alias("stddev_s"),
    )
    z = F.try_divide(F.col("duration_s") - F.col("mean_s"), F.col("stddev_s"))
    return (
        labelled.join(stored(stats, "stage-statistics"), keys)
        .withColumn("z_score", z)
        .filter(F.abs(F.col("z_score")) > sigmas)
        .select("run_id", *keys, "duration_s", "n", "mean_s", "stddev_s", "z_score")
    )


def stage_events_incomplete_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose stage events are incomplete, for monitoring the event feed.

    Per run id: the distinct events, the stages of ``RUN_STAGES`` with no event at all
    (``missing_stages``) and the stages with an event that has no end time
    (``open_stages``), each as comma-separated names in stage order or null when there
    are none; only runs with a missing or open stage are returned. Repeated deliveries of an event count once. Events without a run id cannot
    be attributed and are left out.

    One aggregation per run with a flag per stage; the flags and counts combine
    map-side, so a run holding a third of all events ships one row per task.
    """
    events = (
        stage_events(spark, root)
        .filter(F.col("run_id").isNotNull())
        .select("run_id", "event_id", "stage", "start_ts", "end_ts")
        .distinct()
    )
    per_run = events.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        *[F.max(F.col("stage") == s).alias(f"_has_{s}") for s in RUN_STAGES],
        *[
            F.max((F.col("stage") == s) & F.col("end_ts").isNull()).alias(f"_open_{s}")
            for s in RUN_STAGES
        ],
    )
    missing = F.array_compact(
        F.array(*[F.when(~F.coalesce(F.col(f"_has_{s}"), F.lit(False)), F.lit(s)) for s in RUN_STAGES])
    )
    open_ = F.array_compact(
        F.array(*[F.when(F.coalesce(F.col(f"_open_{s}"), F.lit(False)), F.lit(s)) for s in RUN_STAGES])
    )
    def listed(stages):
        return F.when(F.size(stages) > 0, F.concat_ws(",", stages))

    return per_run.select(
        "run_id",
        "n_events",
        listed(missing).alias("missing_stages"),
        listed(open_).alias("open_stages"),
    ).filter(F.col("missing_stages").isNotNull() | F.col("open_stages").isNotNull())
