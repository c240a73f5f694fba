"""Run-log jobs: benchmark result files to a typed run table, reports and stores.

The input table ``run_files`` holds one row per result file (``path``, ``content``,
``modified_at``), which is also what ``sources.files.json_scan_recursive`` returns for a
folder tree of JSON files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridgeline.operators.ranking import sorted_row_numbers
from ridgeline.operators.runs import (
    RUN_COLUMNS,
    json_files,
    parse_runs,
    throughput_gb_min,
    validate_run_files,
)
from ridgeline.schemas import RUN_MEASURES, RUNS
from ridgeline.session import ensure_checkpoint_dir, fresh_path, stored
from ridgeline.sinks.files import write_csv, write_csv_split, write_partitioned, write_runs_json
from ridgeline.sources.files import json_scan_recursive
from ridgeline.sources.tables import read_table


def run_files(spark: SparkSession, root: str) -> DataFrame:
    """The result files table."""
    return read_table(spark, root, "run_files")


def runs_parse(spark: SparkSession, root: str) -> DataFrame:
    """Valid run records of the result files as one typed run table."""
    return parse_runs(run_files(spark, root))


def runs_validate(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every JSON result file."""
    return validate_run_files(run_files(spark, root))


def run_files_volume(spark: SparkSession, root: str) -> DataFrame:
    """Count and total UTF-8 size of the JSON result files, in bytes and decimal GB."""
    files = json_files(run_files(spark, root))
    agg = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum(F.octet_length("content")), F.lit(0)).cast("bigint").alias("bytes"),
    )
    return agg.withColumn("volume_gb", F.col("bytes") / F.lit(1e9))


SORT_KEYS = ("dataset_group", "stack", "latency_total_s", "_file")


def sort_order() -> list:
    """Size group, stack, latency and file, ascending, missing values last."""
    return [F.asc_nulls_last(c) for c in SORT_KEYS]


def runs_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Valid runs numbered by size group, stack and latency (nulls last), then file."""
    runs = runs_parse(spark, root).select("_file", "dataset_group", "stack", "latency_total_s")
    numbered = sorted_row_numbers(runs, sort_order())
    return numbered.select("row_no", "_file", "dataset_group", "stack", "latency_total_s")


def runs_top_n(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The first ``n`` runs of the sorted run list, overall.

    A top-n sort keeps only ``n`` rows per task before merging, so nothing else moves.
    """
    runs = runs_parse(spark, root).select("_file", "dataset_group", "stack", "latency_total_s")
    top = runs.orderBy(*sort_order()).limit(n)
    w = Window.orderBy(*sort_order())
    return top.select(
        F.row_number().over(w).cast("bigint").alias("row_no"),
        "_file",
        "dataset_group",
        "stack",
        "latency_total_s",
    )


SUMMARY_COLUMNS = ["dataset_group", "stack", "dataset", *RUN_MEASURES, "_file"]


def summary_stats(runs: DataFrame) -> DataFrame:
    """Mean, min and max of every run measure per size group and stack (null stack out)."""
    aggs = []
    for m in RUN_MEASURES:
        aggs += [
            F.avg(m).alias(f"{m}_mean"),
            F.min(m).alias(f"{m}_min"),
            F.max(m).alias(f"{m}_max"),
        ]
    return runs.filter(F.col("stack").isNotNull()).groupBy("dataset_group", "stack").agg(*aggs)


def runs_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per size group and stack: mean, minimum and maximum of each run measure."""
    return summary_stats(runs_parse(spark, root))


def runs_sample_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Valid runs per size group and stack, with and without a latency."""
    runs = runs_parse(spark, root)
    return runs.groupBy("dataset_group", "stack").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count("latency_total_s").alias("n_with_latency"),
    )


def runs_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Throughput recomputed from volume and latency, beside the recorded value."""
    runs = runs_parse(spark, root)
    return runs.select(
        "_file",
        "stack",
        "dataset_group",
        throughput_gb_min(F.col("volume_gb_disk"), F.col("latency_total_s")).alias(
            "throughput_calc"
        ),
        F.col("throughput_gb_min").alias("throughput_reported"),
    )


class NoValidRunsError(RuntimeError):
    """No result file held a valid run record."""


def runs_report_job(runs: DataFrame, out: str) -> dict[str, str]:
    """Writes the run reports: ``summary_all`` (every run, sorted), ``summary_1gb`` and
    ``summary_10gb`` (split by size, group column kept, header-only when empty) and
    ``summary_stats``. Fails when there is no valid run. Returns report -> folder.
    """
    ensure_checkpoint_dir(runs.sparkSession)
    summary = runs.select(*SUMMARY_COLUMNS).checkpoint(eager=True)
    if summary.limit(1).count() == 0:
        raise NoValidRunsError("no valid run record found")
    order = sort_order()
    paths = {"summary_all": f"{out}/summary_all", "summary_stats": f"{out}/summary_stats"}
    write_csv(summary, paths["summary_all"], order)
    split = write_csv_split(summary, out, "dataset_group", ["1gb", "10gb"], sort_by=order)
    paths.update({f"summary_{k}": v for k, v in split.items()})
    write_csv(summary_stats(summary), paths["summary_stats"], ["dataset_group", "stack"])
    return paths


def runs_report_from_folder(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """The run reports straight from a folder tree of JSON result files."""
    return runs_report_job(parse_runs(json_scan_recursive(spark, folder)), out)


def runs_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole run-log job: writes the four CSV reports and returns the numbered summary."""
    out = fresh_path(spark, "runs_report")
    ensure_checkpoint_dir(spark)
    runs = runs_parse(spark, root).select(*SUMMARY_COLUMNS).checkpoint()  # parsed once for all reports
    runs_report_job(runs, out)
    numbered = sorted_row_numbers(runs, sort_order())
    return numbered.select("row_no", *SUMMARY_COLUMNS)


def runs_write_json(spark: SparkSession, root: str) -> DataFrame:
    """Valid runs stored as JSON, one folder per run id, and read back without loss."""
    out = fresh_path(spark, "runs_json")
    write_runs_json(runs_parse(spark, root), out)
    schema = RUNS + ", run_folder string"
    back = spark.read.schema(schema).json(out)
    return back.select("run_folder", *RUN_COLUMNS)


def runs_stamp(spark: SparkSession, root: str, stack: str | None = None) -> DataFrame:
    """Each valid run's measurements with a fresh run id, the current UTC time, stack and
    dataset labels and a success flag, as a new run record."""
    runs = runs_parse(spark, root)
    label = F.lit(stack) if stack is not None else F.col("stack")
    return runs.select(
        F.expr("uuid()").alias("run_id"),
        F.current_timestamp().alias("timestamp"),
        label.alias("stack"),
        "dataset",
        *RUN_MEASURES,
        F.lit(True).alias("ok"),
        F.col("_file").alias("source_file"),
    )


UPSERT_COLUMNS = [
    "run_id",
    "_file",
    "timestamp",
    "stack",
    "dataset",
    "dataset_group",
    "latency_total_s",
    "volume_gb_disk",
    "throughput_gb_min",
    "peak_rss_mb",
]


#: Folders of the run table; a merge rewrites only those that hold a changed run.
UPSERT_BUCKETS = 64


def upsert_latest(incoming: DataFrame, target: str) -> int:
    """Merges run rows (with ``modified_at``) into the standing table at ``target``: one row per
    run id, the latest ``modified_at`` winning and ties going to the ``_file`` that sorts last.

    Runs lie in folders by a hash of their id. Only folders in which a run is new or has changed
    are written, so merging the same rows again writes nothing. Returns their number.
    """
    spark, rest = incoming.sparkSession, UPSERT_COLUMNS[2:]
    bucket = F.pmod(F.xxhash64("run_id"), F.lit(UPSERT_BUCKETS)).cast("int").alias("bucket")
    rows = incoming.where("run_id is not null").select(*UPSERT_COLUMNS, "modified_at", bucket)
    current = read_upserted(spark, target, rows.schema)
    best = F.max(F.struct("modified_at", "_file", *rest)).alias("last")
    merged = rows.unionByName(current).groupBy("bucket", "run_id").agg(best)
    merged = stored(merged.select("run_id", "last._file", *[f"last.{c}" for c in rest], "last.modified_at", "bucket"), "runs")
    changed = [r.bucket for r in merged.exceptAll(current).select("bucket").distinct().collect()]
    if changed:
        rows = merged.where(F.col("bucket").isin(changed))
        write_partitioned(rows, target, ["bucket"], dynamic=True, layout="cluster")
    return len(changed)


def read_upserted(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The run table at ``target``; empty before the first merge."""
    try:
        return spark.read.schema(schema).parquet(target)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def runs_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current-run table after merging all parsed runs twice (the rerun writes nothing)."""
    target = fresh_path(spark, "runs_current")
    runs = stored(parse_runs(run_files(spark, root), keep=("modified_at",)), "parsed-runs")
    for _ in range(2):
        upsert_latest(runs, target)
    schema = runs.select(*UPSERT_COLUMNS, F.lit(0).alias("bucket")).schema
    return read_upserted(spark, target, schema).select(*UPSERT_COLUMNS)


MONITOR = (
    "month string, dataset_group string, stack string, n_month bigint, n_total bigint, "
    "p95 double, p99 double, sketch binary"
)
#: Size of the quantile sketches: ranks are off by less than half a percent.
SKETCH_SIZE = 1000


def add_latency_month(runs: DataFrame, month: str, store: str) -> None:
    """Brings the latency quantiles at ``store`` up to date with the runs of one month.

    ``runs`` are that month's run records. Each size group and stack has a sketch of its
    latencies so far; the month's own sketch is merged into it, and no earlier run is read.
    Adding a month again replaces its rows; months have to be added in order.
    """
    spark = runs.sparkSession
    finite = F.abs("latency_total_s") < float("inf")
    new = runs.where(F.col("stack").isNotNull() & finite).groupBy("dataset_group", "stack").agg(
        F.count(F.lit(1)).alias("n_month"), F.kll_sketch_agg_double("latency_total_s", F.lit(SKETCH_SIZE)).alias("new")
    )
    before = read_latency_months(spark, store).where(F.col("month") < month).groupBy("dataset_group", "stack")
    before = before.agg(F.max_by(F.struct("n_total", "sketch"), "month").alias("before"))
    merged = F.when(F.col("before").isNull(), F.col("new")).otherwise(F.kll_sketch_merge_double("before.sketch", "new"))
    quantile = {p: F.kll_sketch_get_quantile_double("sketch", F.lit(p)) for p in (0.95, 0.99)}
    state = new.join(before, ["dataset_group", "stack"], "left").withColumn("sketch", merged)
    state = state.select(
        "dataset_group",
        "stack",
        "n_month",
        (F.col("n_month") + F.coalesce("before.n_total", F.lit(0))).alias("n_total"),
        quantile[0.95].alias("p95"),
        quantile[0.99].alias("p99"),
        "sketch",
    )
    # a month's folder is replaced as a whole once its new rows are complete
    stored(state, "latency-month").coalesce(1).write.mode("overwrite").parquet(f"{store}/month={month}")


def read_latency_months(spark: SparkSession, store: str) -> DataFrame:
    """The latency quantiles after each month, with the sketches they come from."""
    try:
        months = spark.read.schema(MONITOR).parquet(store)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], MONITOR)
        raise
    return months.select("month", *[c for c in months.columns if c != "month"])


def runs_latency_monitor(spark: SparkSession, root: str) -> DataFrame:
    """95th and 99th percentile of latency per size group and stack after each month, updated
    month by month with the result files last changed in it (UTC)."""
    store = fresh_path(spark, "latency_months")
    files = run_files(spark, root)
    month = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("modified_at").cast("timestamp_ntz")), "yyyy-MM")
    for row in files.select(month.alias("month")).distinct().orderBy("month").collect():
        add_latency_month(parse_runs(files.where(month == row.month)), row.month, store)
    return read_latency_months(spark, store).drop("sketch")
