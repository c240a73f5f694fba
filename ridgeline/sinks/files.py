"""Sinks: partitioned Parquet, single-file exports, CSV reports and JSON run records.

Writers run on the executors; nothing passes through the driver. Partitioned writes first
cluster rows by the partition keys, so each task writes few files per partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.sinks.lines import partition_folder, write_lines


# Upper bound on writer tasks for the clustered layout: KPI tables have at most a few
# hundred partition folders, and more tasks than folders would only be empty tasks.
CLUSTER_WRITE_TASKS = 256

# A header row, and text as it is: Spark would trim blanks at both ends.
CSV_REPORT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = ("y", "m"),
    mode: str = "overwrite",
    sort_by: Sequence[str] = (),
    dynamic: bool = False,
    layout: str = "rebalance",
) -> None:
    """Snappy Parquet partitioned by ``by``.

    ``layout`` decides how rows reach the writer tasks:

    - ``"rebalance"`` (row-level tables): rows are clustered by the partition keys and
      adaptive execution splits a large partition value (a busy month) into several
      advisory-size files written by several tasks, and merges small ones;
    - ``"cluster"`` (aggregated results): each partition value goes to one task, hashed
      over a fixed number of tasks, so the few rows of a KPI table give one file per
      partition folder and the folders are written in parallel.

    ``overwrite`` replaces the whole dataset; with ``dynamic`` it replaces only the
    partitions present in ``df``, so month-by-month runs and backfills leave other
    months alone. ``errorifexists`` refuses to touch an existing dataset.
    """
    by = list(by)
    if layout == "cluster":
        tasks = min(df.sparkSession.sparkContext.defaultParallelism, CLUSTER_WRITE_TASKS)
        out = df.repartition(tasks, *by)
    else:
        out = df.hint("rebalance", *by)
    out = out.sortWithinPartitions(*by, *sort_by)
    writer = out.write.mode(mode).option("compression", "snappy").partitionBy(*by)
    # named in both cases, so that a session's own default never decides what is replaced
    writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(path)


def write_single(df: DataFrame, path: str, sort_by: Sequence[str] = ("day",)) -> None:
    """Exactly one Parquet data file, rows sorted by ``sort_by``.

    Meant for aggregated results (a row per day), which fit one task.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*sort_by)
        .write.mode("overwrite")
        .option("compression", "snappy")
        .parquet(path)
    )


def write_csv(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> None:
    """A CSV report: one file with one header row, rows in ``sort_by`` order.

    The rows are sorted with a range-partitioned sort and the sorted partitions are then
    concatenated in order into one file. Meant for reports (a row per run or per group),
    not for row-level tables.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    out.coalesce(1).write.mode("overwrite").options(**CSV_REPORT).csv(path)


def write_csv_split(
    df: DataFrame,
    root: str,
    by: str,
    values: Iterable[str],
    name: str = "summary_{value}",
    sort_by: Sequence[str] = (),
) -> dict[str, str]:
    """One CSV report per value of ``by``, keeping the ``by`` column.

    A value without rows still gets a header-only file. Returns value -> path.
    """
    paths = {}
    for value in values:
        path = f"{root.rstrip('/')}/{name.format(value=value)}"
        part = df.filter(F.col(by) == value)
        out = part.orderBy(*sort_by) if sort_by else part
        out.coalesce(1).write.mode("overwrite").options(**CSV_REPORT).csv(path)
        paths[value] = path
    return paths


def write_runs_json(runs: DataFrame, root: str, folder_column: str = "run_folder") -> None:
    """Appends run records as JSON lines, one folder per run id, null fields kept.

    Appending never rewrites earlier files, so a second write adds records.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    folder = partition_folder(folder_column, F.col("run_id"))
    path = F.concat(folder, F.lit(f"/part-{uuid.uuid4().hex}.json"))
    write_lines(runs.select(path.alias("path"), F.to_json(F.struct(*runs.columns), options).alias("line")), root)


def write_by_category(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Daily review KPIs as Parquet partitioned by ``y``, ``m`` and ``category``.

    A partition folder cannot tell empty text from null, so empty text is stored as ``=``
    and text of nothing but ``=`` gets one more; ``category_of_folder`` undoes that.
    """
    name = F.when(F.col("category").rlike("^=*$"), F.concat("category", F.lit("="))).otherwise(F.col("category"))
    df = df.withColumn("category", name)
    write_partitioned(df, path, ("y", "m", "category"), mode=mode, sort_by=("day",), layout="cluster")


def category_of_folder(name: str = "category") -> Column:
    """The category text that ``write_by_category`` stored under a folder name."""
    return F.when(F.col(name).rlike("^=+$"), F.expr(f"substr({name}, 2)")).otherwise(F.col(name))
