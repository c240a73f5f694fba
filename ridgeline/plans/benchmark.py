"""Benchmark of the trip job: repeated runs over several inputs, timed stage by stage."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.cleaning import trip_typed_columns, trips_keep
from ridgeline.operators.kpis import trips_daily
from ridgeline.operators.reconcile import reconcile
from ridgeline.plans.reconciliation import TOLERANCE
from ridgeline.plans.records import read_run_records, record_run
from ridgeline.plans.runs import runs_report_from_folder
from ridgeline.plans.trips import DAILY_COLUMNS, read_daily
from ridgeline.sinks.files import write_partitioned

CAMPAIGN_RECORDS = (
    "dataset string, repetition int, run_id string, timestamp timestamp, stack string, "
    "raw_rows bigint, clean_rows bigint, output_rows bigint, agrees boolean, "
    "volume_gb_disk double, t_ingest_s double, t_clean_s double, t_agg_s double, "
    "t_export_s double, latency_total_s double, throughput_gb_min double, peak_rss_mb double, "
    "ok boolean"
)


@dataclass(frozen=True)
class BenchmarkInput:
    """Raw trips of one data size: how to read them, and the size of their files."""

    read: Callable[[], DataFrame]
    volume_gb: float


def trips_etl_staged(read: Callable[[], DataFrame], out: str) -> dict[str, float]:
    """The trip job with its stages one after the other: row counts and seconds of each stage.

    The output is that of ``trips_etl``, which does all stages in one pass and is faster. Here the
    result of each stage is kept on the executors until the next one has read it, so that
    the time of every stage can be told. Only the columns that the KPIs need are kept; what is
    lost with an executor is computed again.
    """
    found: dict[str, float] = {}
    kept: list[DataFrame] = []

    @contextmanager
    def timed(stage: str) -> Iterator[None]:
        began = time.monotonic()
        yield
        found[f"t_{stage}_s"] = time.monotonic() - began

    def keep(rows: DataFrame) -> DataFrame:
        kept.append(rows.persist())
        return kept[-1]

    typed = trip_typed_columns()
    try:
        with timed("ingest"):
            raw = keep(read().select("tpep_pickup_datetime", "trip_distance", "total_amount"))
            found["raw_rows"] = raw.count()
        with timed("clean"):
            # kept before the filter: Spark would parse each field once to filter and once more to return it
            trips = keep(raw.select(*[typed[c].alias(c) for c in ("pickup_ts", "trip_distance", "total_amount")]))
            clean = trips.where(trips_keep(F.col("pickup_ts"), F.col("total_amount")))
            found["clean_rows"] = clean.count()
        with timed("agg"):
            daily = keep(trips_daily(clean).select(*DAILY_COLUMNS))
            found["daily_rows"] = daily.count()
        with timed("export"):
            write_partitioned(daily, out, ("y", "m"), sort_by=("day",), layout="cluster")
    finally:
        for rows in kept:
            rows.unpersist()
    return found


def trips_campaign(
    spark: SparkSession, inputs: Mapping[str, BenchmarkInput], out: str, repetitions: int = 3
) -> DataFrame:
    """Runs the trip job ``repetitions`` times on each input and returns one record per run.

    Every other repetition takes the inputs in reverse order, so that no input always finds the
    machines as the other has left them. Below ``out`` are the daily KPIs of every run, the
    ``records`` and the run ``reports`` over them. ``agrees`` tells whether a run's KPIs equal
    those of the first repetition, day by day.
    """

    def run(dataset: str, repetition: int) -> None:
        first, daily = (f"{out}/daily/{dataset}/{n}" for n in (1, repetition))
        record_run(
            spark,
            f"{out}/records",
            dataset,
            inputs[dataset].volume_gb,
            lambda: trips_etl_staged(inputs[dataset].read, daily),
            lambda: {"repetition": repetition, "agrees": same_days(read_daily(spark, first), read_daily(spark, daily))},
        )

    for repetition in range(1, repetitions + 1):
        for dataset in list(inputs)[:: 1 if repetition % 2 else -1]:
            run(dataset, repetition)
    runs_report_from_folder(spark, f"{out}/records", f"{out}/reports")
    return read_run_records(spark, f"{out}/records", CAMPAIGN_RECORDS)


def same_days(left: DataFrame, right: DataFrame) -> bool:
    """Whether two tables of daily trip KPIs have the same days with matching values."""
    days = reconcile(left, right, ["day"], ["trips"], ["avg_distance", "revenue"], TOLERANCE)
    return days.where("status <> 'match'").isEmpty()
