"""Records of job runs: what a run read and wrote, how long it took and how fast it was."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.runs import STAGES, round_metric, throughput_gb_min
from ridgeline.sinks.files import write_runs_json
from ridgeline.sources.processes import peak_memory

RUN_RECORDS = (
    "dataset string, run_id string, timestamp timestamp, stack string, raw_rows bigint, "
    "clean_rows bigint, output_rows bigint, volume_gb_disk double, latency_total_s double, "
    "throughput_gb_min double, ok boolean"
)


def record_run(
    spark: SparkSession,
    store: str,
    dataset: str,
    volume_gb: float,
    job: Callable[[], Mapping[str, float]],
    more: Callable[[], Mapping[str, object]] = dict,
) -> str:
    """Runs ``job`` and then adds its record to ``store``: one JSON object in a folder named
    after the run's new id, which is returned.

    ``job`` writes its output and returns its ``raw_rows``, ``clean_rows`` and ``daily_rows``, and
    the seconds of its stages (``t_ingest_s`` and so on) if it has measured them. ``more`` is
    called after the run's time has been taken and returns further fields of the record. A
    run that fails leaves no record, and earlier records are never touched. The stored records
    are valid run records, so the run reports can read them.
    """
    peak_memory(spark, restart=True)
    began = time.monotonic()
    found = job()
    seconds = F.lit(time.monotonic() - began)
    peak = peak_memory(spark) / 2**20
    run_id = str(uuid.uuid4())
    stages = [f"t_{stage}_s" for stage in STAGES if f"t_{stage}_s" in found]
    record = spark.range(1).select(
        F.lit(dataset).alias("dataset"),
        F.lit(run_id).alias("run_id"),
        F.current_timestamp().alias("timestamp"),
        F.lit("spark").alias("stack"),
        F.lit(found["raw_rows"]).cast("bigint").alias("raw_rows"),
        F.lit(found["clean_rows"]).cast("bigint").alias("clean_rows"),
        F.lit(found["daily_rows"]).cast("bigint").alias("output_rows"),
        round_metric(F.lit(volume_gb)).alias("volume_gb_disk"),
        *[round_metric(F.lit(found[stage])).alias(stage) for stage in stages],
        round_metric(seconds).alias("latency_total_s"),
        round_metric(throughput_gb_min(F.lit(volume_gb), seconds)).alias("throughput_gb_min"),
        round_metric(F.lit(peak)).alias("peak_rss_mb"),
        F.lit(True).alias("ok"),
        *[F.lit(value).alias(name) for name, value in more().items()],
    )
    write_runs_json(record, store)
    return run_id


def read_run_records(spark: SparkSession, store: str, schema: str = RUN_RECORDS) -> DataFrame:
    """All records that ``record_run`` has added to ``store``, with the fields of ``schema``."""
    return spark.read.schema(schema).json(store).drop("run_folder")
