"""Streaming versions of the daily jobs, fed by files that keep arriving in a folder.

Every job reads new files with the file source (``maxFilesPerTrigger`` bounds a batch),
applies the same cleaning and aggregation as the batch job, and keeps its progress and
state in ``checkpoint``. No watermark is set: a late row updates its day, and no key is
ever closed. Running state is the aggregate per key (a day, a run) and, where the job
de-duplicates, the set of ids seen so far; both are hash-partitioned across tasks by the
state store. For very large id sets use the RocksDB state store provider.

``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` to process what is there and stop, or
``{"processingTime": "1 minute"}``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.operators.cleaning import clean_reviews, clean_trips
from ridgeline.operators.kpis import reviews_daily, trips_daily
from ridgeline.operators.runs import parse_runs, stage_latency, validate_run_files
from ridgeline.schemas import REVIEWS_DAILY, REVIEWS_RAW, RUN_FILES, RUNS, STAGE_EVENTS, TRIPS_DAILY, TRIPS_RAW
from ridgeline.streaming.changelog import ChangelogWriter, compact, read_all, read_latest

TRIP_DAILY_COLUMNS = ["day", "trips", "avg_distance", "revenue", "y", "m"]
REVIEW_DAILY_COLUMNS = ["day", "category", "n_reviews", "avg_rating", "p_verified", "y", "m"]
STAGE_LATENCY = (
    "run_id string, t_ingest_s double, t_clean_s double, t_agg_s double, t_export_s double, "
    "latency_total_s double, n_events bigint"
)


def _source(
    spark: SparkSession, path: str, schema: str, fmt: str, files_per_batch: int, **options
) -> DataFrame:
    reader = (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def _start(df: DataFrame, sink, checkpoint: str, mode: str, trigger: dict | None, name: str):
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_trips_daily(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_batch: int = 1,
    trigger: dict | None = None,
    **options,
) -> StreamingQuery:
    """Daily trip KPIs kept current in ``out`` while raw trip files arrive in ``source``."""
    raw = _source(spark, source, TRIPS_RAW, fmt, files_per_batch, **options)
    daily = trips_daily(clean_trips(raw)).select(*TRIP_DAILY_COLUMNS)
    return _start(daily, ChangelogWriter(out), checkpoint, "update", trigger, "trips_daily")


def read_trips_daily(spark: SparkSession, out: str) -> DataFrame:
    """The current daily trip KPI table of ``start_trips_daily``."""
    return read_latest(spark, out, TRIPS_DAILY, ["day"]).select(*TRIP_DAILY_COLUMNS)


def compact_trips_daily(spark: SparkSession, out: str) -> DataFrame:
    """Stores the current daily trip KPI table once, so that readers need no earlier batch, and
    returns the stored rows."""
    snapshot = compact(spark, out, TRIPS_DAILY, ["day"])
    return spark.read.schema(TRIPS_DAILY).parquet(snapshot).select(*TRIP_DAILY_COLUMNS)


def start_reviews_daily_dedup(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_batch: int = 1,
    trigger: dict | None = None,
    **options,
) -> StreamingQuery:
    """Daily review KPIs per category, each review id counted once across all batches,
    kept current in ``out`` while review files (re-deliveries included) arrive."""
    raw = _source(spark, source, REVIEWS_RAW, fmt, files_per_batch, **options)
    unique = clean_reviews(raw).dropDuplicates(["review_id"])
    daily = reviews_daily(unique).select(*REVIEW_DAILY_COLUMNS)
    return _start(daily, ChangelogWriter(out), checkpoint, "update", trigger, "reviews_daily")


def read_reviews_daily(spark: SparkSession, out: str) -> DataFrame:
    """The current daily review KPI table of ``start_reviews_daily_dedup``."""
    return read_latest(spark, out, REVIEWS_DAILY, ["day", "category"]).select(
        *REVIEW_DAILY_COLUMNS
    )


def start_stage_latency(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_batch: int = 1,
    trigger: dict | None = None,
    **options,
) -> StreamingQuery:
    """Per-run stage latencies kept current while stage events arrive; repeated events
    (same ``event_id``) count once, late events still update their run."""
    events = _source(spark, source, STAGE_EVENTS, fmt, files_per_batch, **options)
    latency = stage_latency(events)
    return _start(latency, ChangelogWriter(out), checkpoint, "update", trigger, "stage_latency")


def read_stage_latency(spark: SparkSession, out: str) -> DataFrame:
    """The current per-run latency table of ``start_stage_latency``."""
    return read_latest(spark, out, STAGE_LATENCY, ["run_id"])


class _RunIngest:
    """Writes each batch's valid runs and its rejected files to two batch tables."""

    def __init__(self, runs_out: str, quarantine_out: str):
        self.runs = ChangelogWriter(runs_out)
        self.quarantine = ChangelogWriter(quarantine_out)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.runs(parse_runs(batch), batch_id)
            verdicts = validate_run_files(batch).filter(F.col("verdict") != "valid")
            self.quarantine(verdicts, batch_id)
        finally:
            batch.unpersist()


def start_run_ingest(
    spark: SparkSession,
    source: str,
    runs_out: str,
    quarantine_out: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_batch: int = 1,
    trigger: dict | None = None,
    **options,
) -> StreamingQuery:
    """Appends the valid runs of newly arrived result-file rows to ``runs_out`` and the
    rejected JSON files with their verdict to ``quarantine_out``; each file once."""
    files = _source(spark, source, RUN_FILES, fmt, files_per_batch, **options)
    sink = _RunIngest(runs_out, quarantine_out)
    return _start(files, sink, checkpoint, "append", trigger, "run_ingest")


def read_ingested_runs(spark: SparkSession, runs_out: str) -> DataFrame:
    """All runs appended by ``start_run_ingest``."""
    return read_all(spark, runs_out, RUNS)


def read_run_quarantine(spark: SparkSession, quarantine_out: str) -> DataFrame:
    """All rejected result files of ``start_run_ingest`` with their verdicts."""
    return read_all(spark, quarantine_out, "_file string, verdict string")
