"""Taxi-trip jobs and reports over a folder of tables (``trips``, ``zone_lookup``).

Each public function takes the session and the folder holding the tables and returns a
DataFrame. The batch job ``trips_etl`` is the production path: raw CSV rows in, daily KPI
Parquet out, in one pass over the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridgeline.functions.parse import (
    day_bucket,
    exact_avg,
    exact_sum,
    merged_sum,
    month_text,
    partial_sum,
    path_segment,
    wall_clock_seconds,
    year_text,
)
from ridgeline.operators.cleaning import (
    clean_trips,
    trip_drop_reason,
    trip_typed_columns,
    trips_keep,
    trips_typed,
)
from ridgeline.operators.enrich import ZONE_SIDES, enrich_zones, lookup_join
from ridgeline.operators.inference import infer_types, strict_trips, with_sampled_types
from ridgeline.operators.kpis import trips_daily, trips_monthly, with_year_month
from ridgeline.operators.quantiles import approx_quantiles, exact_quantiles
from ridgeline.schemas import TRIP_RAW_COLUMNS, TRIPS_DAILY
from ridgeline.session import fresh_path, stored
from ridgeline.sinks.files import write_partitioned, write_single
from ridgeline.sinks.versions import current_version, publish
from ridgeline.sources.files import csv_scan_multi, with_relative_path
from ridgeline.sources.layouts import csv_scan_layouts
from ridgeline.sources.tables import read_table

DAILY_COLUMNS = ["day", "trips", "avg_distance", "revenue", "y", "m"]

# Characters that the CSV parser reads at once. It makes a buffer for every file, by default of a
# million characters, which costs more than parsing a small file of short lines.
LINE_BUFFER = 1 << 16


def raw_trips(spark: SparkSession, root: str) -> DataFrame:
    """The raw trip rows, every field as text."""
    return read_table(spark, root, "trips")


def zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup table."""
    return read_table(spark, root, "zone_lookup")


# --- the batch job -------------------------------------------------------------------


@dataclass
class EtlCounts:
    """Row counts recorded while the job writes: raw input, clean rows, output rows."""

    raw_rows: int
    clean_rows: int
    daily_rows: int


def trips_etl(raw: DataFrame, out: str, mode: str = "overwrite") -> EtlCounts:
    """Raw trip text to daily KPI Parquet partitioned by ``y`` and ``m``.

    Typing, cleaning, aggregation and the write form one job over one scan of the input;
    the three row counts are observed during that same job instead of extra scans.
    ``overwrite`` replaces any earlier output, so a rerun after a stop leaves the same
    rows.
    """
    seen_raw = Observation("raw")
    seen_clean = Observation("clean")
    seen_daily = Observation("daily")
    raw = raw.observe(seen_raw, F.count(F.lit(1)).alias("rows"))
    clean = clean_trips(raw).observe(seen_clean, F.count(F.lit(1)).alias("rows"))
    daily = trips_daily(clean).select(*DAILY_COLUMNS)
    daily = daily.observe(seen_daily, F.count(F.lit(1)).alias("rows"))
    write_partitioned(daily, out, ("y", "m"), mode=mode, sort_by=("day",), layout="cluster")
    return EtlCounts(
        raw_rows=seen_raw.get["rows"],
        clean_rows=seen_clean.get["rows"],
        daily_rows=seen_daily.get["rows"],
    )


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """Daily KPI Parquet read back with ``y`` and ``m`` kept as text."""
    return spark.read.schema(TRIPS_DAILY).parquet(path).select(*DAILY_COLUMNS)


def trips_daily_etl(spark: SparkSession, root: str) -> DataFrame:
    """Whole trip job over the raw trips table: clean, aggregate per day, write, read back."""
    out = fresh_path(spark, "trips_daily")
    trips_etl(raw_trips(spark, root), out)
    return read_daily(spark, out)


# --- clean rows and dropped rows -----------------------------------------------------


def trips_clean(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned trip rows."""
    return clean_trips(raw_trips(spark, root))


def split_clean_and_quarantine(raw: DataFrame, out: str) -> StructType:
    """Writes clean rows and quarantined rows beside each other in one pass.

    Every raw row is typed once and tagged with its outcome; one partitioned write puts
    clean rows under ``outcome=clean`` (typed columns, prefixed ``clean_``) and dropped
    rows under ``outcome=quarantine`` (raw text and reason). Returns the schema to read
    ``out`` with; filter ``outcome`` to read one folder, which may be missing if empty.
    """
    typed = trip_typed_columns()
    tagged = raw.select(
        "*",
        trip_drop_reason(raw).alias("reason"),
        *[expr.alias(f"clean_{name}") for name, expr in typed.items()],
    )
    kept = F.col("reason").isNull()
    rows = tagged.select(
        *[F.when(~kept, F.col(c)).alias(c) for c in TRIP_RAW_COLUMNS],
        "source_file",
        "reason",
        *[F.when(kept, F.col(f"clean_{n}")).alias(f"clean_{n}") for n in typed],
        F.when(kept, "clean").otherwise("quarantine").alias("outcome"),
    )
    rows.write.mode("overwrite").partitionBy("outcome").parquet(out)
    return rows.schema


def trips_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw trip rows that cleaning drops, with the first failed rule, written beside the
    clean rows and read back."""
    out = fresh_path(spark, "trips_split")
    schema = split_clean_and_quarantine(raw_trips(spark, root), out)
    dropped = spark.read.schema(schema).parquet(out).where("outcome = 'quarantine'")
    return dropped.select(*TRIP_RAW_COLUMNS, "source_file", "reason")


def trips_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file: rows, rows dropped by each rule (first failing rule only), clean rows."""
    raw = raw_trips(spark, root)
    tagged = raw.select("source_file", trip_drop_reason(raw).alias("reason"))
    return tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("reason") == "bad_pickup").alias("bad_pickup"),
        F.count_if(F.col("reason") == "bad_amount").alias("bad_amount"),
        F.count_if(F.col("reason") == "negative_amount").alias("negative_amount"),
        F.count_if(F.col("reason").isNull()).alias("clean_rows"),
    )


def trips_stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw, clean and daily stages, from one scan of the raw rows."""
    typed = trips_typed(raw_trips(spark, root))
    keep = trips_keep(F.col("pickup_ts"), F.col("total_amount"))
    return typed.select(keep.alias("keep"), F.to_date("pickup_ts").alias("d")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("keep").alias("clean_rows"),
        F.count_distinct(F.when(F.col("keep"), F.col("d"))).alias("daily_rows"),
    )


def trips_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows delivered more than once (all columns compared, null equal to null).

    Nearly all rows are different, and tasks would hold each of them whole to count its copies. So
    hashes are counted first, and only rows whose hash repeats are compared.
    """
    cols = [*TRIP_RAW_COLUMNS, "source_file"]
    raw = raw_trips(spark, root).withColumn("_hash", F.xxhash64(*cols))
    repeated = raw.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    return (
        raw.join(stored(repeated, "repeated-hashes"), "_hash", "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


# --- daily, monthly and per-file KPIs ------------------------------------------------


def trips_daily_single_file(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs exported as exactly one Parquet file sorted by day, read back."""
    out = fresh_path(spark, "trips_daily_single")
    daily = trips_daily(trips_clean(spark, root)).select(*DAILY_COLUMNS)
    write_single(daily, out, ("day",))
    return spark.read.schema(TRIPS_DAILY).parquet(out)


def trips_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs by pick-up year and month, with active days."""
    return trips_monthly(trips_clean(spark, root))


def trips_daily_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs per service (the first folder of the source file)."""
    clean = trips_clean(spark, root).withColumn(
        "service", F.substring_index("source_file", "/", 1)
    )
    return trips_daily(clean, by=["service"]).select("service", *DAILY_COLUMNS)


def trips_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: clean rows, rows picked up outside the file's month, pick-up range."""
    clean = trips_clean(spark, root)
    file_month = F.concat_ws(
        "-", path_segment("source_file", 2), path_segment("source_file", 3)
    )
    pickup_month = F.date_format("pickup_ts", "yyyy-MM")
    return clean.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(~pickup_month.eqNullSafe(file_month)).alias("off_month_rows"),
        F.min("pickup_ts").alias("earliest_pickup"),
        F.max("pickup_ts").alias("latest_pickup"),
    )


def trips_zone_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and mean distance per (pick-up, drop-off) location pair.

    Partial aggregation runs before the shuffle, so a hot pick-up location sends one row
    per task and pair, not its raw rows.
    """
    clean = trips_clean(spark, root)
    return clean.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_avg("trip_distance").alias("avg_distance"),
    )


def trips_top_pickup_zones_daily(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """The ``top`` busiest pick-up locations of each day, ties to the smaller id.

    Trips are first aggregated per (day, location), so the ranking window sees at most one
    row per location and day.
    """
    clean = trips_clean(spark, root).filter(F.col("PULocationID").isNotNull())
    per_loc = clean.groupBy(day_bucket("pickup_ts").alias("day"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue")
    )
    w = Window.partitionBy("day").orderBy(F.desc("trips"), F.asc("PULocationID"))
    ranked = per_loc.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select(
        "day", F.col("rank").cast("int"), "PULocationID", "trips", "revenue"
    )


def trips_revenue_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue over the seven calendar days ending on each trip day.

    Each daily row is sent to the seven days it counts towards and summed there: a plain
    aggregation, with no window over the whole table and no self-join.
    """
    clean = trips_clean(spark, root)
    daily = clean.groupBy(F.to_date("pickup_ts").alias("d")).agg(
        F.count(F.lit(1)).alias("trips"), partial_sum("total_amount").alias("revenue")
    )
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k"), "d", "trips", "revenue"
    ).select(F.date_add("d", F.col("k")).alias("target"), "k", "trips", "revenue")
    rolled = spread.groupBy("target").agg(
        F.sum("trips").alias("trips_7d"),
        merged_sum("revenue").alias("revenue_7d"),
        F.count(F.lit(1)).cast("int").alias("days_7d"),
        F.max(F.col("k") == 0).alias("present"),
    )
    return rolled.filter("present").select(
        F.col("target").cast("timestamp_ntz").alias("day"), "trips_7d", "revenue_7d", "days_7d"
    )


# --- durations -----------------------------------------------------------------------


def _durations(spark: SparkSession, root: str) -> DataFrame:
    """Wall-clock trip durations in minutes, keyed by pick-up year and month."""
    clean = trips_clean(spark, root).filter(
        F.col("dropoff_ts").isNotNull() & (F.col("dropoff_ts") >= F.col("pickup_ts"))
    )
    seconds = wall_clock_seconds("dropoff_ts") - wall_clock_seconds("pickup_ts")
    return clean.select(
        year_text("pickup_ts").alias("y"),
        month_text("pickup_ts").alias("m"),
        (seconds / F.lit(60.0)).alias("duration_min"),
    )


def trips_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 95th and 99th percentile of trip duration in minutes per pick-up month."""
    return exact_quantiles(
        _durations(spark, root),
        ["y", "m"],
        "duration_min",
        {"p50": 0.5, "p95": 0.95, "p99": 0.99},
    )


def trips_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 95th and 99th percentile of trip duration per month, in one pass."""
    return approx_quantiles(
        _durations(spark, root), ["y", "m"], "duration_min", {"p95": 0.95, "p99": 0.99}
    )


# --- zones ---------------------------------------------------------------------------

ENRICHED_COLUMNS = [
    "pickup_ts",
    "dropoff_ts",
    "trip_distance",
    "total_amount",
    "PULocationID",
    "DOLocationID",
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
]


def trips_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips with pick-up and drop-off borough and zone (all clean columns kept)."""
    return enrich_zones(trips_clean(spark, root), zones(spark, root))


def trips_enrich_zones(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips with borough and zone of both ends; the row count never changes."""
    return trips_enriched(spark, root).select(*ENRICHED_COLUMNS)


def trips_zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips and how many of them find no pick-up or no drop-off zone.

    A matched lookup row counts as found even when its zone text is null.
    """
    hits = zones(spark, root).select("LocationID", F.lit(True).alias("Borough"), F.lit(True).alias("Zone"))
    enriched = enrich_zones(trips_clean(spark, root), hits)
    return enriched.agg(
        F.count(F.lit(1)).alias("clean_trips"),
        F.count_if(F.col("pickup_borough").isNull()).alias("no_pickup_zone"),
        F.count_if(F.col("dropoff_borough").isNull()).alias("no_dropoff_zone"),
    )


def trips_daily_by_pickup_borough(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs per pick-up borough; unmatched trips form the null-borough group."""
    enriched = enrich_zones(trips_clean(spark, root), zones(spark, root), sides=("pickup",))
    daily = trips_daily(enriched, by=["pickup_borough"])
    return daily.select("day", "pickup_borough", "trips", "avg_distance", "revenue")


def trips_silver(raw: DataFrame, zone_lookup: DataFrame, out: str) -> None:
    """Writes clean, zone-enriched trips as Parquet partitioned by pick-up ``y`` and ``m``.

    Fails before writing anything when the lookup repeats a LocationID.
    """
    enriched = enrich_zones(clean_trips(raw), zone_lookup)
    silver = with_year_month(enriched, "pickup_ts")
    write_partitioned(silver, out, ("y", "m"))


def trips_silver_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The silver table of clean, enriched trips, written partitioned and read back."""
    out = fresh_path(spark, "trips_silver")
    trips_silver(raw_trips(spark, root), zones(spark, root), out)
    return spark.read.option("basePath", out).schema(SILVER_SCHEMA).parquet(out)


SILVER_SCHEMA = (
    "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, trip_distance double, "
    "total_amount double, PULocationID int, DOLocationID int, source_file string, "
    "pickup_borough string, pickup_zone string, dropoff_borough string, dropoff_zone string, "
    "y string, m string"
)


def trips_etl_enriched(raw: DataFrame, out: str, zone_lookup: DataFrame | None = None) -> str:
    """The trip job with the zone join: clean trips with their zones under ``trips`` and daily
    KPIs under ``daily``, both partitioned by ``y`` and ``m``, as a new version of ``out``.

    The KPIs also count each day's trips that find no pick-up or drop-off zone. Without a
    lookup, clean trips are written as they are and those two counts are left out. The raw rows
    are read once; the KPIs come from the columns they need of the written trips. Readers keep
    the earlier version if the run fails, as it does when the lookup repeats a LocationID.
    Returns the folder of the new version.
    """

    def write(version: str) -> None:
        trips = clean_trips(raw)
        if zone_lookup is not None:
            trips = enrich_zones(trips, zone_lookup)
        trips = with_year_month(trips, "pickup_ts")
        write_partitioned(trips, f"{version}/trips")
        trips = raw.sparkSession.read.schema(trips.schema).parquet(f"{version}/trips")
        missing = []
        if zone_lookup is not None:
            known = zone_lookup.select("LocationID", F.lit(True).alias("known"))
            for side, key in ZONE_SIDES.items():
                trips = lookup_join(trips, known, key, "LocationID", {"known": f"{side}_known"})
                missing.append(F.count_if(F.col(f"{side}_known").isNull()).alias(f"no_{side}_zone"))
        daily = trips_daily(trips.drop("y", "m"), more=missing)
        write_partitioned(daily, f"{version}/daily", sort_by=("day",), layout="cluster")

    return publish(raw.sparkSession, out, write)


def trips_etl_with_zones(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs of the trip job with the zone join, with the trips that find no zone."""
    out = fresh_path(spark, "trips_with_zones")
    trips_etl_enriched(raw_trips(spark, root), out, zones(spark, root))
    daily = spark.read.schema(f"{TRIPS_DAILY}, no_pickup_zone bigint, no_dropoff_zone bigint")
    daily = daily.parquet(f"{current_version(spark, out)}/daily")
    return daily.select(*DAILY_COLUMNS[:4], "no_pickup_zone", "no_dropoff_zone", "y", "m")


# --- the job over raw CSV files ------------------------------------------------------


def read_trip_files(
    spark: SparkSession, paths, root: str | None = None, recursive: bool = False
) -> DataFrame:
    """Raw trip CSV files of the given folders as text, with ``source_file``.

    Fails on a missing folder and on files whose header is not the trip header.
    ``source_file`` is the file path relative to ``root`` (the full path without it).
    ``recursive`` reads the CSV files at any depth below the folders.
    """
    raw = csv_scan_multi(
        spark, paths, columns=TRIP_RAW_COLUMNS, recursive=recursive, inputBufferSize=LINE_BUFFER
    )
    if root is not None:
        raw = with_relative_path(raw, root)
    else:
        raw = raw.withColumn("source_file", F.col("_metadata.file_path"))
    return raw.select(*TRIP_RAW_COLUMNS, "source_file")


def trips_etl_files(
    spark: SparkSession, paths, out: str, root: str | None = None, recursive: bool = False
) -> EtlCounts:
    """The trip job over raw CSV folders: one scan, daily KPI Parquet by ``y`` and ``m``."""
    return trips_etl(read_trip_files(spark, paths, root, recursive), out)


# --- strict (SQL-variant) reading ----------------------------------------------------


def strict_trip_read(raw: DataFrame) -> tuple[DataFrame, Observation]:
    """Rows typed under the fixed trip schema, malformed rows skipped.

    The returned observation holds ``kept`` and ``skipped`` once the frame has been
    consumed by an action.
    """
    seen = Observation("strict_read")
    typed = strict_trips(raw).observe(
        seen,
        F.count_if(~F.col("_malformed")).alias("kept"),
        F.count_if(F.col("_malformed")).alias("skipped"),
    )
    return typed.filter(~F.col("_malformed")).drop("_malformed"), seen


def trips_strict_read(spark: SparkSession, root: str) -> DataFrame:
    """Raw trip rows typed under the fixed schema, rows with an unparseable field skipped."""
    rows, _ = strict_trip_read(raw_trips(spark, root))
    return rows


def trips_daily_strict_job(raw: DataFrame, out: str) -> dict[str, int]:
    """Daily KPIs of strictly read rows (pick-up present, amount non-negative), written
    as Parquet by ``y`` and ``m``. Returns the kept and skipped row counts."""
    rows, seen = strict_trip_read(raw)
    kept = rows.select(
        F.col("tpep_pickup_datetime").alias("pickup_ts"), "trip_distance", "total_amount"
    ).filter(trips_keep(F.col("pickup_ts"), F.col("total_amount")))
    daily = trips_daily(kept).select(*DAILY_COLUMNS)
    write_partitioned(daily, out, ("y", "m"), sort_by=("day",), layout="cluster")
    return dict(seen.get)


def trips_daily_strict(spark: SparkSession, root: str) -> DataFrame:
    """Daily trip KPIs of the strict reading, written partitioned and read back."""
    out = fresh_path(spark, "trips_daily_strict")
    trips_daily_strict_job(raw_trips(spark, root), out)
    return read_daily(spark, out)


# --- type inference ------------------------------------------------------------------


def trips_infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """Inferred type of every raw trip column from all of its values."""
    return infer_types(raw_trips(spark, root))


SAMPLE_ROWS = 200_000


def trips_infer_schema_sampled(spark: SparkSession, root: str) -> DataFrame:
    """All raw trip rows with types inferred from the first 200,000, widened where a later
    value does not fit."""
    return with_sampled_types(raw_trips(spark, root), SAMPLE_ROWS)


# --- month-by-month runs -------------------------------------------------------------


def write_clean_by_month(raw: DataFrame, out: str) -> None:
    """Clean trips as Parquet partitioned by pick-up ``y`` and ``m``, so a monthly run
    reads only its own month."""
    clean = with_year_month(clean_trips(raw), "pickup_ts")
    write_partitioned(clean, out, ("y", "m"))


def trips_month_run(spark: SparkSession, clean_root: str, out: str, y: str, m: str) -> None:
    """Recomputes the daily KPIs of month ``y``-``m`` from the month-partitioned clean
    trips and replaces only that month's output partition."""
    clean = spark.read.schema(CLEAN_BY_MONTH).parquet(clean_root)
    month = clean.filter((F.col("y") == y) & (F.col("m") == m)).drop("y", "m")
    daily = trips_daily(month).select(*DAILY_COLUMNS)
    write_partitioned(
        daily, out, ("y", "m"), mode="overwrite", sort_by=("day",), dynamic=True, layout="cluster"
    )


CLEAN_BY_MONTH = (
    "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, trip_distance double, "
    "total_amount double, PULocationID int, DOLocationID int, source_file string, "
    "y string, m string"
)


def clean_months(spark: SparkSession, clean_root: str) -> list[tuple[str, str]]:
    """The (y, m) partitions present in the month-partitioned clean trips."""
    rows = (
        spark.read.schema(CLEAN_BY_MONTH).parquet(clean_root)
        .select("y", "m").distinct().collect()
    )
    return sorted((r["y"], r["m"]) for r in rows)


def trips_monthly_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Runs the daily job month by month (newest first, one month twice) with dynamic
    partition overwrite, then reads the whole output back."""
    clean_root = fresh_path(spark, "trips_clean_by_month")
    write_clean_by_month(raw_trips(spark, root), clean_root)
    out = fresh_path(spark, "trips_daily_monthly")
    months = clean_months(spark, clean_root)
    order = list(reversed(months)) + months[:1]
    for y, m in order:
        trips_month_run(spark, clean_root, out, y, m)
    return read_daily(spark, out)


def trips_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and mean distance per pick-up weekday (1 = Sunday) and hour of day
    over all clean trips: the load shape behind the daily KPIs."""
    clean = trips_clean(spark, root).select(
        F.dayofweek("pickup_ts").alias("weekday"),
        F.hour("pickup_ts").alias("hour"),
        "trip_distance",
        "total_amount",
    )
    return clean.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_avg("trip_distance").alias("avg_distance"),
    )


def stage_views(spark: SparkSession, raw: DataFrame, prefix: str = "taxi") -> DataFrame:
    """Registers the raw, clean and daily stages as temporary views ``<prefix>_raw``,
    ``<prefix>_clean`` and ``<prefix>_daily`` for SQL, and returns the daily frame.

    The raw stage has every field as text, and beside it the typed ``pickup_ts``, ``dropoff_ts``
    and ``amount`` (null where the text does not parse).
    """
    clean = clean_trips(raw)
    daily = trips_daily(clean).select(*DAILY_COLUMNS)
    typed = trip_typed_columns()
    times = {name: typed[name] for name in ("pickup_ts", "dropoff_ts")}
    raw.withColumns(times | {"amount": typed["total_amount"]}).createOrReplaceTempView(f"{prefix}_raw")
    clean.createOrReplaceTempView(f"{prefix}_clean")
    daily.createOrReplaceTempView(f"{prefix}_daily")
    return daily


def trips_refund_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per pick-up date over all raw rows with a pick-up time: rows, kept trips, refunds and
    unreadable amounts, with revenue, refunds and what is left of the revenue.

    The dates come from the raw stage by name, in one scan; dates without clean trips are
    included.
    """
    stage_views(spark, raw_trips(spark, root))
    amount = F.col("amount")
    kept, refund = F.when(amount >= 0, amount), F.when(amount < 0, amount)
    days = spark.table("taxi_raw").where("pickup_ts is not null").groupBy(day_bucket("pickup_ts").alias("day"))
    audit = days.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(kept).alias("trips"),
        F.count(refund).alias("refunds"),
        F.count_if(amount.isNull()).alias("no_amount"),
        F.coalesce(exact_sum(kept), F.lit(0.0)).alias("revenue"),
        F.coalesce(exact_sum(refund), F.lit(0.0)).alias("refund_amount"),
    )
    return audit.withColumn("net_revenue", F.round(F.col("revenue") + F.col("refund_amount"), 6))


#: Names under which files of other taxi services have the columns of the trip layout.
TRIP_ALIASES = {
    "tpep_pickup_datetime": ["lpep_pickup_datetime"],
    "tpep_dropoff_datetime": ["lpep_dropoff_datetime"],
}
TRIP_NEEDED = ("tpep_pickup_datetime", "trip_distance", "total_amount")


def trips_etl_layouts(
    spark: SparkSession, paths, out: str, root: str | None = None, recursive: bool = False, **options
) -> EtlCounts:
    """The trip job over raw CSV files of different layouts: columns are matched by name.

    Fails, before anything is written, on a file whose header lacks the pick-up time, the
    distance or the amount. Other missing columns read as null, further ones are left out.
    """
    wanted = {c: TRIP_ALIASES.get(c, []) for c in TRIP_RAW_COLUMNS}
    raw = csv_scan_layouts(spark, paths, wanted, TRIP_NEEDED, root=root, recursive=recursive, **options)
    return trips_etl(raw, out)
