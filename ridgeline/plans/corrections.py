"""Daily trip KPIs that stay right when raw files are delivered again.

What each file contributes to each day is kept as partial sums. A file that is delivered again
replaces its own contributions, and the days are added up anew from those of all files, without
reading any other raw file. Only months in which a day has changed are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.parse import day_bucket, merged_avg, merged_sum, partial_sum
from ridgeline.operators.cleaning import trips_keep, trips_typed
from ridgeline.operators.kpis import with_year_month
from ridgeline.plans.trips import DAILY_COLUMNS
from ridgeline.session import stored
from ridgeline.sinks.files import write_partitioned
from ridgeline.sinks.months import current_state, new_run, publish_run, read_months

SUMS = "struct<n:bigint,exact:decimal(38,8),plain:double>"
CONTRIBUTIONS = f"source_file string, day timestamp_ntz, trips bigint, distance {SUMS}, amount {SUMS}, delivery bigint"
DAYS = "day timestamp_ntz, trips bigint, avg_distance double, revenue double"


def contributions(raw: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Partial sums of the clean trips per file and day, and one row without a day per file.

    ``files`` lists delivered files (``source_file``) that may have no rows at all.
    """
    typed = trips_typed(raw).where(trips_keep(F.col("pickup_ts"), F.col("total_amount")))
    clean = typed.groupBy("source_file", day_bucket("pickup_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        partial_sum("trip_distance").alias("distance"),
        partial_sum("total_amount").alias("amount"),
    )
    delivered = raw.select("source_file")
    delivered = delivered.unionByName(files.select("source_file")) if files is not None else delivered
    return clean.unionByName(delivered.distinct(), allowMissingColumns=True)


def load_trip_files(raw: DataFrame, out: str, files: DataFrame | None = None) -> list[str]:
    """Loads raw trip files into the daily KPIs at ``out`` and returns the months ('YYYY-MM') written.

    ``raw`` holds whole files, told apart by ``source_file``. Each replaces everything that an
    earlier delivery of it has contributed; other files keep their rows. A delivered file without
    any rows has to be listed in ``files``. The result equals a full run over the rows now
    valid, so loading the same files again changes nothing. Readers keep the earlier KPIs until
    the run has succeeded.
    """
    spark, before, run = raw.sparkSession, current_state(raw.sparkSession, out), new_run()
    delivery = F.lit(before.number + 1).cast("bigint")
    contributions(raw, files).withColumn("delivery", delivery).write.parquet(f"{out}/{run}/files")
    all_parts = spark.read.schema(CONTRIBUTIONS).parquet(*[f"{out}/{r}/files" for r in [*before.runs, run]])
    last = stored(all_parts.groupBy("source_file").agg(F.max("delivery").alias("delivery")), "deliveries")
    valid = all_parts.where("day is not null").join(last, ["source_file", "delivery"], "left_semi")
    days = valid.groupBy("day").agg(
        F.sum("trips").alias("trips"), merged_avg("distance").alias("avg_distance"), merged_sum("amount").alias("revenue")
    )
    days = stored(days, "days")
    month = F.date_format("day", "yyyy-MM").alias("month")
    earlier = read_months(spark, out, DAYS)
    changed = days.exceptAll(earlier).unionByName(earlier.exceptAll(days)).select(month).distinct()
    filled = days.select(month).distinct().withColumn("filled", F.lit(True))
    months = {r.month: bool(r.filled) for r in changed.join(filled, "month", "left").collect()}
    if any(months.values()):
        rows = with_year_month(days.where(month.isin([m for m, some in months.items() if some])))
        write_partitioned(rows, f"{out}/{run}/months", sort_by=("day",), layout="cluster")
    publish_run(spark, out, before, run, months)
    return sorted(months)


def read_corrected_days(spark: SparkSession, out: str) -> DataFrame:
    """The daily KPIs at ``out`` as they are now."""
    return with_year_month(read_months(spark, out, DAYS)).select(*DAILY_COLUMNS)
