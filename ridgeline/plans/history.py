"""Daily trip KPIs as a history: every delivery makes new versions of the days it touches.

Versions are stored when their delivery is loaded and never written again, so the report can be
read as it stood after any delivery. Each keeps the partial sums that its delivery adds to the
day; the next version is made from those, without reading earlier trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.parse import day_bucket, merged_avg, merged_sum, partial_sum, path_segment
from ridgeline.operators.cleaning import clean_trips
from ridgeline.plans.corrections import SUMS
from ridgeline.session import fresh_path, stored
from ridgeline.sinks.months import current_state, new_run, publish_run
from ridgeline.sources.tables import read_table

VERSIONS = (
    "day timestamp_ntz, version int, delivery string, added_trips bigint, trips bigint, "
    f"avg_distance double, revenue double, distance {SUMS}, amount {SUMS}"
)


def delivery_of(source_file: Column | str) -> Column:
    """The delivery of a raw file: the second and third segment of its path, as in '2016/03'."""
    return F.concat_ws("/", *[F.coalesce(path_segment(source_file, n), F.lit("")) for n in (2, 3)])


def delivered_days(raw: DataFrame) -> DataFrame:
    """Number and partial sums of the clean trips per delivery and pick-up day."""
    return clean_trips(raw).groupBy(delivery_of("source_file").alias("delivery"), day_bucket("pickup_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("added_trips"),
        partial_sum("trip_distance").alias("distance"),
        partial_sum("total_amount").alias("amount"),
    )


def load_deliveries(raw: DataFrame, out: str) -> list[str]:
    """Loads the deliveries in ``raw`` one by one into the history at ``out``; returns those that
    were new.

    ``raw`` has to hold all rows of its deliveries. They are read once. A delivery that is
    already there is left as it is. One that sorts before a loaded one comes too late for the
    versions made since, and fails with ``ValueError``.
    """
    parts = stored(delivered_days(raw), "delivered-days")
    names = [r.delivery for r in parts.select("delivery").distinct().collect()]
    loaded = current_state(raw.sparkSession, out).months
    new = sorted(set(names) - set(loaded))
    if new and loaded and new[0] < max(loaded):
        raise ValueError(f"delivery {new[0]!r} comes after {max(loaded)!r} has been loaded")
    for delivery in new:
        _load(parts.where(F.col("delivery") == delivery), delivery, out)
    return new


def _load(days: DataFrame, delivery: str, out: str) -> None:
    spark, before, run = days.sparkSession, current_state(days.sparkSession, out), new_run()
    earlier = _versions(spark, out, before.months).join(days.select("day"), "day", "left_semi")
    this = F.col("delivery") == delivery
    parts = earlier.select(*days.columns).unionByName(days).groupBy("day").agg(
        F.count(F.lit(1)).cast("int").alias("version"),
        F.lit(delivery).alias("delivery"),
        F.max(F.when(this, F.col("added_trips"))).alias("new_trips"),
        F.sum("added_trips").alias("trips"),
        merged_avg("distance").alias("avg_distance"),
        merged_sum("amount").alias("revenue"),
        F.max(F.when(this, F.col("distance"))).alias("distance"),
        F.max(F.when(this, F.col("amount"))).alias("amount"),
    )
    parts.withColumnRenamed("new_trips", "added_trips").write.parquet(f"{out}/{run}/versions")
    publish_run(spark, out, before, run, {delivery: True})


def _versions(spark: SparkSession, out: str, runs: dict[str, str]) -> DataFrame:
    paths = [f"{out}/{run}/versions" for run in runs.values()]
    return spark.read.schema(VERSIONS).parquet(*paths) if paths else spark.createDataFrame([], VERSIONS)


def read_history(spark: SparkSession, out: str, as_of: str | None = None) -> DataFrame:
    """All versions of all days, with the delivery that replaced each (null: still current).

    With ``as_of`` the history is that after this delivery; later ones are not read.
    """
    runs = current_state(spark, out).months
    seen = {delivery: run for delivery, run in runs.items() if as_of is None or delivery <= as_of}
    following = F.lead("delivery").over(Window.partitionBy("day").orderBy("version"))
    return _versions(spark, out, seen).drop("distance", "amount").withColumn("replaced_by", following)


def trips_daily_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the daily trip KPIs, one delivery after the other."""
    out = fresh_path(spark, "trips_daily_history")
    load_deliveries(read_table(spark, root, "trips"), out)
    return read_history(spark, out)
