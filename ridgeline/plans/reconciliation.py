"""Reconciliation reports: the same KPIs computed two ways, compared key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.parse import day_bucket, weighted_sum
from ridgeline.operators.cleaning import clean_reviews, clean_trips, trip_typed_columns, trips_keep
from ridgeline.operators.kpis import reviews_daily, trips_daily
from ridgeline.operators.reconcile import reconcile, reconcile_verdict
from ridgeline.plans.reviews import raw_reviews
from ridgeline.plans.trips import raw_trips
from ridgeline.session import stored

TOLERANCE = 1e-6


def _trip_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Daily KPIs over all raw rows and over distinct ones, from one scan of the rows.

    Equal rows are counted, and then count that often on the left and once on the right.
    """
    raw = raw_trips(spark, root)
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    typed = copies.withColumns(trip_typed_columns()).where(trips_keep(F.col("pickup_ts"), F.col("total_amount")))
    sides = {}
    for side, times in (("left", F.col("copies")), ("right", F.lit(1))):
        trips = F.when(F.col("trip_distance").isNotNull(), times)
        sides[f"{side}_trips"] = F.sum(times)
        sides[f"{side}_avg_distance"] = F.try_divide(weighted_sum("trip_distance", times), F.sum(trips))
        sides[f"{side}_revenue"] = weighted_sum("total_amount", times)
    daily = typed.groupBy(day_bucket("pickup_ts").alias("day")).agg(*[value.alias(name) for name, value in sides.items()])
    daily = stored(daily, "reconciled-days")
    left, right = (
        daily.select("day", *[F.col(f"{side}_{c}").alias(c) for c in ("trips", "avg_distance", "revenue")])
        for side in ("left", "right")
    )
    return left, right


def trips_daily_reconciled(spark: SparkSession, root: str) -> DataFrame:
    """Full comparison of the daily trip KPIs against the same KPIs over distinct raw rows."""
    left, right = _trip_sides(spark, root)
    return reconcile(left, right, ["day"], ["trips"], ["avg_distance", "revenue"], TOLERANCE)


def reconcile_trips_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily trip KPIs compared day by day with the KPIs over de-duplicated raw rows."""
    diff = trips_daily_reconciled(spark, root)
    return diff.select(
        "day",
        "status",
        F.col("left_trips"),
        F.col("right_trips"),
        F.col("left_revenue"),
        F.col("right_revenue"),
        "max_abs_diff",
    )


def reconcile_verdict_trips(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail of the daily trip reconciliation, with counts per status."""
    left, right = _trip_sides(spark, root)
    diff = reconcile(left, right, ["day"], ["trips"], ["avg_distance", "revenue"], TOLERANCE)
    return reconcile_verdict(diff)


def reconcile_reviews_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily review KPIs compared with the KPIs counting each review id once."""
    cols = ["review_id", "review_date", "product_category", "star_rating", "verified_purchase"]
    clean = clean_reviews(raw_reviews(spark, root)).select(*cols)
    left = reviews_daily(clean)
    right = reviews_daily(clean.distinct())
    diff = reconcile(
        left, right, ["day", "category"], ["n_reviews"], ["avg_rating", "p_verified"], TOLERANCE
    )
    return diff.select(
        "day",
        "category",
        "status",
        F.col("left_n_reviews").alias("left_n"),
        F.col("right_n_reviews").alias("right_n"),
    )


def reconcile_strict_vs_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Daily trip KPIs of the strict reading (malformed rows skipped) compared day by day
    with the lenient job: which days lose trips when malformed rows are skipped."""
    from ridgeline.operators.inference import strict_trips
    from ridgeline.operators.cleaning import trips_keep

    raw = raw_trips(spark, root)
    lenient = trips_daily(clean_trips(raw))
    typed = strict_trips(raw).filter(~F.col("_malformed"))
    strict = trips_daily(
        typed.select(
            F.col("tpep_pickup_datetime").alias("pickup_ts"), "trip_distance", "total_amount"
        ).filter(trips_keep(F.col("pickup_ts"), F.col("total_amount")))
    )
    diff = reconcile(lenient, strict, ["day"], ["trips"], ["avg_distance", "revenue"], TOLERANCE)
    return diff.select(
        "day",
        "status",
        F.col("left_trips").alias("lenient_trips"),
        F.col("right_trips").alias("strict_trips"),
        (F.coalesce("left_trips", F.lit(0)) - F.coalesce("right_trips", F.lit(0))).alias(
            "trips_lost"
        ),
        "max_abs_diff",
    )
