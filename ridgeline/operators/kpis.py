"""KPI aggregations over clean trips and clean reviews.

All of them are single ``groupBy().agg()`` calls: Spark computes partial aggregates in
each map task and shuffles one row per key and task, so a key holding a large share of
the rows (a busy location, a big category) never concentrates raw rows in one task.
Money and distance sums accumulate in decimal so that results do not depend on how the
input was split (see ``exact_sum``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.parse import day_bucket, exact_avg, exact_sum, month_text, year_text


def trip_measures() -> list[Column]:
    """trips (all rows), avg_distance (non-null distances) and revenue (sum of amounts)."""
    return [
        F.count(F.lit(1)).alias("trips"),
        exact_avg("trip_distance").alias("avg_distance"),
        exact_sum("total_amount").alias("revenue"),
    ]


def with_year_month(df: DataFrame, source: str = "day") -> DataFrame:
    """Adds zero-padded text columns ``y`` and ``m`` taken from ``source``."""
    return df.withColumn("y", year_text(source)).withColumn("m", month_text(source))


def trips_daily(clean: DataFrame, by: Sequence[str] = (), more: Sequence[Column] = ()) -> DataFrame:
    """Daily trip KPIs per pick-up day (and optional extra keys and measures), with ``y``
    and ``m``.

    One row per pick-up calendar day present; days without trips have no row.
    """
    keyed = clean.withColumn("day", day_bucket("pickup_ts"))
    daily = keyed.groupBy(*by, "day").agg(*trip_measures(), *more)
    return with_year_month(daily)


def trips_monthly(clean: DataFrame) -> DataFrame:
    """Monthly trip KPIs by pick-up year and month, with the number of active days."""
    keyed = clean.select(
        year_text("pickup_ts").alias("y"),
        month_text("pickup_ts").alias("m"),
        F.to_date("pickup_ts").alias("d"),
        "trip_distance",
        "total_amount",
    )
    return keyed.groupBy("y", "m").agg(
        *trip_measures(), F.count_distinct("d").alias("active_days")
    )


def review_measures(distinct_reviews: bool = False) -> list[Column]:
    """n_reviews, avg_rating and p_verified (share of rows flagged 'Y')."""
    n = F.count_distinct("review_id") if distinct_reviews else F.count(F.lit(1))
    return [
        n.alias("n_reviews"),
        F.avg("star_rating").alias("avg_rating"),
        F.avg(F.when(F.col("verified_purchase") == "Y", 1).otherwise(0)).alias("p_verified"),
    ]


def reviews_daily(clean: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """Daily review KPIs (and optional extra measures) per category (category text exactly as
    stored, null a group)."""
    keyed = clean.withColumnRenamed("review_date", "day").withColumnRenamed(
        "product_category", "category"
    )
    daily = keyed.groupBy("day", "category").agg(*review_measures(), *more)
    return with_year_month(daily)


def reviews_monthly(clean: DataFrame) -> DataFrame:
    """Monthly review KPIs per category, with the sum of helpful votes (0 when none)."""
    keyed = clean.select(
        year_text("review_date").alias("y"),
        month_text("review_date").alias("m"),
        F.col("product_category").alias("category"),
        "star_rating",
        "verified_purchase",
        "helpful_votes",
    )
    return keyed.groupBy("y", "m", "category").agg(
        *review_measures(),
        F.coalesce(F.sum(F.col("helpful_votes").cast("bigint")), F.lit(0).cast("bigint")).alias(
            "helpful_votes"
        ),
    )


def daily_sorted(daily: DataFrame) -> DataFrame:
    """Daily KPIs in ascending day order (a range-partitioned global sort)."""
    return daily.orderBy("day")
