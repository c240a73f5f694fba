"""Typing and cleaning rules for raw trip and review rows, and the quarantine of dropped rows.

Cleaning is one narrow pass: a projection of parsers followed by filters, which Spark fuses
into a single whole-stage-codegen stage right after the scan. The quarantine applies the
same parsers, so a raw row lands in exactly one of the clean table and the quarantine.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.parse import try_date, try_double, try_int, try_timestamp


# --- generic predicates -------------------------------------------------------------

def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-null (checked after typing)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def filter_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows with ``column >= 0``; zero and negative zero are kept, null is dropped."""
    return df.filter(F.col(column) >= 0)


def filter_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= column <= hi``."""
    return df.filter(F.col(column).between(lo, hi))


def filter_domain(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly (case and blanks matter)."""
    return df.filter(F.col(column).isin(list(values)))


def select_existing(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Those of ``wanted`` columns that exist in ``df``, in the order of ``wanted``."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


# --- trips ---------------------------------------------------------------------------

def trip_typed_columns() -> dict[str, Column]:
    """Parsers of the clean trip columns, by output name, over the raw text columns."""
    return {
        "pickup_ts": try_timestamp("tpep_pickup_datetime"),
        "dropoff_ts": try_timestamp("tpep_dropoff_datetime"),
        "trip_distance": try_double("trip_distance"),
        "total_amount": try_double("total_amount"),
        "PULocationID": try_int("PULocationID"),
        "DOLocationID": try_int("DOLocationID"),
    }


def trips_typed(raw: DataFrame) -> DataFrame:
    """Raw trip text typed into the clean column layout, before any row is dropped."""
    return raw.select(
        *[expr.alias(name) for name, expr in trip_typed_columns().items()],
        F.col("source_file"),
    )


def trips_keep(pickup_ts: Column, total_amount: Column) -> Column:
    """The trip cleaning rule: a pick-up time and a non-negative amount."""
    return pickup_ts.isNotNull() & total_amount.isNotNull() & (total_amount >= 0)


def clean_trips(raw: DataFrame) -> DataFrame:
    """Typed trips that have a pick-up time and a non-negative total amount.

    Nothing else is checked: null or negative distances, missing drop-offs and drop-offs
    before pick-up stay, and repeated raw rows stay repeated.
    """
    typed = trips_typed(raw)
    return typed.filter(trips_keep(F.col("pickup_ts"), F.col("total_amount")))


def trip_drop_reason(raw: DataFrame) -> Column:
    """The first cleaning rule a raw trip row fails, or null when the row is kept."""
    pickup = try_timestamp("tpep_pickup_datetime")
    amount = try_double("total_amount")
    return (
        F.when(pickup.isNull(), F.lit("bad_pickup"))
        .when(amount.isNull(), F.lit("bad_amount"))
        .when(amount < 0, F.lit("negative_amount"))
    )


def quarantine_trips(raw: DataFrame) -> DataFrame:
    """Raw trip rows that cleaning drops, as text, with the first rule each one fails."""
    cols = [c for c in raw.columns]
    return (
        raw.select(*cols, trip_drop_reason(raw).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


# --- reviews -------------------------------------------------------------------------

def reviews_typed(raw: DataFrame) -> DataFrame:
    """Raw review text typed into the clean column layout, before any row is dropped.

    ``helpful_votes`` and ``product_id`` are optional; when a file lacks them they come
    out as typed nulls.
    """
    present = set(raw.columns)
    votes = try_int("helpful_votes") if "helpful_votes" in present else F.lit(None).cast("int")
    product = F.col("product_id") if "product_id" in present else F.lit(None).cast("string")
    review_id = F.col("review_id") if "review_id" in present else F.lit(None).cast("string")
    source = F.col("source_file") if "source_file" in present else F.lit(None).cast("string")
    return raw.select(
        review_id.alias("review_id"),
        try_date("review_date").alias("review_date"),
        F.col("product_category"),
        try_int("star_rating").alias("star_rating"),
        F.col("verified_purchase"),
        votes.alias("helpful_votes"),
        product.alias("product_id"),
        source.alias("source_file"),
    )


VERIFIED_VALUES = ("Y", "N")


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Typed reviews with a valid date, a rating from 1 to 5 and a verified flag of Y or N."""
    typed = reviews_typed(raw)
    return typed.filter(
        F.col("review_date").isNotNull()
        & F.col("star_rating").between(1, 5)
        & F.col("verified_purchase").isin(*VERIFIED_VALUES)
    )


def review_drop_reason() -> Column:
    """The first cleaning rule a raw review row fails, or null when the row is kept."""
    rating = try_int("star_rating")
    verified = F.col("verified_purchase")
    return (
        F.when(try_date("review_date").isNull(), F.lit("bad_date"))
        .when(~F.coalesce(rating.between(1, 5), F.lit(False)), F.lit("bad_rating"))
        .when(~F.coalesce(verified.isin(*VERIFIED_VALUES), F.lit(False)), F.lit("bad_verified"))
    )


def quarantine_reviews(raw: DataFrame) -> DataFrame:
    """Raw review rows that cleaning drops, key fields as text, with the first failed rule."""
    return (
        raw.select(
            "review_id",
            "product_category",
            "star_rating",
            "verified_purchase",
            "review_date",
            "source_file",
            review_drop_reason().alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
