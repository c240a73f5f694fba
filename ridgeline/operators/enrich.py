"""Lookup joins that add attributes by key without ever changing the row count.

A lookup must have unique keys; a repeated key would multiply rows, so it is an error.
The key check is one small aggregation over the lookup only. Spark chooses the join by the
lookup's size in bytes: a small one is broadcast, a larger one goes through a shuffled left
join, where adaptive execution splits partitions of hot keys (a product with a large share
of all reviews).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import stored


class DuplicateKeyError(ValueError):
    """A lookup table holds the same key on more than one row."""


def check_unique(lookup: DataFrame, key: str) -> None:
    """Raises ``DuplicateKeyError`` when a non-null key of ``lookup`` repeats."""
    stats = lookup.agg(
        F.count(key).alias("keyed"),
        F.count_distinct(key).alias("keys"),
    ).first()
    if stats["keyed"] != stats["keys"]:
        raise DuplicateKeyError(
            f"lookup key {key!r} is not unique: {stats['keyed']} keyed rows, {stats['keys']} keys"
        )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    columns: dict[str, str],
) -> DataFrame:
    """Left join that adds ``columns`` (lookup column -> new name) matched by key.

    Null or unknown keys give nulls and the row stays. The lookup's keys must be unique
    (see ``check_unique``).
    """
    tmp_key = f"__lookup_{right_key}"
    side = lookup.select(
        F.col(right_key).alias(tmp_key), *[F.col(c).alias(n) for c, n in columns.items()]
    ).filter(F.col(tmp_key).isNotNull())
    joined = df.join(side, df[left_key] == side[tmp_key], "left")
    return joined.drop(tmp_key)


ZONE_SIDES = {"pickup": "PULocationID", "dropoff": "DOLocationID"}


def enrich_zones(
    trips: DataFrame,
    zones: DataFrame,
    sides: Sequence[str] = ("pickup", "dropoff"),
) -> DataFrame:
    """Adds ``<side>_borough`` and ``<side>_zone`` for pick-up and drop-off location ids.

    Lookup text is copied as stored. Raises ``DuplicateKeyError`` when a LocationID repeats.
    The zones are written once and read again, so that Spark knows their size, wherever they
    come from, and can broadcast them.
    """
    zones = stored(zones.select("LocationID", "Borough", "Zone"), "zones")
    check_unique(zones, "LocationID")
    out = trips
    for side in sides:
        out = lookup_join(
            out,
            zones,
            ZONE_SIDES[side],
            "LocationID",
            {"Borough": f"{side}_borough", "Zone": f"{side}_zone"},
        )
    return out


def enrich_products(
    reviews: DataFrame,
    products: DataFrame,
    columns: Sequence[str] = ("brand", "title", "main_category"),
) -> DataFrame:
    """Adds product attributes by exact ``product_id``; unknown ids give nulls.

    Raises ``DuplicateKeyError`` when a product_id repeats.
    """
    check_unique(products, "product_id")
    return lookup_join(
        reviews,
        products,
        "product_id",
        "product_id",
        {c: c for c in columns},
    )
