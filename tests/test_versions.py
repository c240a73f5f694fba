"""Jobs with optional lookups: a failed run leaves the earlier output, and KPIs stay the same
without the lookup."""

from __future__ import annotations

import pytest

from ridgeline.operators.enrich import DuplicateKeyError
from ridgeline.plans import reviews, trips
from ridgeline.schemas import REVIEWS_RAW, TRIPS_RAW
from ridgeline.sinks.versions import current_version

TRIPS = [
    ("1", "2016-01-02 10:00:00", "2016-01-02 10:10:00", "1", "1.5", "1", "7", "10.0", "a"),
    ("1", "2016-01-02 11:00:00", "2016-01-02 11:10:00", "1", "2.5", None, "2", "5.0", "a"),
    ("1", "2016-02-01 11:00:00", None, "1", None, "2", "1", "1.0", "b"),
    ("1", "never", None, "1", None, "2", "1", "1.0", "b"),
]
ZONES = [(1, "Queens", None), (2, "Bronx", "North")]


def test_trip_job_counts_trips_without_a_zone_and_survives_a_bad_lookup(spark, workdir):
    raw = spark.createDataFrame(TRIPS, TRIPS_RAW)
    zones = spark.createDataFrame(ZONES, "LocationID int, Borough string, Zone string")
    out = f"{workdir}/trips"
    version = trips.trips_etl_enriched(raw, out, zones)
    assert spark.read.parquet(f"{version}/trips").count() == 3
    daily = spark.read.parquet(f"{version}/daily").orderBy("day")
    shared = ["trips", "avg_distance", "revenue"]
    found = [tuple(r) for r in daily.select(*shared, "no_pickup_zone", "no_dropoff_zone").collect()]
    assert found == [(2, 2.0, 15.0, 1, 1), (1, None, 1.0, 0, 0)]
    with pytest.raises(DuplicateKeyError):
        trips.trips_etl_enriched(raw, out, zones.union(zones))
    assert current_version(spark, out) == version
    plain = trips.trips_etl_enriched(raw, out)
    assert current_version(spark, out) == plain
    without = spark.read.parquet(f"{plain}/daily").orderBy("day")
    assert without.select(*shared).collect() == daily.select(*shared).collect()
    assert "no_pickup_zone" not in without.columns


def test_review_job_counts_unknown_products_per_exact_category(spark, workdir):
    names = [f.split()[0].strip("`") for f in REVIEWS_RAW.split(", ")]
    base = {"review_date": "2015-03-01", "star_rating": "4", "verified_purchase": "Y", "source_file": "f"}
    made = [
        base | {"review_id": "1", "product_category": "", "product_id": "p"},
        base | {"review_id": "2", "product_category": None, "product_id": "P"},
        base | {"review_id": "3", "product_category": None, "product_id": None},
    ]
    raw = spark.createDataFrame([tuple(r.get(n) for n in names) for r in made], REVIEWS_RAW)
    catalogue = spark.createDataFrame(
        [("p", "b", "t", "m")], "product_id string, brand string, title string, main_category string"
    )
    version = reviews.reviews_etl_enriched(raw, f"{workdir}/reviews", catalogue)
    daily = reviews.read_reviews_daily(spark, f"{version}/daily")
    assert {r["category"]: r["n_reviews"] for r in daily.collect()} == {"": 1, None: 2}
    counts = spark.read.parquet(f"{version}/daily").select("n_reviews", "no_product").collect()
    assert sorted(tuple(r) for r in counts) == [(1, 0), (2, 2)]
    with pytest.raises(DuplicateKeyError):
        reviews.reviews_etl_enriched(raw, f"{workdir}/reviews", catalogue.union(catalogue))
    assert current_version(spark, f"{workdir}/reviews") == version
