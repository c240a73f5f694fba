"""Review cleaning, daily KPIs, product enrichment and the merge by review id."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import rows
from ridgeline.operators.cleaning import clean_reviews, quarantine_reviews
from ridgeline.operators.enrich import DuplicateKeyError, enrich_products
from ridgeline.operators.kpis import reviews_daily
from ridgeline.plans.reviews import MERGED_SCHEMA, create_review_table, merge_new_reviews

# Raw reviews: ratings out of range, a lower-case flag, a missing product and a bad date.
FIXTURE = [
    ("r1", "2015-01-31", "Books", "5", "Y", "3", "p1"),
    ("r2", "2015-01-31", "Books", "2", "N", None, "p2"),
    ("r3", "2015-01-31", "Books", "0", "Y", "0", "p1"),
    ("r4", "2015-01-31", "Books", "6", "Y", "0", "p1"),
    ("r5", "2015-01-31", "Toys", "4", "y", "1", "p3"),
    ("r6", "2015-02-01", "Toys", "1", "Y", "0", None),
    ("r7", "bad", "Toys", "3", "N", "0", "p3"),
]
SCHEMA = (
    "review_id string, review_date string, product_category string, star_rating string, "
    "verified_purchase string, helpful_votes string, product_id string, source_file string"
)


def raw_frame(spark, fixture=FIXTURE):
    return spark.createDataFrame([(*r, "Books/2015/a.tsv") for r in fixture], SCHEMA)


def test_daily_review_kpis(spark):
    daily = reviews_daily(clean_reviews(raw_frame(spark)))
    assert rows(daily, "day", "category", "n_reviews", "avg_rating", "p_verified", "y", "m") == [
        (dt.date(2015, 1, 31), "Books", 2, 3.5, 0.5, "2015", "01"),
        (dt.date(2015, 2, 1), "Toys", 1, 1.0, 1.0, "2015", "02"),
    ]


def test_quarantine_reasons_complete_the_clean_rows(spark):
    raw = raw_frame(spark)
    q = quarantine_reviews(raw)
    assert sorted(r["reason"] for r in q.collect()) == [
        "bad_date",
        "bad_rating",
        "bad_rating",
        "bad_verified",
    ]
    assert q.count() + clean_reviews(raw).count() == raw.count()


def test_fractional_and_padded_ratings(spark):
    odd = [
        ("a", "2015-01-01", "Books", "4.0", "Y", "3.5", "p1"),
        ("b", "2015-01-01", "Books", " 5", "N", "n/a", "p1"),
        ("c", "2015-01-01", " Books", "five", "Y", "-1", "p1"),
    ]
    clean = clean_reviews(raw_frame(spark, odd))
    assert rows(clean, "review_id", "star_rating", "helpful_votes") == [("b", 5, None)]


def test_product_enrichment_keeps_rows_and_rejects_repeated_ids(spark):
    products = spark.createDataFrame(
        [("p1", "Acme", "T1", "Books"), ("p2", None, "T2", "Books")],
        "product_id string, brand string, title string, main_category string",
    )
    clean = clean_reviews(raw_frame(spark))
    enriched = enrich_products(clean, products)
    assert enriched.count() == clean.count()
    with pytest.raises(DuplicateKeyError):
        enrich_products(clean, products.unionByName(products))


def test_merge_by_review_id_is_idempotent_in_any_batch_order(spark, workdir):
    clean = clean_reviews(raw_frame(spark).unionByName(raw_frame(spark)))
    target = f"{workdir}/merged"
    second_day = clean.filter("review_date = '2015-02-01'")
    create_review_table(spark, target)
    merge_new_reviews(spark, second_day, target)
    merge_new_reviews(spark, clean, target)
    assert merge_new_reviews(spark, clean, target) == 0
    merged = spark.read.schema(MERGED_SCHEMA).parquet(target)
    assert sorted(r["review_id"] for r in merged.collect()) == ["r1", "r2", "r6"]
