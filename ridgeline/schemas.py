"""Table layouts used across the jobs, as Spark DDL strings.

DDL strings need no running session, so modules can be imported before Spark starts.
"""

from __future__ import annotations

# Raw trip CSV columns, every field as text, in file order.
TRIP_RAW_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "total_amount",
]
TRIPS_RAW = (
    ", ".join(f"{c} string" for c in TRIP_RAW_COLUMNS) + ", source_file string"
)

# Raw review TSV columns, every field as text, in file order.
REVIEW_RAW_COLUMNS = [
    "review_id",
    "marketplace",
    "customer_id",
    "product_id",
    "product_category",
    "star_rating",
    "helpful_votes",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
]
REVIEWS_RAW = (
    ", ".join(f"{c} string" for c in REVIEW_RAW_COLUMNS) + ", source_file string"
)

TRIPS_CLEAN = (
    "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, trip_distance double, "
    "total_amount double, PULocationID int, DOLocationID int, source_file string"
)

TRIPS_DAILY = (
    "day timestamp_ntz, trips bigint, avg_distance double, revenue double, y string, m string"
)

REVIEWS_CLEAN = (
    "review_id string, review_date date, product_category string, star_rating int, "
    "verified_purchase string, helpful_votes int, product_id string, source_file string"
)

REVIEWS_DAILY = (
    "day date, category string, n_reviews bigint, avg_rating double, p_verified double, "
    "y string, m string"
)

# The measures a run record may carry, in report order.
RUN_MEASURES = [
    "volume_gb_disk",
    "t_ingest_s",
    "t_clean_s",
    "t_agg_s",
    "t_export_s",
    "latency_total_s",
    "throughput_gb_min",
    "peak_rss_mb",
]

RUNS = (
    "_file string, run_id string, timestamp timestamp, stack string, dataset string, "
    "dataset_group string, "
    + ", ".join(f"{m} double" for m in RUN_MEASURES)
    + ", ok boolean"
)

STAGE_EVENTS = (
    "event_id bigint, run_id string, stage string, start_ts timestamp, end_ts timestamp, "
    "emitted_at timestamp"
)

RUN_FILES = ("path string, content string, modified_at timestamp")
