"""Product-review jobs and reports over a folder of tables (``reviews``, ``products``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.cleaning import clean_reviews, quarantine_reviews
from ridgeline.operators.enrich import enrich_products
from ridgeline.operators.kpis import reviews_daily, reviews_monthly, with_year_month
from ridgeline.operators.ranking import top_k_per_group
from ridgeline.schemas import REVIEWS_DAILY
from ridgeline.session import ensure_checkpoint_dir, fresh_path
from ridgeline.sinks.files import category_of_folder, write_by_category, write_partitioned
from ridgeline.sinks.versions import current_version, publish
from ridgeline.sources.tables import read_table

DAILY_COLUMNS = ["day", "category", "n_reviews", "avg_rating", "p_verified", "y", "m"]
CLEAN_COLUMNS = [
    "review_id",
    "review_date",
    "product_category",
    "star_rating",
    "verified_purchase",
    "helpful_votes",
    "product_id",
    "source_file",
]


def raw_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The raw review rows, every field as text."""
    return read_table(spark, root, "reviews")


def products(spark: SparkSession, root: str) -> DataFrame:
    """The product catalogue."""
    return read_table(spark, root, "products")


def reviews_clean(spark: SparkSession, root: str) -> DataFrame:
    """Typed reviews with a valid date, a rating from 1 to 5 and a flag of Y or N."""
    return clean_reviews(raw_reviews(spark, root)).select(*CLEAN_COLUMNS)


def reviews_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw review rows that cleaning drops, with the first rule each one fails."""
    return quarantine_reviews(raw_reviews(spark, root))


def reviews_etl(raw: DataFrame, out: str, mode: str = "overwrite") -> dict[str, int]:
    """Raw review text to daily KPIs per category, written as Parquet partitioned by
    ``y``, ``m`` and ``category``, replacing earlier output.

    One job over one scan; raw, clean and output row counts are observed on the way.
    """
    seen = {k: Observation(k) for k in ("raw", "clean", "daily")}
    raw = raw.observe(seen["raw"], F.count(F.lit(1)).alias("rows"))
    clean = clean_reviews(raw).observe(seen["clean"], F.count(F.lit(1)).alias("rows"))
    daily = reviews_daily(clean).select(*DAILY_COLUMNS)
    daily = daily.observe(seen["daily"], F.count(F.lit(1)).alias("rows"))
    write_by_category(daily, out, mode)
    return {f"{k}_rows": v.get["rows"] for k, v in seen.items()}


def read_reviews_daily(spark: SparkSession, path: str) -> DataFrame:
    """Daily review KPIs read back, partition values kept as text."""
    daily = spark.read.schema(REVIEWS_DAILY).parquet(path)
    return daily.withColumn("category", category_of_folder()).select(*DAILY_COLUMNS)


def reviews_daily_etl(spark: SparkSession, root: str) -> DataFrame:
    """Whole review job over the raw reviews table, written and read back."""
    out = fresh_path(spark, "reviews_daily")
    reviews_etl(raw_reviews(spark, root), out)
    return read_reviews_daily(spark, out)


def reviews_monthly_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly review KPIs per category, with the sum of helpful votes."""
    return reviews_monthly(clean_reviews(raw_reviews(spark, root)))


def reviews_top_products_by_category(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The ``top`` most reviewed products of each category, ties to the smaller id."""
    clean = clean_reviews(raw_reviews(spark, root)).filter(F.col("product_id").isNotNull())
    per_product = clean.groupBy(F.col("product_category").alias("category"), "product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("star_rating").alias("avg_rating")
    )
    ranked = top_k_per_group(
        per_product, ["category"], [F.desc("n_reviews"), F.asc("product_id")], top
    )
    return ranked.select("category", "rank", "product_id", "n_reviews", "avg_rating")


ENRICHED_COLUMNS = [
    "review_id",
    "review_date",
    "product_category",
    "star_rating",
    "verified_purchase",
    "product_id",
    "brand",
    "title",
    "main_category",
]


def reviews_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Clean reviews with brand, title and main category; the row count never changes."""
    return enrich_products(clean_reviews(raw_reviews(spark, root)), products(spark, root))


def reviews_enrich_products(spark: SparkSession, root: str) -> DataFrame:
    """Clean reviews with catalogue attributes by exact product id."""
    return reviews_enriched(spark, root).select(*ENRICHED_COLUMNS)


def reviews_etl_enriched(raw: DataFrame, out: str, catalogue: DataFrame | None = None) -> str:
    """The review job with the catalogue join: clean reviews with their product under
    ``reviews`` (by ``y`` and ``m``) and daily KPIs per category under ``daily``, as a new
    version of ``out``.

    The KPIs also count the reviews whose product the catalogue lacks. Without a catalogue,
    clean reviews are written as they are and that count is left out. Readers keep the earlier
    version if the run fails, as it does when the catalogue repeats a product_id. Returns the
    folder of the new version.
    """

    def write(version: str) -> None:
        rows, missing = clean_reviews(raw), []
        if catalogue is not None:
            known = catalogue.withColumn("in_catalogue", F.lit(True))
            rows = enrich_products(rows, known, ("brand", "title", "main_category", "in_catalogue"))
            rows = rows.withColumn("in_catalogue", F.col("in_catalogue").isNotNull())
            missing = [F.count_if(~F.col("in_catalogue")).alias("no_product")]
        rows = with_year_month(rows, "review_date")
        write_partitioned(rows, f"{version}/reviews")
        rows = raw.sparkSession.read.schema(rows.schema).parquet(f"{version}/reviews")
        write_by_category(reviews_daily(rows.drop("y", "m"), missing), f"{version}/daily")

    return publish(raw.sparkSession, out, write)


def reviews_etl_with_products(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs of the review job with the catalogue join, with the reviews of unknown
    products."""
    out = fresh_path(spark, "reviews_with_products")
    reviews_etl_enriched(raw_reviews(spark, root), out, products(spark, root))
    daily = spark.read.schema(f"{REVIEWS_DAILY}, no_product bigint")
    daily = daily.parquet(f"{current_version(spark, out)}/daily")
    daily = daily.withColumn("category", category_of_folder())
    return daily.select(*DAILY_COLUMNS[:5], "no_product", "y", "m")


def reviews_brand_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, distinct products, mean rating and verified share per brand.

    Reviews are first aggregated per product (map-side, so a product with a large share
    of all reviews costs one partial row per task); only that per-product table is joined
    to the catalogue and summed per brand. Unknown products and null brands form the
    null-brand group.
    """
    clean = clean_reviews(raw_reviews(spark, root))
    per_product = clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("star_rating").alias("_stars"),
        F.count_if(F.col("verified_purchase") == "Y").alias("_verified"),
    )
    with_brand = enrich_products(per_product, products(spark, root), columns=("brand",))
    return with_brand.groupBy("brand").agg(
        F.sum("_n").alias("n_reviews"),
        F.count("product_id").alias("n_products"),
        (F.sum("_stars") / F.sum("_n")).alias("avg_rating"),
        (F.sum("_verified") / F.sum("_n")).alias("p_verified"),
    )


def reviews_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Review ids delivered on more than one row, with copies and distinct files.

    Both counts are aggregated in each task before any shuffle: (id, file) pairs are
    de-duplicated map-side and copies are counted as partial sums, so an id delivered
    on a third of all rows ships a few rows per task instead of all of its copies.
    """
    raw = raw_reviews(spark, root).select("review_id", "source_file")
    return (
        raw.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
        )
        .filter(F.col("copies") > 1)
    )


MERGED_COLUMNS = [
    "review_id",
    "review_date",
    "product_category",
    "star_rating",
    "verified_purchase",
    "helpful_votes",
    "product_id",
]
MERGED_SCHEMA = (
    "review_id string, review_date date, product_category string, star_rating int, "
    "verified_purchase string, helpful_votes int, product_id string"
)


def create_review_table(spark: SparkSession, target: str) -> None:
    """Creates an empty review table at ``target`` (fails if one exists)."""
    spark.createDataFrame([], MERGED_SCHEMA).write.mode("errorifexists").parquet(target)


def merge_new_reviews(spark: SparkSession, clean: DataFrame, target: str) -> int:
    """Appends to the review table at ``target`` the reviews whose id it lacks.

    Incoming copies of one review are collapsed first; ids already stored are removed
    with an anti join on ``review_id``, so merging the same input again adds nothing.
    The new rows are checkpointed before the append, so the write never reads the files
    it is adding. Returns the number of rows added.
    """
    incoming = clean.select(*MERGED_COLUMNS).dropDuplicates(["review_id"])
    existing = spark.read.schema(MERGED_SCHEMA).parquet(target)
    incoming = incoming.join(existing.select("review_id"), "review_id", "left_anti")
    ensure_checkpoint_dir(spark)
    new_rows = incoming.checkpoint(eager=True)
    added = new_rows.count()
    new_rows.write.mode("append").parquet(target)
    return added


def reviews_dedup_merge(spark: SparkSession, root: str) -> DataFrame:
    """The review table after merging all clean reviews into an empty table twice: one
    row per review id, and the second merge adds nothing."""
    clean = clean_reviews(raw_reviews(spark, root))
    target = fresh_path(spark, "reviews_merged")
    create_review_table(spark, target)
    merge_new_reviews(spark, clean, target)
    merge_new_reviews(spark, clean, target)
    return spark.read.schema(MERGED_SCHEMA).parquet(target)


def read_review_files(spark: SparkSession, root: str, pairs=None, multiline: bool = True) -> DataFrame:
    """Raw review TSV files under ``root`` (laid out ``category/YYYY/*``) as text, with
    ``source_file``; only the chosen (category, year) folders when ``pairs`` is given.
    Quoted empty fields are empty text, unquoted ones null. ``multiline`` allows line breaks
    in quoted fields; without it, large files are read by several tasks. Fails on a missing
    folder."""
    from ridgeline.sources.files import csv_scan_multi, reviews_scan_partitions, with_relative_path
    from ridgeline.schemas import REVIEW_RAW_COLUMNS

    options = {"nullValue": "\\N"}
    if pairs is not None:
        raw = reviews_scan_partitions(spark, root, pairs, multiLine=multiline, **options)
        return raw.select(*REVIEW_RAW_COLUMNS, "source_file")
    raw = csv_scan_multi(
        spark, root, "\t", "*.tsv", multiline=multiline, columns=REVIEW_RAW_COLUMNS, recursive=True, **options
    )
    return with_relative_path(raw, root).select(*REVIEW_RAW_COLUMNS, "source_file")


def reviews_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per category (exact text, null a group): clean reviews and how many gave each of
    the five ratings, with the share of five-star reviews."""
    clean = clean_reviews(raw_reviews(spark, root))
    stars = [F.count_if(F.col("star_rating") == k).alias(f"n_{k}_star") for k in range(1, 6)]
    agg = clean.groupBy(F.col("product_category").alias("category")).agg(
        F.count(F.lit(1)).alias("n_reviews"), *stars
    )
    return agg.withColumn("p_5_star", F.col("n_5_star") / F.col("n_reviews"))


def reviews_helpful_votes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 95th percentile of helpful votes per category over clean reviews
    with a vote count; the counts are heavy-tailed, so means alone mislead."""
    from ridgeline.operators.quantiles import exact_quantiles

    clean = clean_reviews(raw_reviews(spark, root)).select(
        F.col("product_category").alias("category"),
        F.col("helpful_votes").cast("double").alias("votes"),
    )
    return exact_quantiles(clean, ["category"], "votes", {"p50": 0.5, "p95": 0.95})
