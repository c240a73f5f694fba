"""Cleaning and packing of a text corpus in five stages.

Each stage is a function of (spark, docs, folder of tables) on what the stage before has
kept. ``run`` applies all of them to the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.columns import back, renamed, unused
from ridgeline.llm.contamination import FOUND, find_contamination
from ridgeline.llm.line_dedup import drop_repeated_lines
from ridgeline.llm.near_duplicates import one_of_each_class
from ridgeline.llm.packing import pack_documents
from ridgeline.llm.quality import fit_quality, score_quality
from ridgeline.llm.queries import LEAST_QUALITY, default_tokenizer
from ridgeline.session import fresh_path
from ridgeline.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on all labels, rejects."""
    network = fit_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    score = unused(docs, "score")
    return score_quality(docs, network, score=score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents of which nothing is left."""
    apart = renamed(docs, "removed_lines")
    changed = F.col("removed_lines") > 0
    left = drop_repeated_lines(docs.withColumnsRenamed(apart)).where(~changed | F.col("text").rlike(r"\S"))
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return left.withColumn("n_chars", n_chars).drop("removed_lines").withColumnsRenamed(back(apart))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    return one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    apart = renamed(docs, *FOUND.names)
    found = find_contamination(docs.withColumnsRenamed(apart), read_table(spark, root, "benchmark"))
    return found.where("n_hit = 0").drop(*FOUND.names).withColumnsRenamed(back(apart))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, as pieces of training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeats),
    ("near-duplicate join", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order, each written under the shared folder and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus/" + name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
