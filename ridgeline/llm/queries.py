"""The operators applied to whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.class_lm import fit_classes, score_texts
from ridgeline.llm.contamination import find_contamination
from ridgeline.llm.fingerprints import fingerprint_documents
from ridgeline.llm.line_dedup import drop_repeated_lines
from ridgeline.llm.main_text import extract_main_text
from ridgeline.llm.near_duplicates import near_duplicates
from ridgeline.llm.packing import pack_documents
from ridgeline.llm.quality import fit_quality, score_quality
from ridgeline.llm.resampling import draw_highest, importance_scores
from ridgeline.llm.sharding import assign_shards
from ridgeline.llm.urls import judge_urls
from ridgeline.sources.tables import read_table

URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
#: Texts with a lower score count as low quality.
LEAST_QUALITY = 0.3


def _fold(id: str) -> Column:
    """Fifth of the rows, 0 to 4, by the checksum of the id."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 5


def default_tokenizer() -> str:
    """Rank file of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; the fold with checksum 0 is held out of training."""
    documents = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(_fold("doc_id") != 0)
    scored = score_quality(documents.select("doc_id", "text"), fit_quality(documents, labels))
    return scored.select(
        "doc_id",
        (_fold("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences of 2048 tokens."""
    packed = pack_documents(read_table(spark, root, "documents"), default_tokenizer())
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every page's url by fixed rules, else by labelled path templates."""
    return judge_urls(read_table(spark, root, "pages"), read_table(spark, root, "labels"), URL_RULES)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document before and after an edit, and how alike they are."""
    return fingerprint_documents(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicates(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words or more that earlier ones have."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard, place in it and next shard of every document, by its id alone."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(rows, [1.0] * 8)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of every document; the fold with checksum 1 is held out."""
    documents = read_table(spark, root, "documents")
    model = fit_classes(documents.where(_fold("doc_id") != 1))
    return score_texts(documents, model).select(
        "doc_id",
        (_fold("doc_id") == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram").alias("base_score"),
        "score",
        "perplexity",
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(documents, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document for the benchmark's text, and the twentieth part that is drawn."""
    documents = read_table(spark, root, "documents")
    drawn = draw_highest(importance_scores(documents, read_table(spark, root, "benchmark")))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
