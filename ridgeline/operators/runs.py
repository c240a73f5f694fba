"""Benchmark run records: validation, normalisation and per-run stage latencies.

A result file is one JSON document. Each file is parsed once into a VARIANT value with
``try_parse_json`` and every field is read from that value, all inside the JVM. Key
presence is taken from ``json_object_keys``, so a key with a null value still counts, as
the record format requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.parse import try_double
from ridgeline.schemas import RUN_MEASURES

# A string, or a bare NaN or Infinity outside of any, in a JSON document.
STRING_OR_NON_FINITE = r'("(?:[^"\\]++|\\.)*+")|NaN|-?Infinity'
# Fields of a run record, read by a parser that takes the last of repeated keys.
RECORD_FIELDS = ["run_id", "timestamp", "stack", "dataset", *RUN_MEASURES, "latency_sec", "ok"]

RUN_COLUMNS = [
    "_file",
    "run_id",
    "timestamp",
    "stack",
    "dataset",
    "dataset_group",
    *RUN_MEASURES,
    "ok",
]

VERDICTS = ("valid", "invalid_json", "not_object", "no_stack_key", "no_latency_key")


def normalised_path(path: Column | str) -> Column:
    """The path with backslashes turned into '/'."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(c, r"\\", "/")


def json_files(files: DataFrame) -> DataFrame:
    """Rows whose path ends in '.json' (case matters; names starting with '_' included)."""
    return files.filter(F.col("path").endswith(".json"))


def with_document(files: DataFrame) -> DataFrame:
    """Adds ``_doc`` (the parsed document, null when invalid) and ``_keys`` (top-level
    keys, null unless the document is an object).

    A text is one document if it can stand as one value of an object. Bare NaN and
    Infinity values, which the parser refuses, are read as null numbers; text in quotes stays
    as it is. Of repeated keys the last counts.
    """
    text = F.when(_is_document("content"), F.col("content")).otherwise(_finite("content"))
    whole = files.withColumn("_text", text).withColumn("_text", F.when(_is_document("_text"), F.col("_text")))
    record = F.from_json("_text", ", ".join(f"{name} variant" for name in RECORD_FIELDS))
    return (
        whole.withColumn("_doc", F.coalesce(F.try_parse_json("_text"), F.try_parse_json(F.to_json(record))))
        .withColumn("_keys", F.json_object_keys("_text"))
        .drop("_text")
    )


def _is_document(text: str) -> Column:
    """Whether the text is one JSON document and nothing else."""
    # the parser stops where the object ends, so a text that ends it early hides the last key
    inside = F.json_object_keys(F.concat(F.lit('{"text":'), F.col(text), F.lit(',"end":0}')))
    return F.coalesce(inside == F.array(F.lit("text"), F.lit("end")), F.lit(False))


def _finite(text: str) -> Column:
    """The JSON text with null for each bare NaN or Infinity.

    Every string and every such value gets a mark behind it that JSON never contains; a mark
    that is not behind a string then stands for the value.
    """
    marked = F.regexp_replace(text, STRING_OR_NON_FINITE, "$1\0")
    return F.replace(F.replace(marked, F.lit('"\0'), F.lit('"')), F.lit("\0"), F.lit("null"))


def _has_key(name: str) -> Column:
    return F.coalesce(F.array_contains("_keys", name), F.lit(False))


def verdict() -> Column:
    """The first reason a parsed file is not a run record, or 'valid'."""
    has_latency = _has_key("latency_total_s") | _has_key("latency_sec")
    return (
        F.when(F.col("_doc").isNull(), F.lit("invalid_json"))
        .when(F.col("_keys").isNull(), F.lit("not_object"))
        .when(~_has_key("stack"), F.lit("no_stack_key"))
        .when(~has_latency, F.lit("no_latency_key"))
        .otherwise(F.lit("valid"))
    )


def _text(name: str) -> Column:
    return F.try_variant_get("_doc", f"$.{name}", "string")


def _number(name: str) -> Column:
    return try_double(_text(name))


def dataset_group(dataset: Column, volume_gb: Column) -> Column:
    """'10gb' when the lower-cased dataset name contains '10gb' or the volume is at least
    8 GB, otherwise '1gb'."""
    by_name = F.coalesce(F.lower(dataset).contains("10gb"), F.lit(False))
    by_volume = F.coalesce(volume_gb >= 8.0, F.lit(False))
    return F.when(by_name | by_volume, F.lit("10gb")).otherwise(F.lit("1gb"))


def validate_run_files(files: DataFrame) -> DataFrame:
    """One row per JSON result file: ``_file`` and its ``verdict``."""
    docs = with_document(json_files(files))
    return docs.select(normalised_path("path").alias("_file"), verdict().alias("verdict"))


def parse_runs(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid run records of the JSON result files as one typed table, one row per file.

    ``latency_total_s`` takes its own value whenever that key exists, even null, and the
    legacy ``latency_sec`` only when it does not. Numbers may be JSON numbers or numeric
    text; anything else, NaN included, is null. ``ok`` is null unless a boolean.
    ``keep`` names extra input columns to carry along (for example ``modified_at``).
    """
    docs = with_document(json_files(files)).filter(verdict() == "valid")
    ok_type = F.schema_of_variant(F.try_variant_get("_doc", "$.ok", "variant"))
    latency = F.when(_has_key("latency_total_s"), _number("latency_total_s")).otherwise(
        _number("latency_sec")
    )
    measures = {m: _number(m) for m in RUN_MEASURES}
    measures["latency_total_s"] = latency
    typed = docs.select(
        normalised_path("path").alias("_file"),
        _text("run_id").alias("run_id"),
        _text("timestamp").try_cast("timestamp").alias("timestamp"),
        _text("stack").alias("stack"),
        _text("dataset").alias("dataset"),
        *[expr.alias(name) for name, expr in measures.items()],
        F.when(ok_type == "BOOLEAN", F.try_variant_get("_doc", "$.ok", "boolean")).alias("ok"),
        *keep,
    )
    typed = typed.withColumn(
        "dataset_group", dataset_group(F.col("dataset"), F.col("volume_gb_disk"))
    )
    return typed.select(*RUN_COLUMNS, *keep)


def throughput_gb_min(volume_gb: Column, latency_s: Column) -> Column:
    """GB per minute: volume / (latency / 60); null when either is null or latency is 0."""
    return F.try_divide(volume_gb, F.try_divide(latency_s, F.lit(60.0)))


STAGES = ("ingest", "clean", "agg", "export")


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def stage_latency(events: DataFrame) -> DataFrame:
    """Per run: summed duration of each stage, end-to-end latency and distinct events.

    Repeated deliveries of an event (same ``event_id``, hence same run) count once.
    ``latency_total_s`` is the latest end minus the earliest start over all of the run's
    events, set-up included, so it is not the sum of the stages.

    Repeated rows are removed by a hash aggregate on all of the event's columns, which
    spreads a run's events over many tasks and drops copies map-side; the per-run sums
    are then partial aggregates in each task, so a run holding a third of all events
    ships one row per task to its final task, never its events.
    """
    cols = ["run_id", "event_id", "stage", "start_ts", "end_ts"]
    distinct = events.select(*cols).distinct()
    dur = _seconds_between(F.col("start_ts"), F.col("end_ts"))
    stage_sums = [
        F.sum(F.when((F.col("stage") == s) & F.col("end_ts").isNotNull(), dur)).alias(f"t_{s}_s")
        for s in STAGES
    ]
    agg = distinct.groupBy("run_id").agg(
        *stage_sums,
        F.max("end_ts").alias("_last_end"),
        F.min("start_ts").alias("_first_start"),
        F.count(F.lit(1)).alias("n_events"),
    )
    return agg.select(
        "run_id",
        *[f"t_{s}_s" for s in STAGES],
        _seconds_between(F.col("_first_start"), F.col("_last_end")).alias("latency_total_s"),
        "n_events",
    )


def union_runs(*frames: DataFrame) -> DataFrame:
    """Stacks run tables of different shapes by column name; absent columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def round_metric(c: Column | str, digits: int = 3) -> Column:
    """A measure rounded for output (half to even, ``digits`` decimals); round only at the
    very end, never before aggregating."""
    return F.bround(F.col(c) if isinstance(c, str) else c, digits)
