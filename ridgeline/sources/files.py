"""File sources: raw CSV/TSV folders, JSON result trees and file-size listings.

Readers never infer types unless asked to (inference is an extra pass over the data) and
never read file contents they do not need: folder choice happens before listing, so only
the chosen folders are listed and read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.parse import path_segment


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def csv_scan(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """One CSV file or folder with a header row, every column as text.

    A missing path raises. Empty fields read as null.
    """
    return spark.read.option("header", True).option("sep", sep).csv(path)


def csv_scan_multi(
    spark: SparkSession,
    paths: str | Iterable[str],
    sep: str = ",",
    glob: str = "*.csv",
    ignore_missing: bool = False,
    multiline: bool = False,
    columns: Sequence[str] | None = None,
    recursive: bool = False,
    **options,
) -> DataFrame:
    """All ``glob`` files of the given folders (not recursive) as one text table.

    Duplicate rows are kept. Header names are checked against the first file
    (``enforceSchema`` off), so a file with reordered or renamed columns fails the read
    instead of silently swapping values. A missing folder, or no such file in any, raises; with
    ``ignore_missing`` files that vanish after listing are skipped. Quoted fields follow
    RFC 4180 (a quote inside is doubled). ``multiline`` allows line breaks inside quoted
    fields, at the price of reading each file in one task instead of in splits.
    ``columns`` names the expected header: the table is then typed as text without a
    planning pass over the files, and each file's header is still checked against it.
    ``recursive`` lists ``glob`` files at any depth below the given folders. Other
    ``options`` go to the CSV reader; ``nullValue="\\N"`` keeps a quoted empty field as
    empty text and reads only unquoted empty fields as null.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("enforceSchema", False)
        .option("pathGlobFilter", glob)
        .option("ignoreMissingFiles", ignore_missing)
        .option("recursiveFileLookup", recursive)
    )
    if columns is not None:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    for k, v in options.items():
        reader = reader.option(k, v)
    found = reader.csv(_as_list(paths))
    # counted in the JVM: ``DataFrame.inputFiles`` fetches the names one by one
    if len(found._jdf.inputFiles()) == 0:
        raise FileNotFoundError(f"no {glob} file in {', '.join(_as_list(paths))}")
    return found


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:/*"


def _normalised_root(root: str) -> str:
    if re.match(_SCHEME, root) is None:
        root = os.path.abspath(root)
    return re.sub(_SCHEME, "/", root.rstrip("/")) + "/"


def with_relative_path(df: DataFrame, root: str, name: str = "source_file") -> DataFrame:
    """Adds the path of each row's file relative to ``root``, with '/' separators."""
    base = _normalised_root(root)
    # Spark gives the path as a URI, in which blanks and other characters are escaped
    path = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    full = F.regexp_replace(path, _SCHEME, "/")
    rel = F.when(full.startswith(base), F.substring(full, len(base) + 1, 1 << 30))
    return df.withColumn(name, rel)


def trips_month_dirs(root: str, service: str, months: Sequence[str]) -> list[str]:
    """Folders ``<root>/<service>/YYYY/MM`` for months given as 'YYYY-MM'."""
    base = root.rstrip("/")
    return [f"{base}/{service}/{ym[:4]}/{ym[5:7]}" for ym in months]


def trips_scan_months(
    spark: SparkSession, root: str, service: str, months: Sequence[str], **options
) -> DataFrame:
    """Raw trip rows of the chosen service months of a ``service/YYYY/MM/*.csv`` tree.

    Only the chosen folders are listed. The folder keys come back as the text columns
    ``service``, ``file_y`` and ``file_m`` and the file's relative path as ``source_file``.
    """
    from ridgeline.schemas import TRIP_RAW_COLUMNS

    dirs = trips_month_dirs(root, service, months)
    raw = csv_scan_multi(spark, dirs, columns=TRIP_RAW_COLUMNS, **options)
    raw = with_relative_path(raw, root)
    return raw.select(
        *[c for c in raw.columns],
        path_segment("source_file", 1).alias("service"),
        path_segment("source_file", 2).alias("file_y"),
        path_segment("source_file", 3).alias("file_m"),
    )


def reviews_partition_dirs(root: str, pairs: Sequence[tuple[str, str | int]]) -> list[str]:
    """Folders ``<root>/<category>/<year>`` for the chosen (category, year) pairs."""
    base = root.rstrip("/")
    return [f"{base}/{cat}/{year}" for cat, year in pairs]


def reviews_scan_partitions(
    spark: SparkSession,
    root: str,
    pairs: Sequence[tuple[str, str | int]],
    fmt: str = "csv",
    **options,
) -> DataFrame:
    """Raw review rows of the chosen (category, year) folders of a ``category/YYYY/*`` tree.

    Only those folders are listed. The folder keys come back as ``part_category`` and
    ``part_year`` and the relative file path as ``source_file``.
    """
    from ridgeline.schemas import REVIEW_RAW_COLUMNS

    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = (
            reader.option("header", True)
            .option("sep", "\t")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("enforceSchema", False)
            .schema(", ".join(f"`{c}` string" for c in REVIEW_RAW_COLUMNS))
        )
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = with_relative_path(reader.load(reviews_partition_dirs(root, pairs)), root)
    return raw.select(
        *raw.columns,
        path_segment("source_file", 1).alias("part_category"),
        path_segment("source_file", 2).alias("part_year"),
    )


def zones_scan(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup CSV as ``LocationID int, Borough, Zone, service_zone``."""
    raw = csv_scan(spark, path)
    return raw.select(
        F.trim("LocationID").try_cast("int").alias("LocationID"),
        "Borough",
        "Zone",
        *[c for c in ("service_zone",) if c in raw.columns],
    )


def json_scan_recursive(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Every ``glob`` file under ``root`` at any depth, one row per file, whatever its name.

    Returns ``path`` (relative to ``root``, '/' separators), ``content`` (the whole file
    text) and ``modified_at``. Unreadable files are skipped; JSON validity is checked later
    by the run parser, so an invalid file still shows up with its verdict.
    """
    from ridgeline.sources.folders import FolderTexts

    spark.dataSource.register(FolderTexts)
    return spark.read.format(FolderTexts.name()).option("glob", glob).load(root)


def input_volume(spark: SparkSession, paths: str | Iterable[str], glob: str = "*") -> DataFrame:
    """Number of files and their total size, in bytes and decimal gigabytes.

    Lists file metadata only; file contents are never read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(_as_list(paths))
        .select("length")
    )
    return files.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
    ).withColumn("volume_gb", F.col("bytes") / F.lit(1e9))


def summary_scan(spark: SparkSession, path: str, numeric: Sequence[str]) -> DataFrame:
    """A run summary CSV read back, the named numeric columns typed as double."""
    raw = csv_scan(spark, path)
    return raw.select(
        *[
            F.col(c).try_cast("double").alias(c) if c in numeric else F.col(c)
            for c in raw.columns
        ]
    )


def csv_skip_malformed(
    spark: SparkSession, paths: str | Iterable[str], fields: Sequence[tuple[str, str]], sep: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Reads CSV files under declared field types and skips every malformed line.

    A line is malformed when it has another number of fields than declared or when a
    non-blank field does not parse as its type (see ``strict_field``). Every file begins with
    a header, whose order is its own; other names than those declared fail the read. Lines are
    read one by one, so quoted fields may not contain line breaks.
    Returns (typed rows, one-row count of kept and skipped lines).
    """
    from ridgeline.session import stored
    from ridgeline.sources.layouts import files_by_header

    checked = []
    for names, files in files_by_header(spark, paths, sep, "*"):
        if sorted(names) != sorted(name for name, _ in fields):
            raise ValueError(f"the header of {files[0]} is not {sep.join(name for name, _ in fields)}")
        checked.append(_strict_lines(spark.read.text(files), names, fields, sep))
    rows = stored(reduce(DataFrame.unionByName, checked), "strict-lines")
    counts = rows.agg(F.count_if(~F.col("_bad")).alias("kept"), F.count_if(F.col("_bad")).alias("skipped"))
    return rows.filter(~F.col("_bad")).drop("_bad"), counts


def _strict_lines(lines: DataFrame, names: list[str], fields: Sequence[tuple[str, str]], sep: str) -> DataFrame:
    """Lines under one header as typed ``fields``, with ``_bad`` for malformed ones."""
    from ridgeline.operators.inference import strict_field

    header = next(iter(lines.take(1))).value
    lines = lines.filter(F.col("value") != header)
    text_schema = ", ".join(f"`{n}` string" for n in names)
    unquoted = F.regexp_replace("value", r'"([^"]|"")*"', "")
    n_fields = F.size(F.split(unquoted, re.escape(sep), -1))
    parsed = lines.select(
        F.from_csv("value", text_schema, {"sep": sep, "quote": '"', "escape": '"'}).alias("t"),
        n_fields.alias("_n"),
    )
    typed, bad = [], F.col("_n") != len(names)
    for n, kind in fields:
        v, b = strict_field(F.col(f"t.`{n}`"), kind)
        typed.append(v.alias(n))
        bad = bad | b
    return parsed.select(*typed, bad.alias("_bad"))


def csv_scan_infer(spark: SparkSession, paths: str | Iterable[str], sep: str = ",") -> DataFrame:
    """CSV files with column types inferred by Spark from every row (an extra pass).

    Every file must have the same header; one with other names or another order fails the read.

    Inferred timestamps are read again as zone-less wall-clock times, so the session
    time zone and clock changes do not shift them.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("inferSchema", True)
    inferred = reader.csv(_as_list(paths)).schema
    fields = []
    for f in inferred.fields:
        kind = "timestamp_ntz" if f.dataType.typeName() == "timestamp" else f.dataType.simpleString()
        fields.append(f"`{f.name}` {kind}")
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("enforceSchema", False)
        .schema(", ".join(fields))
        .csv(_as_list(paths))
    )


def csv_scan_sampled(
    spark: SparkSession, paths: str | Iterable[str], sample_rows: int = 200_000, sep: str = ","
) -> DataFrame:
    """CSV files with column types inferred from their first ``sample_rows`` rows, and from
    all rows where a later value does not fit (see ``with_sampled_types``)."""
    from ridgeline.operators.inference import with_sampled_types

    return with_sampled_types(csv_scan_multi(spark, paths, sep=sep), sample_rows)
