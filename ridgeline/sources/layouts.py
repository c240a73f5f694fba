"""CSV files whose headers differ: columns are matched by name, file by file.

The first line of every file tells its layout. Spark then scans the folders once for all layouts: a
row finds the places of its columns by the file it comes from. Only the distinct headers and the
layout of each file reach the driver, which lists the files for a scan anyway.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import stored
from ridgeline.sources.files import csv_scan_multi, with_relative_path


def _first_blocks(spark: SparkSession, paths: str | Iterable[str], glob: str, recursive: bool) -> DataFrame:
    """The lines that start in the first block of each file."""
    reader = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", recursive)
    return reader.text([paths] if isinstance(paths, str) else list(paths)).where("_metadata.file_block_start = 0")


def _path_of(uri: str) -> Column:
    """The path that a URI stands for, in which blanks and other characters are escaped."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def file_headers(
    spark: SparkSession, paths: str | Iterable[str], glob: str = "*.csv", recursive: bool = False
) -> DataFrame:
    """``path`` and ``header``, its first line, of every file that has one.

    Lines are looked at in the first block of each file only, and none is parsed.
    """
    at_start = _first_blocks(spark, paths, glob, recursive).select(
        _path_of("_metadata.file_path").alias("path"),
        F.regexp_replace("value", "^\ufeff|\r$", "").alias("line"),
        F.monotonically_increasing_id().alias("at"),
    )
    return at_start.groupBy("path").agg(F.min_by("line", "at").alias("header"))


def files_by_header(
    spark: SparkSession, paths: str | Iterable[str], sep: str = ",", glob: str = "*.csv", recursive: bool = False
) -> list[tuple[list[str], list[str]]]:
    """(column names, paths) of every distinct header."""
    groups = file_headers(spark, paths, glob, recursive).groupBy("header").agg(F.sort_array(F.collect_list("path")))
    found = [(next(csv.reader([header], delimiter=sep)), files) for header, files in groups.collect() if header]
    if not found:
        raise FileNotFoundError(f"no {glob} file with a header in {paths}")
    return sorted(found)


def file_layouts(
    spark: SparkSession, paths: str | Iterable[str], glob: str = "*.csv", recursive: bool = False
) -> DataFrame:
    """``file``, its URI, and ``layout``, a hash of its first line, of every file that has one.

    Only numbers are kept of the lines, so that they are aggregated without being sorted.
    """
    lines = _first_blocks(spark, paths, glob, recursive).select(
        F.col("_metadata.file_path").alias("file"),
        F.xxhash64("value").alias("layout"),
        F.monotonically_increasing_id().alias("at"),
    )
    return lines.groupBy("file").agg(F.min_by("layout", "at").alias("layout"))


def _headers_of_layouts(spark: SparkSession, files: DataFrame, sep: str) -> list[tuple[list[str], str, int]]:
    """(column names, path of one file, layout) of every layout whose header isn't empty."""
    one = files.groupBy("layout").agg(F.min("file").alias("file")).select("layout", _path_of("file").alias("path"))
    layouts = {row.path: row.layout for row in one.collect()}
    headers = file_headers(spark, layouts, "*").collect() if layouts else []
    return sorted((next(csv.reader([h.header], delimiter=sep)), h.path, layouts[h.path]) for h in headers if h.header)


def csv_scan_layouts(
    spark: SparkSession,
    paths: str | Iterable[str],
    columns: Mapping[str, Sequence[str]],
    needed: Sequence[str] = (),
    sep: str = ",",
    glob: str = "*.csv",
    root: str | None = None,
    recursive: bool = False,
    **options,
) -> DataFrame:
    """All ``glob`` files as one text table of ``columns`` and ``source_file``.

    ``columns`` maps each column to the other names it may have. A file without a column has
    nulls there, or fails the read if the column is ``needed``; so does a header that has a
    column twice. Duplicate rows are kept. ``source_file`` is relative to ``root`` if given. Other
    ``options`` go to the CSV reader.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = stored(file_layouts(spark, paths, glob, recursive), "file-layouts")
    found = _headers_of_layouts(spark, files, sep)
    if not found:
        raise FileNotFoundError(f"no {glob} file with a header in {paths}")
    values = {column: F.lit(None).cast("string") for column in columns}
    for column, others in columns.items():
        layouts_at = defaultdict(list)
        for names, file, layout in found:
            places = [at for at, name in enumerate(names) if name in (column, *others)]
            if len(places) > 1 or (column in needed and not places):
                raise ValueError(f"{len(places)} columns {column} in the header of {file}")
            for at in places:
                layouts_at[at].append(layout)
        for at, layouts in layouts_at.items():
            values[column] = F.when(F.col("layout").isin(layouts), F.col(f"c{at}")).otherwise(values[column])
    # one place more than any header has is never read: Spark then takes lines of any length
    places = [f"c{at}" for at in range(max(len(names) for names, _, _ in found) + 1)]
    table = csv_scan_multi(spark, paths, sep, glob, columns=places, recursive=recursive, enforceSchema=True, **options)
    table = with_relative_path(table, root) if root else table.withColumn("source_file", F.col("_metadata.file_path"))
    known = files.where(F.col("layout").isin([layout for _, _, layout in found]))
    rows = table.withColumn("file", F.col("_metadata.file_path")).join(F.broadcast(known), "file")
    return rows.select(*[value.alias(column) for column, value in values.items()], "source_file")
