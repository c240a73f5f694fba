"""Type inference for text columns and strict typed reading of raw rows.

Inference is one aggregation over the data: for every column and every candidate type a
boolean ``every`` over the non-empty values, plus a count of such values. The column's
type is the first candidate that fits all of them. The result is a tiny table (one row
per column), the only thing the driver ever sees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.parse import (
    DATETIME_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    NON_FINITE_PATTERN,
    blank_to_null,
    try_date,
    try_int,
    try_timestamp,
)
from ridgeline.session import stored

# Candidate types, in the order they are tried.
CANDIDATES = ("int", "bigint", "double", "timestamp_ntz")


def _fits(t: Column, kind: str) -> Column:
    if kind == "int":
        return t.rlike(INTEGER_PATTERN) & t.try_cast("int").isNotNull()
    if kind == "bigint":
        return t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull()
    if kind == "double":
        return t.rlike(DECIMAL_PATTERN) | t.rlike(NON_FINITE_PATTERN)
    ok = t.rlike(DATETIME_PATTERN) & ~t.startswith("0000")
    return ok & t.try_cast("timestamp_ntz").isNotNull()


def infer_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column, in table order: ``column_name`` and ``inferred_type``.

    Only non-null values that are not blank after trimming count; a column without such
    values, or with one value that fits no candidate, is ``string``.
    """
    columns = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(columns):
        t = blank_to_null(F.col(c).cast("string"))
        aggs.append(F.count(t).alias(f"n{i}"))
        for kind in CANDIDATES:
            aggs.append(F.coalesce(F.bool_and(F.when(t.isNotNull(), _fits(t, kind))), F.lit(True)).alias(f"{kind}{i}"))
    row = df.agg(*aggs)
    entries = []
    for i, c in enumerate(columns):
        chosen = F.lit("string")
        for kind in reversed(CANDIDATES):
            chosen = F.when(F.col(f"{kind}{i}"), F.lit(kind)).otherwise(chosen)
        chosen = F.when(F.col(f"n{i}") > 0, chosen).otherwise(F.lit("string"))
        entries.append(F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), chosen.alias("inferred_type")))
    exploded = row.select(F.explode(F.array(*entries)).alias("e"))
    return exploded.select("e.column_name", "e.inferred_type")


def typed_by(kind: str, c: str) -> Column:
    """Column ``c`` read as ``kind`` with the library's lenient parsers."""
    if kind == "int":
        return try_int(c)
    if kind == "bigint":
        return blank_to_null(F.col(c)).try_cast("bigint")
    if kind == "double":
        t = blank_to_null(F.col(c))
        return F.when(t.rlike(DECIMAL_PATTERN) | t.rlike(NON_FINITE_PATTERN), t.try_cast("double"))
    if kind == "timestamp_ntz":
        return try_timestamp(c)
    return F.col(c)


def with_sampled_types(raw: DataFrame, sample_rows: int) -> DataFrame:
    """Types every text column by its first ``sample_rows`` rows, losing no later value.

    One pass over all rows then counts the values that do not fit; only the types of columns
    that have such values are inferred again, from every row. One row per column reaches the
    driver.
    """
    kinds = {r["column_name"]: r["inferred_type"] for r in infer_types(raw.limit(sample_rows)).collect()}
    misfits = raw.agg(
        *[F.count_if(blank_to_null(c).isNotNull() & typed_by(kind, c).isNull()).alias(c) for c, kind in kinds.items()]
    ).first()
    again = [c for c in kinds if misfits[c]]
    if again:
        kinds |= {r["column_name"]: r["inferred_type"] for r in infer_types(raw.select(*again)).collect()}
    return raw.select(*[typed_by(kind, c).alias(c) for c, kind in kinds.items()])


# Fixed schema of the strict trip reader: column -> type.
STRICT_TRIP_TYPES = {
    "VendorID": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "PULocationID": "int",
    "DOLocationID": "int",
    "total_amount": "double",
    "source_file": "string",
}


def strict_trips(raw: DataFrame) -> DataFrame:
    """Raw trip rows typed under the fixed schema, with ``_malformed`` set on rows where a
    non-empty field fails its type (NaN and infinities parse, as null)."""
    values, flags = [], []
    for c, kind in STRICT_TRIP_TYPES.items():
        v, bad = strict_field(F.col(c), kind)
        values.append(v.alias(c))
        flags.append(bad)
    malformed = F.lit(False)
    for b in flags:
        malformed = malformed | b
    return raw.select(*values, malformed.alias("_malformed"))


def strict_field(text: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, malformed) for one text field under a declared type.

    Blank text is a null value, never malformed. NaN and infinities count as parsed
    doubles and read as null.
    """
    t = blank_to_null(text)
    if kind in ("int", "integer"):
        v = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))
    elif kind in ("bigint", "long"):
        v = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
    elif kind == "double":
        d = t.try_cast("double")
        v = F.when(t.rlike(DECIMAL_PATTERN) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
        return v, t.isNotNull() & v.isNull() & ~F.coalesce(t.rlike(NON_FINITE_PATTERN), F.lit(False))
    elif kind == "timestamp_ntz":
        v = F.when(t.rlike(DATETIME_PATTERN) & ~t.startswith("0000"), t.try_cast("timestamp_ntz"))
    elif kind == "date":
        v = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$") & ~t.startswith("0000"), t.try_cast("date"))
    else:
        return text, F.lit(False)
    return v, t.isNotNull() & v.isNull()


def types_by_file(df: DataFrame, file: str = "source_file") -> DataFrame:
    """Which type every column has in how many files, and which is safe for all of them.

    One row per ``column_name`` and ``file_type`` found, with the number of ``files``, the
    ``first_file`` in binary order and the ``safe_type`` of all values together. Dates count as
    a type here, and a column without values in a file is ``none``. One scan: a file's values
    are reduced to one row, and everything else is taken from those.
    """
    columns = [c for c in df.columns if c != file]
    kinds = (*CANDIDATES, "date")

    def fits(text: Column, kind: str) -> Column:
        return try_date(text).isNotNull() if kind == "date" else _fits(text, kind)

    states = []
    for c in columns:
        text = blank_to_null(F.col(c))
        all_fit = [F.coalesce(F.every(F.when(text.isNotNull(), fits(text, kind))), F.lit(True)).alias(kind) for kind in kinds]
        states.append(F.struct(F.lit(c).alias("column_name"), F.count(text).alias("n"), *all_fit))
    per_file = df.groupBy(file).agg(F.array(*states).alias("states"))
    per_file = stored(per_file.select(file, F.inline("states")), "file-types")

    def first_kind(empty: str) -> Column:
        found = F.lit("string")
        for kind in reversed(kinds):
            found = F.when(F.col(kind), kind).otherwise(found)
        return F.when(F.col("n") > 0, found).otherwise(empty)

    safe = per_file.groupBy("column_name").agg(F.sum("n").alias("n"), *[F.every(kind).alias(kind) for kind in kinds])
    types = per_file.groupBy("column_name", first_kind("none").alias("file_type"))
    types = types.agg(F.count(F.lit(1)).alias("files"), F.min(file).alias("first_file"))
    return types.join(safe.select("column_name", first_kind("string").alias("safe_type")), "column_name")
