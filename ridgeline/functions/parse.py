"""Column functions that turn raw text into typed values.

Every parser returns null for text it does not accept instead of raising, so that one
bad field never fails a job (Spark 4 runs casts in ANSI mode, where a plain cast raises).
All of them are built-in expressions, evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wall-clock date-time as written in the raw files: YYYY-MM-DD HH:MM:SS.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A calendar date: YYYY-MM-DD.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# A decimal number with an optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# NaN and infinities, any case, optional sign.
NON_FINITE_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)$"
# An integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or null when the text is null or only blanks."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def try_timestamp(c: Column | str) -> Column:
    """YYYY-MM-DD HH:MM:SS text to a zone-less timestamp; anything else gives null.

    The value stays a wall-clock time (``timestamp_ntz``), so clock-change hours and the
    session time zone never shift it. Impossible dates (February 30th, month 13) and
    year 0000 give null; surrounding blanks are ignored.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DATETIME_PATTERN) & ~t.startswith("0000"), t.try_cast("timestamp_ntz"))


def try_date(c: Column | str) -> Column:
    """YYYY-MM-DD text to a date; other layouts, impossible dates and words give null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_PATTERN) & ~t.startswith("0000"), t.try_cast("date"))


def try_double(c: Column | str) -> Column:
    """Decimal text (exponent allowed) to a finite double; NaN, infinities, overflow and
    words give null."""
    t = F.trim(_col(c))
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(d) < F.lit(float("inf"))), d)


def try_int(c: Column | str) -> Column:
    """Integer text, surrounding blanks ignored, to a 32-bit int; fractions and words give null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def day_bucket(ts: Column | str) -> Column:
    """Midnight of the timestamp's calendar day, still as a zone-less timestamp."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def year_text(c: Column | str) -> Column:
    """Zero-padded four-digit year of a date or timestamp, as text."""
    return F.date_format(_col(c), "yyyy")


def month_text(c: Column | str) -> Column:
    """Zero-padded two-digit month of a date or timestamp, as text."""
    return F.date_format(_col(c), "MM")


def path_segment(path: Column | str, index: int) -> Column:
    """The 1-based ``index``-th segment of a '/'-separated relative path, null if it is shorter."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(index))


def wall_clock_seconds(ts: Column | str) -> Column:
    """Seconds of a zone-less timestamp since 1970, as if no clock was ever changed."""
    t = _col(ts)
    return F.unix_date(t.cast("date")) * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60 + F.second(t)


def exact_sum(c: Column | str) -> Column:
    """Sum of doubles accumulated in decimal, so the result does not depend on row order.

    A double sum changes with the order in which partitions are combined; summing the
    values as decimal(38, 8) and converting once at the end gives the same double every
    time. A group with a value or a sum too large for that type, from 1e30 on, gets a plain
    double sum.
    """
    x = _col(c)
    decimals = x.try_cast("decimal(38,8)")
    exact = F.when(F.count(x) == F.count(decimals), F.try_sum(decimals).cast("double"))
    return F.coalesce(exact, F.sum(x))


def exact_avg(c: Column | str) -> Column:
    """Mean of the non-null values, from an order-independent decimal sum; null when none."""
    x = _col(c)
    return F.try_divide(exact_sum(x), F.count(x))


def partial_sum(c: Column | str) -> Column:
    """What ``merged_sum`` needs to know of some of the rows to give their ``exact_sum``."""
    x = _col(c)
    decimals = x.try_cast("decimal(38,8)")
    exact = F.when(F.count(x) == F.count(decimals), F.try_sum(decimals))
    return F.struct(F.count(x).alias("n"), exact.alias("exact"), F.sum(x).alias("plain"))


def merged_sum(part: str) -> Column:
    """The ``exact_sum`` of all rows whose ``partial_sum`` are in column ``part``."""
    unknown = F.count_if((F.col(f"{part}.n") > 0) & F.col(f"{part}.exact").isNull())
    exact = F.when(unknown == 0, F.try_sum(f"{part}.exact").cast("double"))
    return F.coalesce(exact, F.sum(f"{part}.plain"))


def merged_avg(part: str) -> Column:
    """The ``exact_avg`` of all rows whose ``partial_sum`` are in column ``part``."""
    return F.try_divide(merged_sum(part), F.sum(f"{part}.n"))


def weighted_sum(c: Column | str, times: Column) -> Column:
    """Sum of doubles that each count ``times``, in decimal like ``exact_sum``.

    Groups with a value from 1e19 on get a plain double sum.
    """
    x = _col(c)
    decimals = x.try_cast("decimal(27,8)")
    exact = F.when(F.count(x) == F.count(decimals), F.try_sum(decimals * times.cast("decimal(10,0)")).cast("double"))
    return F.coalesce(exact, F.sum(x * times))
