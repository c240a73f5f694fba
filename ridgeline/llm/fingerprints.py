"""Homomorphic document fingerprints: sums of wide vectors hashed from paragraphs.

A paragraph is one line. Its vector has 8 lanes of 64 bits that depend on every byte of it
and 256 lanes of 32 bits that count its runs of three words with random signs; no text has so
many runs that a lane overflows. A document's fingerprint is the sum of its paragraphs'
vectors, modulo 2**64 and 2**32, so the order of paragraphs does not matter and a paragraph
is inserted or deleted by one addition or subtraction. Equal fingerprints
mean equal multisets of paragraphs; the signed counts tell how alike two documents are.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.text import NOT_BLANK, shingles, words

EXACT_LANES = 8
WORD_LANES = 256
#: Lines of about so many bytes are hashed at once.
SLICE_BYTES = 1 << 22


class Fingerprint:
    """Sum of paragraph vectors; add and subtract fingerprints with + and -."""

    __slots__ = ("exact", "words")

    def __init__(self, exact: np.ndarray, words: np.ndarray):
        self.exact, self.words = exact, words

    @classmethod
    def of(cls, text: bytes) -> Fingerprint:
        """Fingerprint of all paragraphs of a UTF-8 text; an empty text has one empty one."""
        digests = b"".join(blake2b(line, digest_size=8 * EXACT_LANES).digest() for line in text.split(b"\n"))
        exact = np.frombuffer(digests, "<u8").reshape(-1, EXACT_LANES).sum(0, dtype=np.uint64)
        counts = np.zeros(2 * WORD_LANES, np.int64)
        at = 0
        while at < len(text):
            to = at + SLICE_BYTES
            if to < len(text):  # behind a line's end, so that no run of words is split
                to = text.rfind(b"\n", at, to) + 1 or text.find(b"\n", to) + 1 or len(text)
            data = np.frombuffer(text[at:to], np.uint8)
            lines = np.concatenate(([0], np.flatnonzero(data == 10) + 1, [len(data)]))
            runs = shingles(*words(data, lines, NOT_BLANK)[2:], 3)[0]
            lanes = (runs >> np.uint64(55)).astype(np.int64)
            counts += np.bincount(lanes, minlength=2 * WORD_LANES)
            at = to
        return cls(exact, (counts[:WORD_LANES] - counts[WORD_LANES:]).astype(np.uint32))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.words + other.words)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.words - other.words)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Fingerprint) and str(self) == str(other)

    def __hash__(self) -> int:
        return hash(str(self))

    def __str__(self) -> str:
        return base64.b64encode(self.exact.astype("<u8").tobytes() + self.words.astype("<u4").tobytes()).decode()

    def likeness(self, other: Fingerprint) -> float:
        """1 for equal documents, else the cosine of the signed word counts, 0 at least."""
        if np.array_equal(self.exact, other.exact):
            return 1.0
        a, b = (x.words.astype(np.int32).astype(np.float64) for x in (self, other))
        size = np.sqrt((a @ a) * (b @ b))
        return float(min(max(a @ b / size, 0.0), 1.0)) if size else 0.0


def edited(text: bytes, following: bytes, share: int = 3) -> tuple[bytes, int, int]:
    """``text`` with its last 1/``share`` replaced by as much of the start of ``following``.

    Lengths are in code points. Returns the edited text and its first changed byte, and the
    number of code points of ``text``.
    """
    starts = np.flatnonzero(np.frombuffer(text, np.int8) >= -64)
    n = len(starts)
    change = n // share
    if not change:
        return text, len(text), n
    keep = int(starts[n - change])
    heads = np.flatnonzero(np.frombuffer(following[: 4 * change + 4], np.int8) >= -64)
    return text[:keep] + following[: int(heads[change]) if len(heads) > change else len(following)], keep, n


def fingerprint_documents(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, and again after an edit taken from its neighbour.

    The neighbour is the next document in descending order of ``id`` (after the last comes
    the first; equal ids are ordered by text, and ids that are null come last). The edit
    replaces the last third of the text by as many characters from the neighbour's start; its
    fingerprint is derived from the first one by taking away the paragraphs that changed and
    adding the new ones. Returns ``id``, ``n_chars``, ``edited_text``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``: how alike the document is to
    its edited text and to its neighbour. Null texts are empty; other columns are left out.
    A table of one document is its own neighbour.
    """
    rows = documents.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = _cuts(rows.select("id"), parts)
    rows = rows.withColumn("part", F.when(F.col("id").isNull(), len(cuts)).otherwise(_number_above("id", cuts)))
    # the first document of a part also goes, as a guest, to the part before it
    tops = rows.groupBy("part").agg(F.max("id").alias("top")).collect()
    tops = sorted((r.part, r.top) for r in tops)
    visits = [(here, top, before) for (here, top), (before, _) in zip(tops, tops[-1:] + tops[:-1])]
    visits = documents.sparkSession.createDataFrame(
        visits, T.StructType([rows.schema["part"], T.StructField("top", rows.schema["id"].dataType), T.StructField("before", T.IntegerType())])
    ).withColumnRenamed("part", "here")
    own = F.struct(F.col("part"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("before").alias("part"), F.lit(True).alias("guest"))
    is_top = (F.col("part") == F.col("here")) & F.col("id").eqNullSafe(F.col("top"))
    laid = (
        rows.join(F.broadcast(visits), is_top, "left")
        .select("id", "text", F.explode(F.when(F.col("here").isNull(), F.array(own)).otherwise(F.array(own, visit))).alias("at"))
        .select("id", "text", "at.part", "at.guest")
        .repartitionById(parts, "part")
        .sortWithinPartitions("part", "guest", F.desc_nulls_last("id"), "text")
    )
    schema = T.StructType(
        [
            documents.schema[id],
            T.StructField("n_chars", T.LongType()),
            T.StructField("edited_text", T.StringType()),
            T.StructField("fingerprint", T.StringType()),
            T.StructField("edited_fingerprint", T.StringType()),
            T.StructField("near_edited", T.DoubleType()),
            T.StructField("near_next", T.DoubleType()),
        ]
    )
    return laid.mapInArrow(_follow(schema.names), schema)


def _cuts(ids: DataFrame, parts: int) -> list:
    """Ids that cut the table into about equal parts, in descending order."""
    if parts == 1:
        return []
    shares = [k / parts for k in range(1, parts)]
    found = ids.agg(F.percentile_approx("id", shares, 100 * parts)).first()[0] or []
    return sorted(set(found), reverse=True)


def _number_above(id: str, cuts: list) -> Column:
    """How many of the ``cuts``, which descend, are above ``id``, by binary search."""
    if not cuts:
        return F.lit(0)
    bounds = F.array(*map(F.lit, cuts))
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])

    def search(found: Column, step: Column) -> Column:
        # beyond the last bound there is null, which is not above
        return F.when(F.get(bounds, found + step - 1) > F.col(id), found + step).otherwise(found)

    return F.aggregate(steps, F.lit(0), search)


def _follow(names: list[str]) -> Callable:
    """Walk through sorted parts, each document together with the one after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the document before, which waits for its neighbour
        type_ = None

        def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
            nonlocal held
            for id, text, part, guest in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.encode()
                if held is None or held[2] != part:
                    held = None if guest else (id, text, part, Fingerprint.of(text))
                    continue
                own, before, _, print_ = held
                following = Fingerprint.of(text)
                changed, keep, n = edited(before, text)
                line = before.rfind(b"\n", 0, keep) + 1
                edit = print_
                if keep < len(before):
                    edit = print_ - Fingerprint.of(before[line:]) + Fingerprint.of(changed[line:])
                yield (own, n, changed.decode(), str(print_), str(edit), print_.likeness(edit), print_.likeness(following))
                held = None if guest else (id, text, part, following)

        for batch in batches:
            type_ = batch.column(0).type
            for at in range(0, len(batch), 500):
                rows = list(rows_of(batch.slice(at, 500)))
                if rows:
                    kinds = [type_, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run
