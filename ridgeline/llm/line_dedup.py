"""Removal of repeated passages: winnowing over sentence hashes.

Lines are cut into sentences, at each blank after a full stop, question or exclamation mark;
a line without any is one sentence. Every run of sentences that has at least ``min_words``
words, but not without its first or last sentence, is a window, and the smallest sentence
hash in it is its fingerprint. Two documents that share whole sentences of that length share
a whole window and so its fingerprint, wherever the passage stands, also inside of lines.
Only fingerprints that stand in more than one place
are followed up: around them, windows that are equal sentence by sentence extend the match both ways. Each sentence of a window that stood
earlier already is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.session import stored
from ridgeline.llm.joins import join_per_key
from ridgeline.llm.text import EXACT, NOT_BLANK, blocks, shingles, words

_NOT_LINE_END = np.arange(256) != 10
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
_BETWEEN_SENTENCES = re.compile(r"(?<=[.!?]) ")
_WINDOWS = "id {id}, text_hash long, fingerprint long, windows array<long>, starts array<int>, stops array<int>"


def one_sentence_a_line(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The texts with a line end in place of each blank between two sentences."""
    between = data == 32
    between[1:] &= _ENDS_SENTENCE[data[:-1]]
    between[bounds[:-1][bounds[:-1] < len(data)]] = False
    return np.where(between, np.uint8(10), data)


def sentence_windows(
    data: np.ndarray, bounds: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and fingerprint of every place that has one, and the windows that it stands for.

    The windows' hashes, first and last sentences follow each other place by place; the third
    array has the n + 1 bounds of each place's windows. Sentences are counted from 0 with empty ones, which belong to no window.
    """
    data = one_sentence_a_line(data, bounds)
    starts, ends, hashes, firsts = words(data, bounds, _NOT_LINE_END, EXACT)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    number = breaks[starts] - breaks[bounds[text]]
    word_starts = words(data, bounds, NOT_BLANK)[0]
    before = np.searchsorted(word_starts, np.append(starts, len(data)))
    # for each sentence the shortest window that begins there, and the one that ends there
    last = np.searchsorted(before[1:], before[:-1] + min_words)
    first = np.searchsorted(before[:-1], before[1:] - min_words, "right") - 1
    unit = np.arange(len(starts))
    forward, back = last < firsts[text + 1], first >= firsts[text]
    pairs = np.concatenate([unit[forward] * len(unit) + last[forward], first[back] * len(unit) + unit[back]])
    first, last = np.divmod(np.unique(pairs), max(len(unit), 1))
    lowest, joint = np.empty(len(first), np.int64), np.empty(len(first), np.uint64)
    length = last - first + 1
    for n in np.unique(length):
        rows = np.flatnonzero(length == n)
        run = hashes[first[rows][:, None] + np.arange(n)]
        lowest[rows] = first[rows] + run.argmin(1)
        joint[rows] = shingles(run.ravel(), np.arange(len(rows) + 1) * n, int(n))[0]
    order = np.argsort(lowest, kind="stable")
    place, begins = np.unique(lowest[order], return_index=True)
    inside = np.append(begins, len(order))
    return text[place], hashes[place], inside, joint[order], number[first[order]], number[last[order]]


def repeated_sentences(
    documents: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 50
) -> DataFrame:
    """Sentences of each document that repeat an earlier passage: ``id``, ``text_hash``, ``spans``.

    Earlier means in a document with a smaller id (nulls first, then by hash of the text) or
    further up in the same one without overlap. ``spans`` lists first and last
    sentences.
    """
    rows = documents.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    schema = _WINDOWS.format(id=rows.schema["id"].dataType.simpleString())
    prints = rows.select("text").mapInArrow(_fingerprints(min_words), "fingerprint long")
    shared = stored(prints.groupBy("fingerprint").count().where("count > 1").select("fingerprint"), "fingerprints")
    at = F.explode(F.arrays_zip("windows", "starts", "stops")).alias("at")
    matched = stored(
        rows.mapInArrow(_windows(min_words), schema)
        .join(shared, "fingerprint", "left_semi")
        .select("id", "text_hash", at)
        .select(F.col("at.windows").alias("window"), "id", "text_hash", F.col("at.starts").alias("start"), F.col("at.stops").alias("stop")),
        "windows",
    )
    place = F.struct("id", "text_hash", "start", "stop")
    earliest = matched.groupBy("window").agg(F.min(place).alias("origin"), F.count("*").alias("n"))
    same_text = F.col("id").eqNullSafe(F.col("origin.id")) & (F.col("text_hash") == F.col("origin.text_hash"))
    return (
        join_per_key(matched, earliest.where("n > 1").select("window", "origin"), "window")
        .where(~same_text | (F.col("start") > F.col("origin.stop")))
        .groupBy("id", "text_hash")
        .agg(F.flatten(F.collect_set(F.array("start", "stop"))).alias("spans"))
    )


def _fingerprints(min_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in blocks(batch.column("text")):
                fingerprint = sentence_windows(data, bounds, min_words)[1]
                yield pa.RecordBatch.from_arrays([pa.array(fingerprint.view(np.int64))], ["fingerprint"])

    return run


def _windows(min_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in blocks(batch.column("text")):
                text, fingerprint, inside, *columns = sentence_windows(data, bounds, min_words)
                if len(text):
                    part = batch.slice(rows.start, rows.stop - rows.start).select(["id", "text_hash"])
                    arrays = [*part.take(pa.array(text)).columns]
                    arrays.append(pa.array(fingerprint.view(np.int64)))
                    inside = pa.array(inside.astype(np.int32))
                    columns = [columns[0].view(np.int64), *(c.astype(np.int32) for c in columns[1:])]
                    arrays += [pa.ListArray.from_arrays(inside, pa.array(c)) for c in columns]
                    names = ["id", "text_hash", "fingerprint", "windows", "starts", "stops"]
                    yield pa.RecordBatch.from_arrays(arrays, names)

    return run


def _without(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Texts without the sentences of their spans, and how many lines lost any."""
    out = []
    for whole, places in zip(text, spans):
        if places is None:
            out.append((None, 0))
            continue
        gone = {n for a, b in np.asarray(places).reshape(-1, 2) for n in range(a, b + 1)}
        kept, number, removed = [], 0, 0
        for line in whole.split("\n"):
            sentences = _BETWEEN_SENTENCES.split(line)
            left = [s for n, s in enumerate(sentences, number) if n not in gone]
            number += len(sentences)
            removed += len(left) < len(sentences)
            if len(left) == len(sentences) or any(map(str.strip, left)):
                kept.append(" ".join(left))
        out.append(("\n".join(kept), removed))
    return pd.DataFrame(out, columns=["text", "removed"])


def drop_repeated_lines(
    documents: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 50
) -> DataFrame:
    """Delete passages of at least ``min_words`` words that repeat earlier ones, by sentences.

    The first document that has a passage keeps it; see ``repeated_sentences`` for the order.
    Every row stays, with all its columns; ``text`` is what is left and ``removed_lines`` the
    number of lines deleted in whole or in part. Rows equal in id and text count as one document and are treated
    alike. Null and empty texts stay as they are.
    """
    spans = stored(repeated_sentences(documents, id, text, min_words), "repeated-sentences")
    spans = spans.withColumnsRenamed({"id": "_id", "text_hash": "_hash"})
    rows = documents.drop("removed_lines").select(
        F.struct("*").alias("row"), F.col(id).alias("id"), F.xxhash64(text).alias("text_hash")
    )
    match = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    without = F.pandas_udf(_without, "struct<text: string, removed: bigint>")
    whole = F.col("row")[text]
    left = F.when(F.col("spans").isNull(), whole).otherwise(F.col("cut.text"))
    return (
        rows.join(spans, match, "left")
        .withColumn("cut", without(F.when(F.col("spans").isNotNull(), whole), F.col("spans")))
        .select(F.col("row").withField(text, left).alias("row"), F.col("cut.removed").alias("removed_lines"))
        .select("row.*", "removed_lines")
    )
