"""Benchmark contamination: one Aho-Corasick automaton over all item windows.

Texts are normalised to lower-case words with one blank between them. The automaton holds
every run of ``window`` words of every benchmark item and goes once over a normalised text;
matches are mapped back to character positions of the original text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ridgeline.llm.columns import unused
from ridgeline.llm.text import ALPHANUMERIC, utf8
from ridgeline.session import stored

#: Windows of one automaton, about 100 MB. A larger benchmark takes one pass over the documents per
#: so many; only those of one pass are ever sent to the tasks at once.
MAX_WINDOWS = 40_000

_NORMAL = bytes(c if ALPHANUMERIC[c] else 32 for c in bytes(range(256)).lower())
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

#: What is added to every document, and what one scan hands on to the next.
SPAN = T.StructType().add("start", T.LongType()).add("stop", T.LongType())
ITEMS = T.StructField("items", T.ArrayType(T.StringType()))
FOUND = T.StructType().add("n_words", T.LongType()).add("n_hit", T.LongType()).add(ITEMS).add("spans", T.ArrayType(SPAN))
STATE = T.StructType().add("hits", T.ArrayType(T.LongType())).add(ITEMS)


def normalised(text: bytes) -> str:
    """Lower-case words with one blank around each; one character per UTF-8 byte."""
    return (b" " + b" ".join(text.translate(_NORMAL).split()) + b" ").decode("latin-1")


def windows_of(text: bytes, window: int) -> Iterator[str]:
    """Every run of ``window`` words, or all words of a shorter text that has any."""
    words = text.translate(_NORMAL).split()  # as bytes: in latin-1, parts of letters such as "à" are blanks
    for at in range(max(len(words) - window + 1, min(len(words), 1))):
        yield normalised(b" ".join(words[at : at + window]))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """Add to each document the words that stand in a run of words it shares with an item.

    A shared run has ``window`` words, or all words of a shorter item. The new columns are
    ``n_words``, ``n_hit`` (words inside any shared run), ``items`` (ids, as text, of the
    items with a shared run; each once, sorted) and ``spans`` (start and stop characters of
    the hit passages in the original text); existing columns with these names are replaced,
    all others stay. Null and empty texts have no words. An item without id still marks
    words but is not listed; items without words match nothing. Repeated rows are judged
    alike.
    """
    patterns = stored(benchmark_windows(benchmark, item, item_text, window), "benchmark-windows")
    passes = max(math.ceil(patterns.count() / MAX_WINDOWS), 1)
    part = F.pmod(F.xxhash64("pattern"), F.lit(passes))
    found = documents.drop(*FOUND.names)
    kept, state = [*found.schema], unused(found, "state")
    for n in range(passes):
        block = {r.pattern: r.ids for r in patterns.where(part == n).collect()}
        last = n == passes - 1
        added = [*FOUND] if last else [T.StructField(state, STATE)]
        found = found.mapInArrow(_scan(block, text, state, last), T.StructType(kept + added))
        if not last:  # so that no task holds the automata of two passes
            found = stored(found, "scanned-documents")
    return found


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Every different run of ``window`` words (``pattern``) with the ``ids`` of its items."""
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(text).alias("text")).dropna(subset=["text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id, whole in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                windows = windows_of(whole, window)
                while some := list(islice(windows, MAX_WINDOWS)):
                    columns = [pa.array(some, pa.string()), pa.array([id] * len(some), pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["pattern", "id"])

    return items.mapInArrow(run, "pattern string, id string").groupBy("pattern").agg(F.collect_set("id").alias("ids"))


def _scan(patterns: dict[str, list[str]], text: str, state: str, last: bool) -> Callable:
    """Scan texts for the patterns; the last scan sums up what all scans have found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for pattern, items in patterns.items():
            automaton.add_word(pattern, (pattern.count(" ") - 1, items))
        if patterns:
            automaton.make_automaton()
        for batch in batches:
            data, bounds = utf8(batch.column(text))
            names = [c for c in batch.schema.names if c != state]
            earlier = batch.column(state).to_pylist() if state in batch.schema.names else None
            rows = []
            for row in range(len(batch)):
                raw = data[bounds[row] : bounds[row + 1]].tobytes()
                words = normalised(raw)
                hits, items = (earlier[row]["hits"], set(earlier[row]["items"])) if earlier else ([], set())
                at = seen = 0
                for end, (length, ids) in automaton.iter(words) if patterns else ():
                    seen += words.count(" ", at, end + 1)
                    at = end + 1
                    hits += [seen - 1 - length, seen - 1]
                    items.update(ids)
                if last:
                    total = words.count(" ") - 1 if len(words) > 2 else 0
                    n_hit, spans = _passages(raw, total, hits)
                    rows.append({"n_words": total, "n_hit": n_hit, "items": sorted(items), "spans": spans})
                else:
                    rows.append({"hits": hits, "items": sorted(items)})
            found = pa.array(rows, to_arrow_type(FOUND if last else STATE))
            added = dict(zip(FOUND.names, found.flatten())) if last else {state: found}
            arrays = [*batch.select(names).columns, *added.values()]
            yield pa.RecordBatch.from_arrays(arrays, [*names, *added])

    return run


def _passages(raw: bytes, words: int, hits: list[int]) -> tuple[int, list[dict]]:
    """Number of hit words, and the characters from the first to the last of each hit run."""
    if not hits:
        return 0, []
    edges = np.zeros(words + 1, np.int64)
    np.add.at(edges, hits[::2], 1)
    np.add.at(edges, hits[1::2], -1)
    hit = np.concatenate(([False], np.cumsum(edges) > 0))
    turns = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)
    places = [m.span() for m in _WORD.finditer(raw)]
    characters = np.concatenate(([0], np.cumsum(np.frombuffer(raw, np.int8) >= -64)))
    return int(hit.sum()), [
        {"start": int(characters[places[a][0]]), "stop": int(characters[places[b - 1][1]])} for a, b in turns
    ]
