"""Brown class-based bigram language model.

Exchange clustering assigns the most frequent words to classes. Every other word that is not
rare then joins the class that fits best between its neighbours, by counts over the whole corpus.
Rare words share one class, and so do text ends. A text's probability is the product of class transitions and of
each word's share in its class. Word counts cover the whole training corpus: frequent words
are looked up in a bounded table inside the tasks, all others by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.text import NOT_BLANK, blocks, words
from ridgeline.session import ensure_checkpoint_dir

#: Word counts that a task merges before it hands them on.
MERGE_ROWS = 1 << 21


@dataclass
class ClassModel:
    """Counts of a corpus and the classes of its words.

    ``counts`` has a row for each word of the corpus; ``frequent`` (sorted hashes) and
    ``frequent_counts`` hold the most frequent of them. ``clustered`` are the sorted hashes
    of the words with a class in ``classes``. The last two classes are other words and ends.
    """

    counts: DataFrame
    frequent: np.ndarray
    frequent_counts: np.ndarray
    clustered: np.ndarray
    classes: np.ndarray
    transitions: np.ndarray
    in_class: np.ndarray
    texts: int
    tokens: int
    types: int
    other_log_total: float


def fit_classes(
    documents: DataFrame,
    text: str = "text",
    clustered: int = 2000,
    classes: int = 40,
    min_count: int = 3,
    lookup: int = 1 << 20,
) -> ClassModel:
    """Learn from every text of ``documents``; null texts are empty.

    The ``clustered`` most frequent words are exchanged between ``classes`` classes. All others
    with at least ``min_count`` occurrences then get one of these classes too, as far as they are
    among the ``lookup`` most frequent words, of which tasks hold a table. Words are separated by
    white space, with A-Z in lower case.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(text).alias("text"))
    counts = (
        texts.mapInArrow(_count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .checkpoint()
    )
    sizes = counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count"))
    size = counts.agg(F.count("*").alias("types"), F.coalesce(F.sum("count"), F.lit(0)).alias("tokens")).first()
    reach = sizes.toPandas()
    enough = reach[reach["words"].cumsum() <= lookup]
    least = int(enough["count"].min()) if len(enough) else np.iinfo(np.int64).max
    table = counts.where(F.col("count") >= least).toArrow()
    word, count = table["word"].to_numpy().view(np.uint64), table["count"].to_numpy()
    order = np.argsort(word)
    word, count = word[order], count[order]
    top = np.sort(np.lexsort((word, -count))[:clustered])
    n_texts = documents.count()
    n = len(top)
    groups = exchange(_pairs(texts, word[top], np.arange(n + 2)), classes)
    chosen = np.union1d(top, np.flatnonzero(count >= min_count))
    if len(chosen) > n:
        joined = _join_classes(texts, word[top], groups, np.bincount(groups[:n], count[top], classes), word[chosen])
        joined[np.searchsorted(chosen, top)] = groups[:n]
        groups, top, n = np.append(joined, groups[n:]), chosen, len(chosen)
    moves = _pairs(texts, word[top], groups)
    k = classes + 2
    transitions = np.log10((moves + 0.5) / (moves.sum(1, keepdims=True) + 0.5 * k))
    totals = np.bincount(groups[:n], count[top], k)
    others = size.tokens - int(count[top].sum())
    return ClassModel(
        counts, word, count, word[top], groups, transitions,
        np.log10(count[top] / totals[groups[:n]]) if n else np.zeros(0),
        n_texts, size.tokens + n_texts, size.types + (n_texts > 0),
        float(np.log10(others + 0.5 * (size.types - n + 1))),
    )


def _pairs(texts: DataFrame, known: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """How often a token of group j follows one of group i, over all texts.

    ``groups`` are those of the ``known`` words, of all other words and of ends.
    """
    k = int(groups[-1]) + 1
    pairs = np.zeros((k, k), np.int64)
    counted = texts.mapInArrow(_count_pairs(known, groups), "pair long, count long")
    found = counted.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    pairs.ravel()[found["pair"].to_numpy()] = found["count"].to_numpy()
    return pairs


def _join_classes(
    texts: DataFrame, clustered: np.ndarray, groups: np.ndarray, sizes: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """The class that each of the ``wanted`` words fits best, by the classes of its neighbours.

    A word's gain in a class is the log likelihood of its transitions there, less the log of the
    class's size for each occurrence. ``sizes`` are the tokens of each class.
    """
    classes, k = len(sizes), len(sizes) + 2
    moves = _pairs(texts, clustered, groups) + 0.5
    follows = np.log(moves / moves.sum(1, keepdims=True))
    gains = np.concatenate([follows[:, :classes] - np.log(sizes + 0.5), follows[:classes].T])
    names = [f"c{c}" for c in range(classes)]
    spark = texts.sparkSession
    table = spark.createDataFrame([(n, *row) for n, row in enumerate(gains.tolist())], "place int, " + ", ".join(f"{c} double" for c in names))
    seen = texts.mapInArrow(_count_neighbours(clustered, groups, wanted, k), "word int, place int, count long")
    total = seen.repartition("word").join(F.broadcast(table), "place").groupBy("word")
    total = total.agg(*[F.sum(F.col("count") * F.col(c)).alias(c) for c in names])
    every = F.array(*names)
    best = total.select("word", (F.array_position(every, F.array_max(every)) - 1).alias("best")).toArrow()
    out = np.zeros(len(wanted), np.int64)
    out[best["word"].to_numpy()] = best["best"].to_numpy()
    return out


def exchange(pairs: np.ndarray, classes: int, rounds: int = 20) -> np.ndarray:
    """Class of each word: move words one by one to the class that raises the likelihood most.

    ``pairs`` counts how often word j follows word i. Its last two entries, other words and
    ends, keep classes of their own. Stops when no word moves, or after ``rounds`` rounds.
    """
    n = len(pairs) - 2
    group = np.append(np.arange(n) % classes, [classes, classes + 1])
    k = classes + 2
    moves = np.zeros((k, k))
    np.add.at(moves, (group[:, None], group[None, :]), pairs)

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = 0
        for w in np.argsort(-pairs[:n].sum(1), kind="stable"):
            after = np.bincount(group, pairs[w], k)
            before = np.bincount(group, pairs[:, w], k)
            own, here = pairs[w, w], group[w]
            after[here] -= own
            before[here] -= own
            moves[here] -= after
            moves[:, here] -= before
            moves[here, here] -= own
            # likelihood of the class pairs that change when the word joins class c
            row = gain(moves[:classes] + after) - gain(moves[:classes])
            column = gain(moves[:, :classes] + before[:, None]) - gain(moves[:, :classes])
            both = np.diagonal(moves)[:classes]
            diagonal = np.arange(classes)
            value = row.sum(1) + column.sum(0) - row[diagonal, diagonal] - column[diagonal, diagonal]
            value += gain(both + after[:classes] + before[:classes] + own) - gain(both)
            out, into = moves.sum(1)[:classes], moves.sum(0)[:classes]
            value -= gain(out + after.sum() + own) - gain(out) + gain(into + before.sum() + own) - gain(into)
            best = int(value.argmax()) if value.max() > value[here] + 1e-6 else here
            moves[best] += after
            moves[:, best] += before
            moves[best, best] += own
            group[w] = best
            moved += best != here
        if not moved:
            break
    return group


def score_texts(documents: DataFrame, model: ClassModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, each with one end after its words.

    Returns ``id``, ``n_tokens`` (words and the end), ``n_known`` (tokens that the training
    corpus has), ``unigram`` (sum of log10 (count + 1/2) / (tokens + (types + 1) / 2)),
    ``score`` (by the class model) and ``perplexity`` (per token, by the class model). Null
    texts are empty and consist of their end. Repeated rows are scored each on its own.
    """
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    fields = [T.StructField("row", T.LongType()), rows.schema["id"]]
    fields += [T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known")]
    fields += [T.StructField(c, T.DoubleType()) for c in ("unigram", "score")]
    fields += [T.StructField("rest", T.ArrayType(T.LongType()))]
    scored = rows.mapInArrow(_score(model), T.StructType(fields)).checkpoint()
    rest = scored.select("row", F.explode("rest").alias("word")).join(model.counts, "word", "left")
    rest = rest.groupBy("row").agg(
        F.count("count").alias("more_known"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("more"),
    )
    more = F.coalesce("more", F.lit(0.0))
    score = F.col("score") + more
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("unigram") + more).alias("unigram"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        word, place = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return word, np.bincount(place, np.concatenate([c for _, c in held])).astype(np.int64)

    def out(word: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(word), 1 << 18):
            part = slice(at, at + (1 << 18))
            yield pa.RecordBatch.from_arrays([pa.array(word[part].view(np.int64)), pa.array(count[part])], ["word", "count"])

    for batch in batches:
        for _, data, bounds in blocks(batch.column("text")):
            held.append(np.unique(words(data, bounds, NOT_BLANK)[2], return_counts=True))
            if sum(len(w) for w, _ in held) > MERGE_ROWS:
                held = [merged()]
                if len(held[0][0]) > MERGE_ROWS // 2:
                    yield from out(*held.pop())
    if held:
        yield from out(*merged())


def _places(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each hash in sorted ``known`` and whether it is there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def _with_ends(ids: np.ndarray, firsts: np.ndarray, end: int) -> np.ndarray:
    """The texts' word ids with an end before the first and after every text."""
    return np.concatenate(([end], np.insert(ids, firsts[1:], end)))


def _count_pairs(clustered: np.ndarray, groups: np.ndarray) -> Callable:
    n, k = len(clustered), int(groups[-1]) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k**2, np.int64)
        for batch in batches:
            for _, data, bounds in blocks(batch.column("text")):
                _, _, hashes, firsts = words(data, bounds, NOT_BLANK)
                at, found = _places(hashes, clustered)
                ids = groups[_with_ends(np.where(found, at, n), firsts, n + 1)]
                total += np.bincount(ids[:-1] * k + ids[1:], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["pair", "count"])

    return run


def _count_neighbours(clustered: np.ndarray, groups: np.ndarray, wanted: np.ndarray, k: int) -> Callable:
    """How often each wanted word without a class follows each class, and comes before it.

    Places from ``k`` on are the classes behind the word.
    """
    n = len(clustered)

    def out(keys: list[np.ndarray]) -> pa.RecordBatch:
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        word, place = np.divmod(key, 2 * k)
        arrays = [pa.array(word.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(count)]
        return pa.RecordBatch.from_arrays(arrays, ["word", "place", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, data, bounds in blocks(batch.column("text")):
                _, _, hashes, firsts = words(data, bounds, NOT_BLANK)
                at, found = _places(hashes, clustered)
                ids = groups[_with_ends(np.where(found, at, n), firsts, n + 1)]
                own, known = _places(hashes, wanted)
                here = np.flatnonzero(known & ~found)
                # tokens lie behind an end at the start, and behind one more for each earlier text
                token = here + np.searchsorted(firsts[1:], here, "right") + 1
                held += [own[here] * 2 * k + ids[token - 1], own[here] * 2 * k + k + ids[token + 1]]
                if sum(map(len, held)) > 2 * MERGE_ROWS:
                    yield out(held)
                    held = []
        if held:
            yield out(held)

    return run


def _score(model: ClassModel) -> Callable:
    frequent, counts = model.frequent, model.frequent_counts
    clustered, classes, in_class = model.clustered, model.classes, model.in_class
    transitions, other_total, texts = model.transitions, model.other_log_total, model.texts
    n = len(clustered)
    # all words with a class are frequent, so that one search finds both
    class_place = np.full(len(frequent) + 1, n)
    class_place[np.searchsorted(frequent, clustered)] = np.arange(n)
    total = float(np.log10(model.tokens + 0.5 * (model.types + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part, data, bounds in blocks(batch.column("text")):
                _, _, hashes, firsts = words(data, bounds, NOT_BLANK)
                size = np.diff(firsts)
                text = np.repeat(np.arange(len(size)), size)
                at, known = _places(hashes, frequent)
                place = class_place[np.where(known, at, len(frequent))]
                has_class = place < n
                logs = np.zeros(len(hashes))
                logs[known] = np.log10(counts[at[known]] + 0.5)
                ids = _with_ends(place, firsts, n + 1)
                step = transitions[classes[ids[:-1]], classes[ids[1:]]]
                emitted = logs - other_total
                emitted[has_class] = in_class[place[has_class]]
                steps = np.add.reduceat(step, firsts[:-1] + np.arange(len(size)))
                unigram = np.bincount(text, logs, len(size)) + np.log10(texts + 0.5) - (size + 1) * total
                rest = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text[~known], np.arange(len(size) + 1)).astype(np.int32)),
                    pa.array(hashes[~known].view(np.int64)),
                )
                arrays = [
                    pa.array(row + np.arange(len(size))),
                    batch.column("id").slice(part.start, len(size)),
                    pa.array(size + 1),
                    pa.array(np.bincount(text[known], minlength=len(size)) + (texts > 0)),
                    pa.array(unigram),
                    pa.array(steps + np.bincount(text, emitted, len(size))),
                    rest,
                ]
                names = ["row", "id", "n_tokens", "n_known", "unigram", "score", "rest"]
                yield pa.RecordBatch.from_arrays(arrays, names)
                row += len(size)

    return run
