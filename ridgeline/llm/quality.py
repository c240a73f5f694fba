"""Quality classifier: a byte-level convolutional network over overlapping chunks.

A filter slides over the text one byte at a time and has a learned weight for every run of
three bytes, so the order of bytes counts. Its responses are added up over chunks of 128 bytes, one
every 64 bytes, which overlap by half and cover the whole text. A filter also sees how far a
chunk repeats itself: the share of its bytes that equal the byte 1 to 32 places before. The
strongest chunk of each filter goes into one logistic unit. The network is trained with numpy
on a bounded sample of labelled rows and applied to Arrow batches inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.text import blocks, utf8

STEP = 64
LAGS = 32
#: Weights of a filter for runs of three bytes, which are hashed; the last one is for padding.
RUNS = 1 << 12
#: Steps that are in memory as numbers of the network at a time, however long a text is.
STEPS = 1024


@dataclass
class Steps:
    """Texts cut into steps of 64 bytes; a chunk is a step and the one behind it.

    ``runs`` has the hashed runs of three bytes that end in each step and ``lags`` its number of equal
    bytes at each lag. ``chunks`` are the first steps of all chunks and ``firsts`` the n + 1
    bounds of each text's chunks.
    """

    runs: np.ndarray
    lags: np.ndarray
    chunks: np.ndarray
    firsts: np.ndarray


@dataclass
class Network:
    """Weights of the filters for runs and lags, their offsets, and the logistic unit."""

    runs: np.ndarray
    lags: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float

    def responses(self, steps: Steps, chunks: np.ndarray) -> np.ndarray:
        """Response of each filter to the given chunks, which follow each other."""
        low, high = (chunks[0], chunks[-1] + 2) if len(chunks) else (0, 0)
        slid = self.runs[steps.runs[low:high]].sum(1) / STEP
        repeated = repetition(steps.lags[chunks] + steps.lags[chunks + 1])
        return np.maximum(slid[chunks - low] + slid[chunks - low + 1] + repeated @ self.lags + self.offsets, 0)

    def score(self, steps: Steps) -> np.ndarray:
        """Probability of label 1 per text, from ``STEPS`` chunks at a time."""
        text = np.repeat(np.arange(len(steps.firsts) - 1), np.diff(steps.firsts))
        best = np.zeros((len(steps.firsts) - 1, len(self.weights)), np.float32)
        for at in range(0, len(text), STEPS):
            own, place = np.unique(text[at : at + STEPS], return_index=True)
            part = np.maximum.reduceat(self.responses(steps, steps.chunks[at : at + STEPS]), place)
            best[own] = np.maximum(best[own], part)
        return logistic(best @ self.weights + self.bias)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def repetition(lags: np.ndarray) -> np.ndarray:
    """Equal bytes of a chunk as network inputs; a lag counts from two fifths of the bytes on."""
    return 4 * np.maximum(lags.astype(np.float32) / (2 * STEP) - 0.4, 0)


def cut(data: np.ndarray, bounds: np.ndarray) -> Steps:
    """The steps and chunks of texts; an empty text has one chunk of padding."""
    size = np.maximum(-(-np.diff(bounds) // STEP), 1)
    firsts = np.concatenate(([0], np.cumsum(size)))
    # an empty step stands before and after every text, so that no chunk sees another text
    begins = (firsts[:-1] + np.arange(1, len(size) + 1)) * STEP
    laid = np.zeros((firsts[-1] + len(size) + 1) * STEP, np.uint8)
    for at, low, high in zip(begins.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        laid[at : at + high - low] = data[low:high]
    text = laid != 0
    code = laid * np.uint32(0x9E3779B1)
    code[1:] += laid[:-1] * np.uint32(0x85EBCA6B)
    code[2:] += laid[:-2] * np.uint32(0xC2B2AE35)
    code ^= code >> np.uint32(15)
    runs = np.where(text, (code * np.uint32(0x27D4EB2F)) >> np.uint32(20), RUNS).astype(np.uint16)
    lags = np.zeros((len(laid) // STEP, LAGS), np.uint8)
    for lag in range(1, LAGS + 1):
        same = np.zeros(len(laid), bool)
        np.equal(laid[lag:], laid[:-lag], out=same[lag:])
        same &= text
        lags[:, lag - 1] = np.bitwise_count(np.packbits(same).view(np.uint64))
    chunks = np.arange(firsts[-1]) + np.repeat(np.arange(1, len(size) + 1), size)
    return Steps(runs.reshape(-1, STEP), lags, chunks, firsts)


def with_garbled(
    data: np.ndarray, bounds: np.ndarray, labels: np.ndarray, every: int = 4, seed: int = 7
) -> tuple[Steps, np.ndarray]:
    """The texts and, for one in ``every`` good ones, a bad one of the same bytes in random order.

    Few labelled texts are bad for the order of their letters alone, which the filters could
    not learn otherwise.
    """
    random = np.random.default_rng(seed)
    copied = np.flatnonzero(labels == 1)[::every]
    garbled = [random.permutation(data[bounds[n] : bounds[n + 1]]) for n in copied]
    more = bounds[-1] + np.cumsum([len(text) for text in garbled], dtype=np.int64)
    steps = cut(np.concatenate([data, *garbled]), np.concatenate([bounds, more]))
    return steps, np.append(labels, np.zeros(len(copied), np.float32))


def train(
    steps: Steps,
    labels: np.ndarray,
    filters: int = 16,
    rounds: int = 800,
    batch: int = 16,
    rate: float = 0.01,
    seed: int = 7,
) -> Network:
    """Fit the network by Adam on the logistic loss; only a filter's strongest chunk learns."""
    random = np.random.default_rng(seed)
    net = [
        np.append(random.normal(size=(RUNS, filters)) * 0.1, np.zeros((1, filters)), 0).astype(np.float32),
        (random.normal(size=(LAGS, filters)) * 0.1).astype(np.float32),
        np.full(filters, 0.05, np.float32),
        (random.normal(size=filters) * 0.3).astype(np.float32),
        np.zeros(1, np.float32),
    ]
    first, second = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    firsts, order = steps.firsts, np.zeros(0, np.int64)
    for step in range(1, rounds + 1):
        if len(order) < batch:
            order = np.append(order, random.permutation(len(labels)))
        texts, order = order[:batch], order[batch:]
        model = Network(*net[:4], float(net[4][0]))
        strongest, pooled = np.zeros((2, len(texts), filters), np.int64), np.zeros((len(texts), filters), np.float32)
        for n, t in enumerate(texts):
            chunks = steps.chunks[firsts[t] : firsts[t + 1]]
            found = model.responses(steps, chunks)
            strongest[0, n] = chunks[found.argmax(0)]
            pooled[n] = found.max(0)
        strongest[1] = strongest[0] + 1
        error = (logistic(pooled @ net[3] + net[4]) - labels[texts]) / len(texts)
        back = error[:, None] * net[3] * (pooled > 0)
        places = steps.runs[strongest].astype(np.int64) * filters + np.arange(filters)[:, None]
        share = np.broadcast_to((back / STEP)[None, :, :, None], places.shape)
        slid = np.bincount(places.ravel(), share.ravel(), net[0].size).reshape(net[0].shape)
        slid[RUNS] = 0
        seen = repetition(steps.lags[strongest[0]] + steps.lags[strongest[1]])
        slopes = [
            slid + 1e-5 * net[0],
            np.einsum("tfi,tf->if", seen, back) + 1e-4 * net[1],
            back.sum(0),
            pooled.T @ error + 1e-4 * net[3],
            error.sum(keepdims=True),
        ]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
            net[k] = (net[k] - rate * (1 - step / (rounds + 1)) * change).astype(np.float32)
    return Network(*net[:4], float(net[4][0]))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 4000,
    max_bytes: int = 32_768,
) -> Network:
    """Train on at most ``max_rows`` labelled texts of at most ``max_bytes`` each.

    The rows are those with the smallest hashes of their ids, so the sample is the same in
    every run. Rows without id, text or label are not used. Without rows of both labels
    every text gets the share of label 1 (a half without any row) as its score.
    """
    known = labels.select(F.col(id).alias("_id"), F.col(label).cast("int").alias("_label"))
    short = F.octet_length(text) <= max_bytes
    chosen = (
        known.dropna()
        .join(documents.where(short).select(F.col(id).alias("_id")), "_id", "left_semi")
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(max_rows)
    )
    sample = (
        documents.where(short)
        .select(F.col(id).alias("_id"), F.col(text).alias("_text"))
        .join(F.broadcast(chosen), "_id")
        .toArrow()
        .sort_by([("_id", "ascending"), ("_text", "ascending")])
        .combine_chunks()
    )
    truth = sample["_label"].to_numpy().astype(np.float32)
    if len(set(truth.tolist())) < 2:
        share = float(truth.mean()) if len(truth) else 0.5
        none = np.zeros((RUNS + 1, 1), np.float32)
        bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return Network(none, none[:LAGS], none[0], none[0], bias)
    texts = pa.concat_arrays([chunk.cast(pa.large_string()) for chunk in sample["_text"].chunks])
    return train(*with_garbled(*utf8(texts), truth))


def score_quality(
    documents: DataFrame, network: Network, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add column ``score``, the probability of label 1 of the whole text.

    Null and empty texts get the score of a text without bytes. All other columns stay; an
    existing column named ``score`` is replaced.
    """
    kept = documents.drop(score)
    schema = T.StructType([*kept.schema, T.StructField(score, T.DoubleType())])
    return kept.mapInArrow(_scorer(network, text, score), schema)


def _scorer(network: Network, text: str, score: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.empty(len(batch))
            for rows, data, bounds in blocks(batch.column(text)):
                scores[rows] = network.score(cut(data, bounds))
            columns = [*batch.columns, pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, score])

    return run
