"""Importance resampling against a plain version, and the selection of the n-th key."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from made_up import odd_documents, odd_rows, sentence
from ridgeline.llm.resampling import draw_highest, importance_scores, nth_key

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text, buckets):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def plain(rows, target, buckets, percent, min_words):
    """(id, features, weight, score, rank) of every row, one after another."""
    counts, wanted = Counter(), Counter()
    for _, text in rows:
        counts.update(features(text, buckets)[1])
    for text in target:
        wanted.update(features(text, buckets)[1])
    s, t = counts.total() + buckets, wanted.total() + buckets
    found = []
    for id, text in rows:
        n, own = features(text, buckets)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((counts[b] + 1) * t))) for b in own)
        chance = int(hashlib.sha256(f"42:{'' if id is None else id}".encode()).hexdigest()[:8], 16) + 0.5
        found.append((id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(chance / 2**32))), n))
    long_enough = sorted((r for r in found if r[4] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = Counter((r[:4], n + 1) for n, r in enumerate(long_enough[: len(long_enough) * percent // 100]))
    return Counter(r[:4] for r in found), ranks


@pytest.mark.parametrize("percent", [0, 7, 50, 100])
def test_weights_scores_and_ranks_equal_a_plain_version(spark, percent):
    rows = [(n, sentence(n % 70, 5 + n % 40)) for n in range(300)] + [r[:2] for r in odd_rows()]
    target = [sentence(3, 30), None, "", "É Ünder"]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    scored = importance_scores(documents, spark.createDataFrame([(t,) for t in target], "text string"), buckets=500)
    out = draw_highest(scored, percent, min_words=10).collect()
    every, ranks = plain(rows, target, 500, percent, 10)
    columns = [(r.doc_id, r.n_features, r.weight, r.score) for r in out]
    assert Counter(columns) == every
    assert Counter((c, r["rank"]) for c, r in zip(columns, out) if r["rank"]) == ranks


def test_every_key_is_found_by_its_place(spark):
    draw = random.Random(1)
    keys = [(draw.randrange(5), draw.choice([None, "a", "b", "é"]), row) for row in range(60)]
    frame = spark.createDataFrame(keys, "score long, id string, row long").repartition(5)
    ordered = sorted(keys, key=lambda k: (k[0], k[1] is not None, k[1] or "", k[2]))
    for n in (1, 2, 17, 30, 59, 60):
        found = nth_key(frame, n)
        assert (found.score, found.id, found.row) == ordered[n - 1]


@pytest.mark.parametrize("empty", [False, True])
def test_odd_documents_and_an_empty_target(spark, empty):
    target = spark.createDataFrame([], "text string")
    out = draw_highest(importance_scores(odd_documents(spark, empty), target), percent=50).collect()
    assert len(out) == (0 if empty else len(odd_rows()))
    drawn = sorted(r["rank"] for r in out if r["rank"])
    assert drawn == list(range(1, sum(r.n_words >= 20 for r in out) // 2 + 1))


def test_clashing_columns_of_scores_stay(spark):
    scored = spark.createDataFrame([(1, 30, 5, "x", "y"), (2, 30, 4, "x", "y")], "doc_id long, n_words long, score long, row string, key string")
    out = draw_highest(scored, percent=50).orderBy("doc_id").collect()
    assert [(r["row"], r["key"], r["rank"]) for r in out] == [("x", "y", 1), ("x", "y", None)]
