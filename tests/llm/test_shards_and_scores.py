"""Rendezvous sharding, URL templates, licences, quality and the class model."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from made_up import sentence
from ridgeline.llm import queries
from ridgeline.llm.class_lm import exchange, fit_classes, score_texts
from ridgeline.llm.licences import scan_licences
from ridgeline.llm.quality import fit_quality, score_quality
from ridgeline.llm.sharding import assign_shards
from ridgeline.llm.text import NOT_BLANK, words
from ridgeline.llm.urls import judge_urls
from ridgeline.sources.tables import read_table


def test_shards_follow_weights_and_grow_by_moving_few(spark):
    rows = assign_shards(spark.range(20_000).withColumnRenamed("id", "doc_id"), [1.0, 1.0, 2.0]).collect()
    sizes = Counter(r.shard for r in rows)
    assert abs(sizes[2] - 10_000) < 400 and abs(sizes[0] - 5_000) < 300
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {3} and abs(len(moved) - 4_000) < 300


def test_urls_follow_the_longest_rule_else_their_template(spark):
    urls = [(n, f"https://a.org/{'spam' if n % 2 else 'wiki'}/{n}/x?q=1", n % 2 == 0) for n in range(120)]
    fixed = {
        200: ("HTTP://Sub.Example.NET/en/1", "example.net/en/", "allow"),
        201: ("x://example.net/EN/1", "net/", "block"),
        202: ("x://net/", "net/", "block"),
        203: ("x://planet/en", None, "allow"),
        204: ("no scheme", None, "allow"),
        205: (None, None, "allow"),
        206: ("a://b://example.net/", None, "allow"),
    }
    pages = [(n, url) for n, url, _ in urls] + [(n, url) for n, (url, *_) in fixed.items()]
    labels = spark.createDataFrame([(n, int(good)) for n, _, good in urls if n % 3], "doc_id long, quality int")
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), labels, queries.URL_RULES).collect()
    got = {r.page_id: r for r in got}
    assert all(got[n].verdict == ("allow" if good else "block") for n, _, good in urls)
    assert {got[n].template for n, *_ in urls} == {"/spam/*/*", "/wiki/*/*"}
    assert {n: (got[n].rule, got[n].verdict) for n in fixed} == {n: tuple(want) for n, (_, *want) in fixed.items()}
    assert (got[200].host, got[200].path, got[205].host, got[206].host) == ("sub.example.net", "/en/1", "", "b:")


def test_licences_come_from_the_file_else_the_nearest_directory(spark):
    files = {
        "a/LICENSE": ("MIT License\n\nPermission is hereby granted", "MIT", "own"),
        "a/b/x.txt": (sentence(1, 50), "MIT", "inherited"),
        "a/b/c/COPYING.md": ("GNU General Public License version 3", "GPL-3.0", "own"),
        "a/b/c/d/y.txt": ("", "GPL-3.0", "inherited"),
        "a/b/z.txt": ("# licensed under the Apache License, version 2.0", "Apache-2.0", "own"),
        "ab/w.txt": (sentence(2, 50), None, None),
    }
    rows = [(n, path, text) for n, (path, (text, *_)) in enumerate(files.items())]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {r.path: (r.licence, r.origin) for r in got} == {path: (name, origin) for path, (_, name, origin) in files.items()}


def test_a_deep_path_segment_decides_a_verdict(spark):
    urls = [f"http://a.org/{'x/' * 9}{kind}/{n}" for kind in ("good", "bad") for n in range(100)]
    urls += ["http://a.org/" + "y/" * 3000, "http://a.org", "http://a.org/" + "/" * 50]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(n, int(n < 100)) for n in range(0, 200, 2)], "doc_id long, quality int")
    got = {r.page_id: r.verdict for r in judge_urls(pages, labels).collect()}
    assert [got[n] for n in range(200)] == ["allow"] * 100 + ["block"] * 100 and len(got) == len(urls)


def test_quality_is_learnt_from_labels_and_covers_the_whole_text(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    held_out = [r for r in queries.document_quality(spark, root).collect() if r.held_out and r.doc_id in labels]
    assert all(crc32(str(r.doc_id).encode()) % 5 == 0 for r in held_out)
    right = sum(r.predicted == labels[r.doc_id] for r in held_out) / len(held_out)
    share = sum(labels[r.doc_id] for r in held_out) / len(held_out)
    assert right >= 0.9 and right > share
    # the letters of good texts in random order are no good text
    good = [r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect() if labels.get(r.doc_id) == 1]
    draw = random.Random(4)
    garbled = ["".join(draw.sample(text, len(text))) for text in good]
    network = fit_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    texts = spark.createDataFrame([(n, t) for n, t in enumerate(good + garbled)], "doc_id long, text string")
    scores = [r.score for r in score_quality(texts, network).orderBy("doc_id").collect()]
    assert np.mean(np.array(scores[: len(good)]) >= 0.3) > 0.95 > 0.1 > np.mean(np.array(scores[len(good) :]) >= 0.3)
    # made-up rubbish is found at the end of a long text as well
    good, bad = ([sentence(k, 60) for k in range(80)], ["zq#%% 00 !! " * 30] * 80)
    rows = [(n, text, int(n < 80)) for n, text in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = fit_quality(docs, docs)
    long = spark.createDataFrame([(1, sentence(7, 20_000)), (2, sentence(7, 20_000) + bad[0])], "doc_id long, text string")
    clean, spoilt = (r.score for r in score_quality(long, network).orderBy("doc_id").collect())
    assert clean > 0.9 and spoilt < clean


def test_exchange_never_lowers_the_likelihood():
    draw = np.random.default_rng(3)
    pairs = draw.poisson(3, (42, 42)) * draw.integers(0, 2, (42, 1))

    def likelihood(group):
        moves = np.zeros((6, 6))
        np.add.at(moves, (group[:, None], group[None, :]), pairs)
        x, out, into = (v[v > 0] for v in (moves, moves.sum(1), moves.sum(0)))
        return (x * np.log(x)).sum() - (out * np.log(out)).sum() - (into * np.log(into)).sum()

    start = np.append(np.arange(40) % 4, [4, 5])
    assert likelihood(exchange(pairs, 4)) > likelihood(start)


def test_base_scores_match_plain_counts_and_classes_predict_better(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    fold = {id: crc32(str(id).encode()) % 5 for id in texts}

    def tokens(text):
        lowered = text.translate({c: c + 32 for c in range(65, 91)})
        return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]

    counts = Counter(t for id, text in texts.items() if fold[id] != 1 for t in tokens(text))
    total = sum(counts.values())
    got = queries.scored_documents(spark, root).collect()
    assert len(got) == len(texts)
    for r in got:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.held_out == (fold[r.doc_id] == 1)
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)


def test_words_join_the_class_that_is_used_alike(spark):
    # made-up sentences: colours stand before things, and each rare word is used like its kind
    draw = random.Random(6)
    colours, things = ["red", "blue", "green", "grey"], ["car", "house", "tree", "boat"]
    texts = [" ".join(f"{draw.choice(colours)} {draw.choice(things)}" for _ in range(20)) for _ in range(60)]
    texts += ["violet car violet tree violet boat", "red lamp blue lamp grey lamp", "once"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_classes(documents, clustered=8, classes=2)

    def class_of(word):
        hash_ = words(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)]), NOT_BLANK)[2][0]
        return dict(zip(model.clustered.tolist(), model.classes.tolist())).get(int(hash_))

    assert class_of("violet") == class_of("red") != class_of("car") == class_of("lamp")
    assert class_of("once") is None and len(model.clustered) == 10


def test_next_word_probabilities_sum_to_one(spark):
    corpus = spark.createDataFrame([(n, sentence(n % 7, 30)) for n in range(40)], "doc_id long, text string")
    model = fit_classes(corpus, clustered=50, classes=5)
    known = sorted({w for n in range(7) for w in sentence(n, 30).split()})
    first = sentence(0, 30).split()[0]
    # one word that the corpus lacks stands for all such words
    texts = [first] + [f"{first} {word}" for word in [*known, "unseen"]]
    rows = score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    score = {r.doc_id: r.score for r in rows}

    # take away the step from the last word to the end, which depends on its class only
    def to_end(word):
        place = {h: c for h, c in zip(model.clustered.tolist(), model.classes)}
        data = np.frombuffer(word.encode(), np.uint8)
        hash_ = int(words(data, np.array([0, len(data)]), NOT_BLANK)[2][0])
        return model.transitions[place.get(hash_, 5), 6]

    begin = score[0] - to_end(first)
    total = sum(10 ** (score[n] - to_end(word) - begin) for n, word in enumerate([*known, "unseen"], 1))
    assert math.isclose(total + 10 ** to_end(first), 1, rel_tol=1e-9)
