"""Repeated passages go, everything else stays."""

from __future__ import annotations

import os
import re

from made_up import sentence
from ridgeline.llm.line_dedup import drop_repeated_lines
from ridgeline.sources.tables import read_table

LINES = [sentence(n, 20) for n in range(200)]
PASSAGE = LINES[:4]


def deduplicated(spark, texts):
    docs = spark.createDataFrame([(n, "\n".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    return {r.doc_id: r.text.split("\n") for r in drop_repeated_lines(docs.repartition(3)).collect()}


def test_the_first_document_keeps_a_passage(spark):
    texts = [
        [LINES[10], *PASSAGE, LINES[11]],
        [*PASSAGE, LINES[12]],
        [LINES[13], "", *PASSAGE],
        [LINES[14], *PASSAGE[:2], LINES[15]],  # 40 words only
        [*PASSAGE, LINES[16], *PASSAGE],
    ]
    got = deduplicated(spark, texts)
    assert got[0] == texts[0] and got[3] == texts[3]
    assert got[1] == [LINES[12]] and got[2] == [LINES[13], ""] and got[4] == [LINES[16]]


def test_a_passage_repeated_within_one_document(spark):
    assert deduplicated(spark, [[*PASSAGE, LINES[20], *PASSAGE]])[0] == [*PASSAGE, LINES[20]]


def test_no_passage_is_left_twice_and_no_other_line_is_lost(spark):
    texts = [LINES[n : n + 5 + n % 7] + LINES[150 - n : 154 - n] for n in range(0, 60, 2)]
    got = deduplicated(spark, texts)
    seen = set()
    for id in sorted(got):
        runs = {tuple(got[id][n : n + 3]) for n in range(len(got[id]) - 2)}  # 60 words
        before = {tuple(texts[id][n : n + 3]) for n in range(len(texts[id]) - 2)}
        assert not runs & before & seen
        seen |= runs
    assert set(LINES) & {line for t in texts for line in t} == {line for t in got.values() for line in t if line}


def test_a_passage_inside_longer_lines(spark):
    one, two, three, four, *others = (sentence(n, 20) + end for n, end in zip(range(300, 312), ".!?." * 3))
    texts = [
        [f"{others[0]} {one} {two} {three} {others[1]}"],
        [LINES[30], f"{others[2]} {one} {two} {three} {others[3]}", LINES[31]],
        [f"{others[4]} {one}", f"{two} {three} ", f"{four} {others[5]}"],
        [f"{others[6]} {one} {two} {others[7]}"],  # 40 words only
    ]
    got = deduplicated(spark, texts)
    assert got[0] == texts[0] and got[3] == texts[3]
    assert got[1] == [LINES[30], f"{others[2]} {others[3]}", LINES[31]]
    assert got[2] == [others[4], f"{four} {others[5]}"]


def sentences(text):
    """(number, sentence) of all that are not empty."""
    parts = [part for line in text.split("\n") for part in re.split(r"(?<=[.!?]) ", line)]
    return [(n, part) for n, part in enumerate(parts) if part]


def shortest_runs(parts, min_words):
    """First and last index of every run of enough words that has too few without either end."""
    words = [len(re.findall(r"[^ \t\n\v\f\r]+", part)) for _, part in parts]
    for first in range(len(parts)):
        for last in range(first, len(parts)):
            if sum(words[first : last + 1]) >= min_words:
                yield first, last
                break
    for last in range(len(parts)):
        for first in range(last, -1, -1):
            if sum(words[first : last + 1]) >= min_words:
                yield first, last
                break


def without_repeats(texts, min_words=50):
    """The sentences that stay of each text, by comparing all runs of whole sentences."""
    seen, kept = {}, {}
    for id in sorted(texts):
        parts = sentences(texts[id] or "")
        gone = set()
        for first, last in sorted(set(shortest_runs(parts, min_words))):
            place = id, parts[first][0], parts[last][0]
            origin = seen.setdefault(tuple(part for _, part in parts[first : last + 1]), place)
            if origin[0] != id or parts[first][0] > origin[2]:
                gone.update(range(first, last + 1))
        kept[id] = [part for n, (_, part) in enumerate(parts) if n not in gone and part.strip()]
    return kept


def test_a_whole_table_equals_a_comparison_of_all_runs(spark, data_dir):
    documents = read_table(spark, os.path.join(data_dir, "sf0.001"), "documents").select("doc_id", "text")
    expected = without_repeats(dict(map(tuple, documents.collect())))
    got = drop_repeated_lines(documents.repartition(3)).collect()
    assert sum(r.removed_lines or 0 for r in got) > 0
    assert {r.doc_id: [part for _, part in sentences(r.text or "") if part.strip()] for r in got} == expected
