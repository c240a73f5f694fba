"""The n-gram join against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest

import ridgeline.llm.near_duplicates as near_duplicates_module
from made_up import sentence
from ridgeline.llm.near_duplicates import banding, near_duplicates


def grams(text: str | None) -> set:
    words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1)))}


def plain_classes(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    sets = {id: grams(text) for id, text in texts.items()}
    links = {a: {b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    found = {}
    for id in sorted(sets):
        if id in found:
            continue
        waiting = [id]
        while waiting:
            at = waiting.pop()
            if at not in found:
                found[at] = (id, len(links[at]))
                waiting += links[at]
    return found


def test_classes_and_links_match_all_pairs(spark):
    draw = random.Random(4)
    texts = {}
    for n in range(60):
        words = sentence(n, draw.randint(1, 120)).split()
        for _ in range(draw.choice([1, 1, 2, 5])):
            changed = list(words)
            for _ in range(draw.randint(0, 3)):
                changed[draw.randrange(len(changed))] = draw.choice(["other", "Words,", "here"])
            texts[len(texts)] = " ".join(changed)
    texts |= {len(texts): "", len(texts) + 1: None, len(texts) + 2: "One two", len(texts) + 3: "one, TWO!"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert got == plain_classes(texts)


@pytest.mark.parametrize("most_grams", [near_duplicates_module.BLOCK_GRAMS, 10_000])
def test_a_group_larger_than_one_block_loses_no_link(spark, monkeypatch, most_grams):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_GRAMS", most_grams)
    base = sentence(1, 300).split()
    texts = [" ".join([*base[:n], f"w{n}", *base[n + 1 :]]) for n in range(280)] + [" ".join(base)] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = near_duplicates(docs).collect()
    assert {r.class_id for r in got} == {0}
    assert {r.n_links for r in got} == {len(texts) - 1}


def test_banding_reaches_the_recall():
    for threshold, recall in ((0.8, 0.999), (0.5, 0.9), (0.95, 0.99)):
        bands, rows = banding(threshold, recall)
        assert 1 - (1 - threshold**rows) ** bands >= recall and bands * rows <= 128
