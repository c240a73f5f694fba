"""Benchmark passages against a plain search, in one scan and in several."""

from __future__ import annotations

import hashlib
import re

import pytest

from made_up import sentence
from ridgeline.llm import contamination, queries

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    return WORD.findall(bytes((text or ""), "utf-8").lower())


def plain(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    document = words(text)
    hit, found = set(), set()
    places: dict[bytes, list[int]] = {}
    for n, word in enumerate(document):
        places.setdefault(word, []).append(n)
    for key, item in items:
        item = words(item)
        for at in range(max(len(item) - 9, min(len(item), 1))):
            window = item[at : at + 10]
            for n in places.get(window[0], ()):
                if document[n : n + len(window)] == window:
                    hit.update(range(n, n + len(window)))
                    found.add(str(key))
    return len(document), len(hit), sorted(found)


@pytest.mark.parametrize("most", [contamination.MAX_WINDOWS, 40])
def test_whole_table_matches_a_plain_search(spark, data_dir, monkeypatch, most):
    monkeypatch.setattr(contamination, "MAX_WINDOWS", most)
    root = f"{data_dir}/sf0.001"
    items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()]
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = queries.contaminated_documents(spark, root).collect()
    assert len(got) == len(documents) and any(r.contaminated for r in got)
    for r in got:
        n_words, n_hit, found = plain(documents[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n_words, n_hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_spans_point_into_the_original_text(spark):
    question = sentence(5, 14)
    text = f"é — {question.upper().replace(' ', ' - ')}! And more."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([("q", question), ("r", "and MORE")], "item_id string, text string")
    row = contamination.find_contamination(docs, items).first()
    assert row["items"] == ["q", "r"] and row.n_hit == 16
    assert [text[s.start : s.stop] for s in row.spans] == [text[4:-1]]


def test_letters_beyond_ascii_do_not_cut_words(spark):
    # made-up sentences; bytes of à, Å, Р, х and 中 are white space in latin-1
    items = [
        ("fr", "Il va à la gare à midi et revient déjà à Ålesund à pied"),
        ("ru", "Рыжий хорёк тихо ходит вдоль Рейна и хранит орехи хитрых соседей Хабаровска"),
        ("zh", "中 國 的 人 們 在 這 裡 慢 慢 地 走 路 和 說 話"),
    ]
    docs = [(n, f"Before. {text}, after.") for n, (_, text) in enumerate(items)]
    got = contamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string"),
    ).collect()
    for r in got:
        assert (r.n_words, r.n_hit, r["items"]) == plain(docs[r.doc_id][1], items)
        assert r["items"] == [items[r.doc_id][0]] and r.n_hit == len(words(items[r.doc_id][1]))
