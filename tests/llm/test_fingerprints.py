"""Homomorphic fingerprints and the edited texts."""

from __future__ import annotations

import hashlib

from made_up import sentence
from ridgeline.llm import queries
from ridgeline.llm.fingerprints import Fingerprint, _number_above, fingerprint_documents

PARTS = [sentence(n, 20).encode() for n in range(5)]


def test_paragraphs_add_up_in_any_order():
    whole = Fingerprint.of(b"\n".join(PARTS))
    assert whole == Fingerprint.of(b"\n".join(reversed(PARTS)))
    assert whole - Fingerprint.of(PARTS[2]) == Fingerprint.of(b"\n".join(PARTS[:2] + PARTS[3:]))
    assert whole + Fingerprint.of(PARTS[0]) == Fingerprint.of(b"\n".join([*PARTS, PARTS[0]])) != whole


def test_whole_table_matches_plain_edits(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    texts = sorted(
        ((r.doc_id, r.text or "") for r in spark.read.parquet(f"{root}/documents.parquet").collect()), reverse=True
    )
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, root).collect()}
    assert len(got) == len(texts)
    for (id, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        cut = len(text) // 3
        changed = text[: len(text) - cut] + following[:cut]
        row = got[id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert row.fingerprint == str(Fingerprint.of(text.encode()))
        assert row.edited_fingerprint == str(Fingerprint.of(changed.encode()))
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
        assert row.near_edited == 1 or changed != text


def test_likeness_tells_an_edit_from_another_text(spark):
    docs = [(n, "\n".join(sentence(10 * n + k, 30) for k in range(8))) for n in range(20)]
    rows = fingerprint_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert min(r.near_edited for r in rows) > 0.4 > max(r.near_next for r in rows)


def test_one_word_repeated_very_often_stays_like_its_edit(spark):
    docs = [(3, "word " * 40_000), (2, "word " * 30_000), (1, sentence(1, 50))]
    rows = fingerprint_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    near = {r.doc_id: (r.near_edited, r.near_next) for r in rows}
    assert min(near[3]) > 0.99 and near[2][0] > 0.99


def test_search_among_bounds_counts_those_above(spark):
    ids = spark.range(-2, 25)
    for n in (0, 1, 2, 7, 8, 20):
        cuts = list(range(n, 0, -1))
        found = ids.select("id", _number_above("id", cuts).alias("above")).collect()
        assert all(r.above == sum(cut > r.id for cut in cuts) for r in found)
