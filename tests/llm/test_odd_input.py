"""Every text operator and pipeline stage on odd rows and on empty tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from made_up import EXTRAS, odd_documents, odd_rows
from ridgeline.llm.class_lm import fit_classes, score_texts
from ridgeline.llm.contamination import find_contamination
from ridgeline.llm.fingerprints import fingerprint_documents
from ridgeline.llm.licences import scan_licences
from ridgeline.llm.line_dedup import drop_repeated_lines
from ridgeline.llm.near_duplicates import near_duplicates, one_of_each_class
from ridgeline.llm.packing import pack_documents
from ridgeline.llm.quality import fit_quality, score_quality
from ridgeline.llm.queries import default_tokenizer
from ridgeline.llm.sharding import assign_shards
from ridgeline.llm.urls import judge_urls

LABELS = "doc_id long, quality int, toxic int"
ITEMS = "item_id string, text string"


def labels_of(spark, empty=False):
    rows = [(1, 1, 0), (6, 1, 0), (7, 0, 0), (8, None, 0), (8, 0, 0), (None, 1, 0), (99, 1, 1)]
    return spark.createDataFrame([] if empty else rows, LABELS)


def items_of(spark, empty=False):
    rows = [("a", odd_rows()[9][1][:120]), (None, "é漢字"), ("b", None), ("c", ""), ("c", "?!")]
    return spark.createDataFrame([] if empty else rows, ITEMS)


OPERATORS = {
    "quality": lambda s, d, e: score_quality(d, fit_quality(d, labels_of(s, e))),
    "urls": lambda s, d, e: judge_urls(d, labels_of(s, e), [("block", "net/")], id="doc_id", url="text"),
    "fingerprints": lambda s, d, e: fingerprint_documents(d),
    "near duplicates": lambda s, d, e: near_duplicates(d),
    "licences": lambda s, d, e: scan_licences(d, path="lang"),
    "line dedup": lambda s, d, e: drop_repeated_lines(d),
    "sharding": lambda s, d, e: assign_shards(d, [1.0, 2.0]),
    "class model": lambda s, d, e: score_texts(d, fit_classes(d)),
    "contamination": lambda s, d, e: find_contamination(d, items_of(s, e)),
}


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("empty", [False, True])
def test_one_row_per_document_whatever_it_holds(spark, name, empty):
    out = OPERATORS[name](spark, odd_documents(spark, empty), empty).collect()
    assert len(out) == (0 if empty else len(odd_rows()))


def test_packing_keeps_every_odd_row(spark):
    assert pack_documents(odd_documents(spark, True), default_tokenizer()).count() == 0
    packed = pack_documents(odd_documents(spark), default_tokenizer()).collect()
    assert sum(len(p.ids) // 4 for p in packed if p.start == 0 and p.doc_tokens == 1) == 3  # null, "", null
    assert len([p for p in packed if p.start == 0]) == len(odd_rows())


def test_a_model_applies_to_texts_it_has_not_seen(spark):
    nothing, some = odd_documents(spark, True), odd_documents(spark)
    assert score_texts(some, fit_classes(nothing)).where("n_known = 0 and score <= 0").count() == len(odd_rows())
    assert {r.score for r in score_quality(some, fit_quality(nothing, labels_of(spark))).collect()} == {0.5}


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages_keep_the_columns_of_odd_documents(spark, workdir, empty):
    docs = odd_documents(spark, empty)
    for name, table in (("documents", docs), ("labels", labels_of(spark, empty)), ("benchmark", items_of(spark, empty))):
        table.write.parquet(os.path.join(workdir, f"{name}.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, workdir)
        assert out.columns == docs.columns and dict(out.dtypes) == dict(docs.dtypes)
        assert all(r[c] == "extra" for r in out.collect() for c in EXTRAS)
    assert corpus_pipeline.run(spark, workdir).where("start = 0").count() <= len(odd_rows())


def test_one_row_of_each_class_stays(spark):
    kept = sorted((r.doc_id or 0, (r.text or "")[:20]) for r in one_of_each_class(odd_documents(spark)).collect())
    # of the three copies of one passage one row is left; all others differ or have no words
    assert len(kept) == len(odd_rows()) - 2
    assert [id for id, _ in kept].count(1) == 1 and 2 not in [id for id, _ in kept]
