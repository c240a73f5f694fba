"""Packing gives back every token once, within the limits of a sequence."""

from __future__ import annotations

import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from made_up import odd_rows, sentence
from ridgeline.llm.packing import Limits, pack_documents
from ridgeline.llm.queries import default_tokenizer
from ridgeline.llm.tokens import load_ranks


@lru_cache
def reference() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def reference_ids(text: str) -> list[int]:
    return reference().encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "text",
    [
        " " * 1_000_000 + "a",
        "a" + "\n" * 150_000,
        "b" + " \t" * 60_000 + "\n<|endoftext|>" + " " * 100_000 + "\u00e9 \x1c",
        "<|endoftext|><|endoftext|> <|endoftext",
        "",
    ],
)
def test_ids_equal_those_of_the_tokenizer_library(text):
    assert load_ranks(default_tokenizer())(text) == reference_ids(text)


def sequences_of(packed) -> dict:
    found = defaultdict(list)
    for p in packed:
        found[p.sequence_id].append((p.offset, len(p.ids) // 4, p.loss_tokens))
    for pieces in found.values():
        pieces.sort()
        ends = np.cumsum([size for _, size, _ in pieces])
        assert [offset for offset, _, _ in pieces] == [0, *ends[:-1]]
    return found


def test_documents_come_back_token_by_token(spark):
    texts = [t for _, t, *_ in odd_rows()] + [sentence(n, 7 * n) for n in range(100, 300)] + ["a<|endoftext|>b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    packed = pack_documents(docs, default_tokenizer()).collect()
    pieces = defaultdict(list)
    for p in packed:
        pieces[p.doc_id].append((p.start, p.ids, p.doc_tokens))
    for id, text in enumerate(texts):
        ids = np.frombuffer(b"".join(part for _, part, _ in sorted(pieces[id])), "<u4").tolist()
        assert ids == [*reference_ids(text or ""), 1]
        assert {n for *_, n in pieces[id]} == {len(ids)}
    sizes = [sum(size for _, size, _ in pieces) for pieces in sequences_of(packed).values()]
    # a power of two needs no padding, so none is left
    assert max(sizes) == 2048 and all(size & (size - 1) == 0 for size in sizes)
    assert sum(size < 2048 for size in sizes) <= 3 * 11


def test_every_limit_holds_at_once(spark):
    rows = [(n, sentence(n, 3 + n % 40), sentence(-n, n % 60)) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string").coalesce(1)
    limits = Limits(tokens=512, segments=5, loss_tokens=200)
    packed = pack_documents(docs, default_tokenizer(), prompt="prompt", limits=limits).collect()
    for pieces in sequences_of(packed).values():
        assert len(pieces) <= 5
        assert sum(size for _, size, _ in pieces) <= 512 and sum(loss for *_, loss in pieces) <= 200
    answers = sum(len(reference_ids(text)) + 1 for _, text, _ in rows)
    assert sum(p.loss_tokens for p in packed) == answers
