"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from made_up import odd_documents
from ridgeline.llm.spellings import group_spellings, near_pairs, word_counts


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes ``a`` into ``b``."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    same = next((n for n, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def made_up_words(n: int) -> list[str]:
    """Invented words of few letters, so that many are one character apart."""
    draw = random.Random(n)
    return sorted({"".join(draw.choices("abcé", k=draw.randint(1, 7))) for _ in range(n)})


def test_pairs_equal_a_comparison_of_all_words(spark):
    words = [*made_up_words(500), "", "漢字", "漢", "a漢b"]
    pairs = near_pairs(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert Counter(map(tuple, pairs)) == Counter((a, b) for a in words for b in words if one_apart(a, b))


def test_forms_and_roots_equal_a_plain_version(spark):
    draw = random.Random(2)
    counts = {w: int(2 ** draw.uniform(0, 9)) for w in made_up_words(400)}
    rows = [(w, n, "extra") for w, n in counts.items()] + [(None, 9, "extra"), ("abcab", None, "extra")]
    out = group_spellings(spark.createDataFrame(rows, "word string, n int, form string"), min_letters=4).collect()
    known = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 3}
    near = {w: sorted((v for v in known if one_apart(w, v)), key=lambda v: (-known[v], v)) for w in known}
    form = {w: v[0] for w, v in near.items() if v and known[v[0]] >= 2 * known[w]}
    assert len(out) == len(known)
    for row in out:
        root = row.word
        while root in form:
            root = form[root]
        best = form.get(row.word)
        assert tuple(row) == (row.word, best, root, known[row.word], len(near[row.word]), known.get(best))


def test_a_long_chain_of_forms_ends_at_its_last_word(spark):
    chain = ["a" * 5 + "b" * n for n in range(20)]
    out = group_spellings(spark.createDataFrame([(w, 3 * 2**n) for n, w in enumerate(chain)], "word string, n long"))
    assert {r.root for r in out.collect()} == {chain[-1]}


def test_words_are_latin_letters_in_lower_case(spark):
    rows = [("Été ÉTÉ été-x9y",), (None,), ("",), ("漢É字 x",), ("w" * 300_000,)]
    counts = word_counts(spark.createDataFrame(rows, "text string"))
    assert dict(map(tuple, counts.collect())) == {"Été": 1, "ÉtÉ": 1, "été": 1, "x": 2, "y": 1, "É": 1, "w" * 300_000: 1}


@pytest.mark.parametrize("empty", [False, True])
def test_odd_documents(spark, empty):
    out = group_spellings(word_counts(odd_documents(spark, empty)), min_letters=2).collect()
    assert bool(out) != empty and len({r.word for r in out}) == len(out)
