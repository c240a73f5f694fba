"""Spelling variants: words that differ by one character, found through letter multisets.

The letters of a word, with repeats, are a binary vector. Inserting or deleting a letter
changes one place of it, replacing one changes two. The alphabet is dealt into parts, and a
signature is what the vector has in some of them: of ``n`` parts, ``k`` changes leave at least
``n - k`` alone, so near words share the signature of one choice of ``n - k`` parts.
They also share their first or their last half, which is part of the signature. Spark joins
equal signatures, and the pairs are verified by edit distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.session import stored

#: Letters, the most frequent first, so that each part of the alphabet gets its share of them.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz" + "".join(map(chr, range(0xC0, 0x100)))
#: Distinct words that a task gathers before it hands on their counts.
GATHERED = 200_000

_WORD_BYTES = bytes(c if c >= 0xC0 or chr(c).isalpha() and c < 128 else 32 for c in bytes(range(256)).lower())


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` for all words of the documents, in lower case (A-Z only).

    A word is a longest run of letters of Latin-1. Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for whole in batch.column(0):
                # one byte a character: letters beyond Latin-1 become "?", which separates words
                letters = (whole.as_py() or "").encode("latin-1", "replace").translate(_WORD_BYTES)
                total.update(letters.decode("latin-1").split())
                if len(total) >= GATHERED:
                    yield _counts(total)
                    total.clear()
        yield _counts(total)

    counts = documents.select(text).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(total: Counter[str]) -> pa.RecordBatch:
    arrays = [pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(arrays, ["word", "n"])


def _with_parts(words: DataFrame, parts: int) -> DataFrame:
    """``word`` and its sorted letters in each of the parts that the alphabet is dealt into.

    Characters that are not in ``LETTERS`` belong to part 0.
    """
    columns = []
    for part in range(parts):
        letters = F.translate("word", "".join(c for at, c in enumerate(LETTERS) if at % parts != part), "")
        if part:
            letters = F.regexp_replace(letters, f"[^{LETTERS}]", "")
        columns.append(F.array_join(F.sort_array(F.split(letters, "")), "").alias(str(part)))
    return words.select("word", *columns)


def _signatures(parts: int, changes: int, shorter: Column, half: Column) -> Column:
    """Hashes of what a word has in every choice of ``parts - changes`` parts, one row each.

    ``shorter`` is the length of the shorter word of a pair, and ``half`` how many letters
    such a pair has in common at the start or at the end.
    """
    half = half.cast("int")
    ends = (F.substring(F.col("word"), F.lit(1), half), F.substring(F.col("word"), F.length("word") - half + 1, half))
    hashes = [
        F.xxhash64(F.lit(str(left)), F.lit(side), shorter, end, *(F.col(str(part)) for part in left))
        for left in combinations(range(parts), parts - changes)
        for side, end in enumerate(ends)
    ]
    return F.explode(F.array(*hashes)).alias("signature")


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` of distinct words that are one character apart, both ways round.

    ``words`` has each ``word`` once. One character is inserted, deleted or replaced. The pairs
    compared are those with a common signature; a pair with several is returned once.
    """
    length = F.length("word")
    equal_length = _with_parts(words, 5).select("word", _signatures(5, 2, length, F.floor(length / 2)))
    letters = _with_parts(words, 3)
    shorter = letters.select("word", _signatures(3, 1, length, F.ceil(length / 2)))
    longer = letters.select("word", _signatures(3, 1, length - 1, F.ceil((length - 1) / 2)))
    word, near = F.col("a.word").alias("word"), F.col("b.word").alias("near")
    replaced = equal_length.alias("a").join(equal_length.alias("b"), "signature").where("a.word < b.word")
    inserted = shorter.alias("a").join(longer.alias("b"), "signature")
    candidates = replaced.select(word, near).unionByName(inserted.select(word, near))
    pairs = stored(candidates.where(F.levenshtein("word", "near", 1) == 1).distinct(), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def follow(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of ``form`` that begins at each word ends.

    Every round doubles the steps taken, so a chain of a thousand forms takes ten.
    """
    roots = stored(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left"), "roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return roots


def group_spellings(counts: DataFrame, min_letters: int = 5, min_count: int = 3, times: float = 2.0) -> DataFrame:
    """Group the words that look like variants of more frequent ones.

    ``counts`` has ``word`` and ``n``; only words of at least ``min_letters`` characters and
    ``min_count`` occurrences are taken. Returns each with ``form``, its most frequent near word
    (ties: the smaller one) if that is at least ``times`` as frequent, else null; ``root``, the
    last word of the chain of forms; ``n``, ``n_near``, the number of near words, and
    ``form_n``. Null words and counts are left out, repeated words are added up, and other
    columns are ignored.
    """
    words = counts.groupBy("word").agg(F.sum("n").cast(T.LongType()).alias("n"))
    words = stored(words.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("rest"), F.col("near").alias("form")))
    near = near_pairs(words).join(known, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.rest")
    enough = form_n >= times * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(enough, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, form_n).alias("form_n"),
        ),
        "spellings",
    )
    roots = follow(found.where("form is not null"))
    joined = found.join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
