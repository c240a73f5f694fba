"""Licence detection with DataFrame functions only.

Runs of words of each text are compared with licence notices by the cosine of sparse TF-IDF
vectors; document frequencies come from the whole corpus. A run is as long as the notice and
lies where a heavy word of the notice stands, so a notice is found whatever surrounds it and
however its lines are wrapped. A file without a notice inherits the licence of the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.joins import join_per_key
from ridgeline.session import ensure_checkpoint_dir

#: Sentences that tell the licence, from file headers and licence files.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0"),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "may be used to endorse or promote products derived from this software without specific prior written permission",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "GPL-2.0": (
        "GNU General Public License version 2",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "GNU General Public License version 3",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "LGPL-3.0": (
        "GNU Lesser General Public License version 3",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "MIT": (
        "Released under the MIT License",
        "The MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "MPL-2.0": ("Subject to the terms of the Mozilla Public License, version 2.0", "Mozilla Public License Version 2.0"),
    "proprietary": ("All rights reserved",),
}
#: Open licences come with this notice too, so it counts only where no other is found.
RESERVED = "proprietary"

#: A licence tag with its value, or a word or version number.
TERM = r"spdx-license-identifier: *[a-z0-9.+-]*[a-z0-9+]|[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Words of a text that are looked at in one row.
BLOCK = 1000
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[^/]*)?$"


def terms(text: Column) -> Column:
    """Licence tags, words and version numbers in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def with_tags(notices: Mapping[str, Sequence[str]]) -> list[tuple[str, list[str]]]:
    """Licence and words of every notice, and of the tags that name the licence outright."""
    endings = ("", "-only", "-or-later")
    tags = [(name, f"SPDX-License-Identifier: {name}{end}") for name in notices for end in endings]
    stated = [(name, notice) for name, all in notices.items() for notice in all]
    return [(name, re.findall(TERM, notice.lower())) for name, notice in stated + tags]


def document_frequencies(documents: DataFrame, text: str) -> DataFrame:
    """In how many documents each ``term`` occurs, as ``n``; under the empty term their number."""
    found = F.concat(F.array(F.lit("")), F.coalesce(F.array_distinct(terms(F.col(text))), F.array()))
    return documents.select(F.explode(found).alias("term")).groupBy("term").agg(F.count("*").alias("n"))


def weighted_notices(
    notices: Mapping[str, Sequence[str]], frequencies: Mapping[str, int], threshold: float
) -> list[tuple]:
    """Rows of (sign, licence, position of the sign, number of words, weights) for all notices.

    Signs are the heavy words of a notice: without any of them no run reaches ``threshold``.
    Weights are triples of a word, its inverse document frequency and its share of the notice.
    """
    rows = []
    for name, words in with_tags(notices):
        idf = {t: inverse_frequency(frequencies.get("", 0), frequencies.get(t, 0)) for t in words}
        size = math.sqrt(sum((n * idf[t]) ** 2 for t, n in Counter(words).items()))
        share = {t: n * idf[t] / size for t, n in Counter(words).items()}
        light = 0.0
        for t in sorted(share, key=lambda t: (share[t], t)):
            light += share[t] ** 2
            if light >= (threshold - 1e-6) ** 2:
                rows.append((t, name, words.index(t), len(words), [(t, idf[t], share[t]) for t in share]))
    return rows


def inverse_frequency(documents: int, having: int) -> float:
    return 1 + math.log((1 + documents) / (1 + having))


def runs_like_notices(documents: DataFrame, text: str, notices: Sequence[tuple], threshold: float) -> DataFrame:
    """Runs of words that may reach ``threshold``, with the ``digest`` of their text.

    ``product`` is the scalar product of run and notice. The words that both have bound the
    length of the run's vector from below; runs that fail even so are left out.
    """
    signs = documents.sparkSession.createDataFrame(
        notices,
        "sign string, licence string, position int, length int, "
        "weights array<struct<term: string, idf: double, share: double>>",
    )
    heavy = sorted({sign for sign, *_ in notices})
    longest = max((length for *_, length, _ in notices), default=1)
    blocks = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(BLOCK)),
        lambda at: F.struct(
            F.least(at, F.lit(longest + 1)).alias("first"),
            F.slice("words", F.greatest(at - longest, F.lit(1)), F.lit(BLOCK + 2 * longest)).alias("words"),
        ),
    )
    inside = F.filter(
        F.transform("block.words", lambda w, i: F.struct(w.alias("sign"), (i + 1).alias("at"))),
        lambda x: x["sign"].isin(heavy) & (x["at"] >= F.col("block.first")) & (x["at"] < F.col("block.first") + BLOCK),
    )
    near = F.transform(
        inside,
        lambda x: F.struct(
            x["sign"].alias("sign"),
            F.least(x["at"], F.lit(longest + 1)).alias("at"),
            F.slice("block.words", F.greatest(x["at"] - longest, F.lit(1)), F.lit(2 * longest + 1)).alias("words"),
        ),
    )
    begin = F.col("at") - F.col("position")
    run = F.slice("words", F.greatest(begin, F.lit(1)), F.col("length") + F.least(begin - 1, F.lit(0)))

    def both(term: Column) -> Column:
        return F.size(F.filter("run", lambda w: w == term["term"])) * term["idf"]

    product = F.aggregate("weights", F.lit(0.0), lambda s, t: s + both(t) * t["share"])
    shared = F.aggregate("weights", F.lit(0.0), lambda s, t: s + F.pow(both(t), F.lit(2.0)), F.sqrt)
    return (
        documents.select(F.xxhash64(text).alias("digest"), terms(F.col(text)).alias("words"))
        .select("digest", F.explode(blocks).alias("block"))
        .select("digest", F.explode(near).alias("near"))
        .select("digest", "near.*")
        .join(F.broadcast(signs), "sign")
        .select("digest", "licence", "length", "weights", run.alias("run"))
        .select("digest", "licence", "length", "run", product.alias("product"), shared.alias("shared"))
        .where(F.col("product") >= (threshold - 1e-6) * F.col("shared"))
        .drop("shared")
        .distinct()
    )


def find_notices(
    documents: DataFrame,
    text: str = "text",
    notices: Mapping[str, Sequence[str]] = NOTICES,
    threshold: float = 0.7,
) -> DataFrame:
    """The best notice of every different text that has one.

    Returns ``digest`` (``xxhash64`` of the text), ``licence``, ``similarity`` and ``notice``,
    the words found. Of several notices the most similar wins, then the longest, then the last
    by name; a mere reservation of rights yields to all others.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    frequencies = document_frequencies(documents, text).checkpoint()
    vocabulary = sorted({t for _, words in with_tags(notices) for t in words} | {""})
    known = {r.term: r.n for r in frequencies.where(F.col("term").isin(vocabulary)).collect()}
    rows = weighted_notices(notices, known, threshold)
    runs = runs_like_notices(documents, text, rows, threshold).withColumn("run_key", F.xxhash64("run")).checkpoint()

    # the length of a run's vector needs the frequency of all its words, once per different run
    counts = F.transform(
        F.array_distinct("run"), lambda t: F.struct(t.alias("word"), F.size(F.filter("run", lambda w: w == t)).alias("times"))
    )
    words = runs.select("run_key", "run").distinct().select("run_key", F.inline(counts))
    idf = 1 + F.log(F.lit(1.0 + known.get("", 0)) / (1 + F.col("n")))
    lengths = (
        join_per_key(words.withColumn("key", F.xxhash64("word")), frequencies.withColumn("key", F.xxhash64("term")), "key")
        .where("word = term")
        .groupBy("run_key")
        .agg(F.sqrt(F.sum(F.pow(F.col("times") * idf, F.lit(2.0)))).alias("size"))
    )
    similarity = F.least(F.col("product") / F.col("size"), F.lit(1.0))
    order = F.struct(F.col("licence") != RESERVED, F.round("similarity", 9), "length", "licence")
    return (
        join_per_key(runs, lengths, "run_key")
        .withColumn("similarity", similarity)
        .where(F.col("similarity") >= threshold)
        .groupBy("digest")
        .agg(F.max(F.struct(order.alias("order"), "similarity", F.array_join("run", " ").alias("notice"))).alias("best"))
        .select("digest", F.col("best.order.licence").alias("licence"), "best.similarity", "best.notice")
    )


def scan_licences(
    files: DataFrame,
    id: str = "doc_id",
    path: str = "path",
    text: str = "text",
    notices: Mapping[str, Sequence[str]] = NOTICES,
    threshold: float = 0.7,
) -> DataFrame:
    """Licence of every file: its own notice's, else that of the nearest directory above.

    A directory's licence is that of its file named LICENSE, LICENCE or COPYING (with any
    extension) whose notice is most certain. Returns ``id``, ``path``, ``licence``,
    ``origin`` (``own``, ``inherited`` or null), ``licence_directory``, ``similarity`` and
    ``notice``. Files with null path inherit nothing; repeated rows each get a row.
    """
    ensure_checkpoint_dir(files.sparkSession)
    rows = files.select(F.col(id).alias("id"), F.col(path).alias("path"), F.xxhash64(text).alias("digest"))
    own = join_per_key(rows, find_notices(files, text, notices, threshold), "digest", "left")
    own = own.withColumn("directory", F.regexp_extract("path", "^(.*/)?", 0)).checkpoint()
    licensed = (
        own.where(F.col("licence").isNotNull() & F.col("path").rlike(LICENCE_FILE))
        .groupBy(F.col("directory").alias("above"))
        .agg(F.max(F.struct("similarity", "licence")).alias("given"))
    )
    # every directory once, however many files it has
    steps = F.split("directory", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(steps) - 1),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))),
    )
    nearest = (
        own.where("licence is null and directory is not null")
        .select("directory")
        .distinct()
        .select("directory", F.explode(above).alias("above"))
        .join(licensed, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("above"), "above", "given.licence")).alias("near"))
    )
    has_own = F.col("licence").isNotNull()
    return own.join(nearest, "directory", "left").select(
        F.col("id").alias(id),
        F.col("path").alias(path),
        F.coalesce("licence", "near.licence").alias("licence"),
        F.when(has_own, "own").when(F.col("near").isNotNull(), "inherited").alias("origin"),
        F.when(~has_own, F.col("near.above")).alias("licence_directory"),
        "similarity",
        "notice",
    )
