"""Licence notices wherever they stand in a text, against a search over all runs of words."""

from __future__ import annotations

import math
import re
from collections import Counter

from made_up import sentence
from pyspark.sql import functions as F
from ridgeline.llm.licences import BLOCK, NOTICES, TERM, find_notices, with_tags

#: Made-up files around the usual wording of notices.
FILES = {
    "body": ("Permission is hereby granted, free of charge, to any person obtaining a copy\n of this software and", "MIT"),
    "tag": ("// SPDX-License-Identifier: MIT\nint main() {}", "MIT"),
    "tag of a family": ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    "tag without a notice": ("# SPDX-License-Identifier: Zlib", None),
    "wrapped": (
        " * it under the terms of the GNU General Public\n * License as published by the Free Software\n"
        " * Foundation, either version 3 of the License, or later",
        "GPL-3.0",
    ),
    "rights": ("Copyright (c) 2020 Example Corp. All rights reserved.", "proprietary"),
    "rights and licence": ("All rights reserved. Released under the MIT License", "MIT"),
    "sentence": ("This file is released under the MIT License, see LICENSE.txt for details", "MIT"),
    "long line": (sentence(1, 3000) + " Mozilla Public License Version 2.0 " + sentence(2, 3000), "MPL-2.0"),
    "block edge": (sentence(3, BLOCK - 2) + " The MIT License " + sentence(4, 5), "MIT"),
    "lesser": ("GNU Lesser General Public License version 3", "LGPL-3.0"),
    "plain": (sentence(5, 300), None),
    "words apart": ("the license of " + sentence(6, 20) + " all is reserved", None),
    "empty": ("", None),
    "null": (None, None),
}


def best_by_all_runs(texts: list[str | None]) -> list[float]:
    """The highest cosine of any run of words with a notice of the same length, per text."""
    split = [re.findall(TERM, (text or "").lower()) for text in texts]
    having = Counter(t for words in split for t in set(words))

    def vector(words):
        return {t: n * (1 + math.log((1 + len(texts)) / (1 + having[t]))) for t, n in Counter(words).items()}

    def cosine(a, b):
        size = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
        return sum(x * b.get(t, 0) for t, x in a.items()) / size

    wanted = [(len(words), vector(words)) for _, words in with_tags(NOTICES)]
    return [
        max((cosine(vector(words[at : at + n]), notice) for n, notice in wanted for at in range(len(words))), default=0.0)
        for words in split
    ]


def test_notices_are_found_wherever_they_stand(spark):
    texts = [text for text, _ in FILES.values()]
    documents = spark.createDataFrame([(name, text) for name, (text, _) in FILES.items()], "name string, text string")
    found = {r.digest: r for r in find_notices(documents).collect()}
    digests = {r.name: r.digest for r in documents.select("name", F.xxhash64("text").alias("digest")).collect()}
    got = {name: found.get(digest) for name, digest in digests.items()}
    assert {name: r and r.licence for name, r in got.items()} == {name: licence for name, (_, licence) in FILES.items()}
    for (name, row), best in zip(got.items(), best_by_all_runs(texts)):
        assert (best >= 0.7) == (row is not None), name
        assert row is None or abs(row.similarity - best) < 1e-9, name
