"""Public tokenizers, read from files of byte-pair ranks."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache

import tiktoken

#: Pieces that byte-pair merging never crosses: contractions, letters, digits, signs, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The special token, whose id follows the last rank.
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space from this length on would exhaust the stack of the splitting pattern.
LONG_BLANK = 100_000

_BLANKS = re.compile(r"[^\S\x1c-\x1f]+")


@lru_cache(maxsize=2)
def load_ranks(path: str) -> Callable[[str], list[int]]:
    """The encoder of a rank file (base64 token and rank per line): from a text to its ids.

    ``<|endoftext|>`` in a text is one id, as the tokenizer's own library has it.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: len(ranks)}
    split = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    whole = tiktoken.Encoding("one piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        if len(text) >= LONG_BLANK:
            for run in _BLANKS.finditer(text):
                if run.end() - run.start() >= LONG_BLANK:
                    # the last blank belongs to what follows, the others are one piece
                    end = run.end() - (run.end() < len(text))
                    ids += split.encode(text[at : run.start()], allowed_special="all")
                    ids += whole.encode_ordinary(text[run.start() : end])
                    at = end
        return ids + split.encode(text[at:], allowed_special="all")

    return encode
