"""Byte-pair vocabularies read from tokenizer files."""

from __future__ import annotations

import json
import sys
from typing import NamedTuple

import tiktoken

from cohortlane.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

# The split pattern of byte-level vocabularies: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class BytePairs(NamedTuple):
    """Token ids by their bytes, ids of joined pairs in order of preference, and special strings."""

    ids: dict[bytes, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]


def _byte_of_sign() -> dict[str, int]:
    """Tokenizer files write a printable byte as its own sign and the others as U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_byte_pairs(path: str) -> BytePairs:
    """The vocabulary of a byte-level BPE ``.json`` file."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    signs = _byte_of_sign()
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ids = {bytes(signs[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    merges = {}
    for rank, pair in enumerate(stored["model"]["merges"]):
        left, right = (bytes(signs[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
        merges[ids[left], ids[right]] = (rank, ids[left + right])
    return BytePairs(ids, merges, special)


def encoder(pairs: BytePairs) -> tiktoken.Encoding:
    """An encoder that gives the ids that the vocabulary's own library gives.

    It takes a token's id as its merge rank, which holds where ids were given in merge order; other
    vocabularies are refused.
    """
    joined = [i for _, i in pairs.merges.values()]
    if joined != sorted(joined):
        raise ValueError("the ids of the vocabulary are not in merge order")
    return tiktoken.Encoding("byte pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs.ids,
                             special_tokens=pairs.special)
