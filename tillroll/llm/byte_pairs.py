"""Encoders for byte-level BPE tokenizers that are described by a JSON definition."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

# How the definition's byte-level step splits a text into words before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def visible_bytes() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary: visible ones for themselves, the rest from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def byte_pair_encoder(definition: str) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
    """The encoder of a definition, one for each Python worker, and the bytes of every token.

    ``encode_ordinary`` takes texts as plain text, special tokens in them too.  The
    definition must merge pairs in the order of their ids and have no steps but the
    byte-level one; another raises an error.
    """
    parts = json.loads(definition)
    model, split = parts["model"], parts["pre_tokenizer"] or {}
    vocabulary, letters = model["vocab"], visible_bytes()
    merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
    ids = [vocabulary[token] for token in merged]
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    plain = plain and not any(token[rule] for token in parts["added_tokens"] for rule in ("lstrip", "rstrip", "single_word"))
    if parts["normalizer"] or not plain or model.get("ignore_merges") or ids != sorted(ids) or len(vocabulary) != len(ids) + 256:
        raise ValueError("not a plain byte-level BPE definition with ids in merge order")
    tokens = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
    ranks = {token: i for i, token in tokens.items()}
    return tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), tokens
