"""Token ids of texts by a public byte-level BPE vocabulary, given as a rank file."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


def read_ranks(path: str | None = None) -> bytes:
    """The content of the rank file, to be sent along with the tasks that need it."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """Built once in each Python process."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={SPECIAL: len(table)})


def token_ids(text: str | None, ranks: bytes, end: int) -> np.ndarray:
    """The ids of a text and the id that ends it; a null text counts as empty."""
    ids = encoding(ranks).encode_to_numpy(text or "", allowed_special="all")
    return np.append(ids, np.uint32(end)).astype("<u4")
