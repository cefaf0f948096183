"""Byte-pair encoding with a public vocabulary, with frequent words encoded once per task."""

from __future__ import annotations

import base64
import os
from functools import cache
from pathlib import Path

import regex
import tiktoken

#: How the vocabulary's tokenizer splits text before merging bytes, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
KEPT_WORDS = 400_000


def folder(path: str | None = None) -> str:
    """The folder of vocabulary files: the one given, or else the one that TOKENIZER_DIR names."""
    return path or os.environ["TOKENIZER_DIR"]


@cache
def encoding(path: str) -> tiktoken.Encoding:
    lines = Path(path, "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


class Encoder(dict):
    """Ids of a text as little-endian 16-bit integers. The dictionary maps pieces of text to their ids."""

    def __init__(self, path: str):
        super().__init__()
        self.encoding, self.split = encoding(path), regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = b"".join(i.to_bytes(2, "little") for i in self.encoding.encode_ordinary(piece))
        if len(piece) < 40:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in SPECIAL):
            return b"".join(i.to_bytes(2, "little") for i in self.encoding.encode(text, allowed_special="all"))
        return b"".join(map(self.__getitem__, self.split(text)))
