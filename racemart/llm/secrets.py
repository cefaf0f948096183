"""Secrets in whole texts: fixed patterns, and random strings by how badly a tokenizer compresses them.

A vocabulary learned from text spends few tokens on words and about one per one or two characters on
random strings. Known harmless ones, such as digests, UUIDs and identifiers made of words, are excluded;
the parts of an identifier count as words only if the vocabulary spends few tokens on them, too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from racemart.llm.vocabulary import encoding, folder

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
NAMES = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

DENSE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.IGNORECASE)
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
#: Words or numbers joined by marks, or words in camel case. No letter fits two of the choices, so that a failed match takes no retries.
IDENTIFIER = re.compile(
    r"[+/_=-]*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?![a-zA-Z0-9])(?:[+/_=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?![a-zA-Z0-9]))*+[+/_=-]*|[a-z]*(?:[A-Z][a-z]{2,})+[0-9]{0,4}")
#: Parts of an identifier that can be told from random letters; a single letter can't.
PART = re.compile(r"[A-Z][a-z]+|[a-z]{2,}|[A-Z]{2,}")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _harmless(run: str, path: str, chars_per_token: float) -> bool:
    if DIGEST.fullmatch(run) or UUID.fullmatch(run):
        return True
    if not IDENTIFIER.fullmatch(run):
        return False
    parts = PART.findall(run)
    return sum(map(len, parts)) >= chars_per_token * sum(len(encoding(path).encode_ordinary(part)) for part in parts)


def find(text: str | None, path: str, chars_per_token: float = 2.0) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of each secret, by start, then kind; none in a null text."""
    text = text or ""
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    for m in DENSE.finditer(text):
        run = m[0]
        if len(run) < chars_per_token * len(encoding(path).encode_ordinary(run)) and not _harmless(run, path, chars_per_token):
            found.append((m.start(), 3, m.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def secret_spans(text: Column, path: str | None = None, chars_per_token: float = 2.0) -> Column:
    """Array of ``kind``, ``start``, ``end`` for each text. Spans of different kinds may overlap."""
    @F.pandas_udf(SPANS)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find(text, folder(path), chars_per_token)] for text in texts], dtype=object)

    return run(text)


def redact(text: Column, mark: str = "[secret]", path: str | None = None, chars_per_token: float = 2.0) -> Column:
    """The text with every secret, overlapping ones together, replaced by ``mark``; a null text stays null."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if text is None else _cut(text, find(text, folder(path), chars_per_token), mark) for text in texts], dtype=object)

    return run(text)


def _cut(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]
