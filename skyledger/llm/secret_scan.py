"""Detect credentials in text using three fixed regex patterns, with a token-efficiency test for everything else.

A BPE vocabulary encodes words and names as tokens of three or more characters, but random strings as tokens of
one or two. Digests and identifiers can be random or terse without being secret, so an allowlist excludes them first.
"""

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, overlay, repeat

from skyledger.llm.frames import make_text_udf, with_struct_fields
from skyledger.llm.words import to_utf8_bytes

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 32 << 20
MAX_CHARS_PER_TOKEN = 2.0

# Maps each kind to its regex, whose capture group is the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
RANDOM_KIND = "random"

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

_NAME_PART = (
    r"(?:(?:[A-Z]?[a-z]{1,27}(?:[A-Z][a-z]{2,})*|[A-Z]{1,27})[0-9]{0,4}|[0-9]+)"
)
_ALLOWLIST_PATTERNS = {
    "hex digest": r"(?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",
    "integrity digest": r"sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*",
    "UUID": r"(?:[\w/-]*[/_-])?(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "word, number, name or path": rf"[+/_-]*+(?>{_NAME_PART}(?:[+/_-]++|=*$))*",
}
_ALLOWLIST_REGEX = re.compile("|".join(_ALLOWLIST_PATTERNS.values()))

# The regex that public BPE vocabularies use to split text before merging.
_PRETOKENISER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in pre-token length, so long candidates are tokenised in chunks.
_ENCODE_CHUNK_CHARS = 1024


class Secret(NamedTuple):
    kind: str
    start: int
    end: int


@lru_cache(maxsize=1)
def _build_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    return tiktoken.Encoding(
        "secret-scan",
        pat_str=_PRETOKENISER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _chars_per_token(candidate: str, encoding: tiktoken.Encoding) -> float:
    chunks = (
        candidate[start : start + _ENCODE_CHUNK_CHARS]
        for start in range(0, len(candidate), _ENCODE_CHUNK_CHARS)
    )
    return len(candidate) / sum(
        len(encoding.encode_ordinary(chunk)) for chunk in chunks
    )


def _find_secrets(
    text: str, encoding: tiktoken.Encoding, max_chars_per_token: float, with_names: bool
) -> Iterator[Secret]:
    matched_mask = bytearray(len(text))
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if end - start >= min_length:
                matched_mask[start:end] = b"\1" * (end - start)
                yield Secret(kind, match.start() if with_names else start, end)
    for match in _CANDIDATE.finditer(text):
        has_unmatched_chars = matched_mask.find(0, *match.span()) >= 0
        if (
            has_unmatched_chars
            and not _ALLOWLIST_REGEX.fullmatch(match[0])
            and _chars_per_token(match[0], encoding) < max_chars_per_token
        ):
            yield Secret(RANDOM_KIND, *match.span())


def scan_for_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    with_names: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array with each secret's ``kind``, ``start`` and exclusive ``end`` (0-based code point offsets).

    Secrets are sorted by start, with ties in ``PATTERNS`` order and ``random`` last; different kinds may overlap.
    Null or empty text has none. Rows are scanned independently with no shuffle, so duplicates get identical results.
    An ``assign`` span covers only the value, for redaction; ``with_names`` extends it to the whole ``name = value``.

    ``vocabulary_path`` is a tiktoken rank file, defaulting to ``VOCABULARY_FILE`` in the directory given by the
    ``TOKENIZER_DIR`` environment variable. It is read on the driver and broadcast, so executors need no local copy.
    """
    path = Path(vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    vocabulary = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def scan(texts: pa.Array) -> tuple:
        encoding = _build_encoding(vocabulary.value)
        decoded = (text.decode(errors="replace") for text in to_utf8_bytes(texts))
        secrets_per_text = (
            _find_secrets(text, encoding, max_chars_per_token, with_names)
            for text in decoded
        )
        return (
            [
                sorted(secrets, key=lambda secret: secret.start)
                for secrets in secrets_per_text
            ],
        )

    return with_struct_fields(
        docs,
        make_text_udf(
            scan, "secrets array<struct<kind: string, start: int, end: int>>"
        )("text"),
    )


def redacted_text(mask: str = "*") -> Column:
    """Return a scanned document's ``text`` with each character of its ``secrets`` replaced by the ``mask`` character."""

    def redact_secret(text: Column, secret: Column) -> Column:
        return overlay(
            text,
            repeat(lit(mask), secret["end"] - secret["start"]),
            secret["start"] + 1,
        )

    return aggregate("secrets", col("text"), redact_secret)
