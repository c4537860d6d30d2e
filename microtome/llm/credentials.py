"""Detects secrets by matching known formats and flagging random-looking strings.

A tokenizer's vocabulary covers the subwords common in natural language and code, so such text
averages three or more characters per token. Generated keys lack those subwords and average fewer
than two.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtome.llm.frames import with_text_metrics
from microtome.llm.spans import redact_spans
from microtome.llm.vocabulary import read_ranks


class SecretFormat(NamedTuple):
    """A secret regex. Matches need at least ``length`` characters in capture group ``group``."""

    pattern: str
    group: int = 0
    length: int = 0


FORMATS = {
    "assign": SecretFormat(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        length=12,
    ),
    "access": SecretFormat(r"AKIA[A-Z0-9]{14,}"),
    "hex": SecretFormat(r"[0-9a-f]{16,}"),
}
RANDOM_KIND = "random"

_DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# The default vocabulary's pre-tokenization regex, applied before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
# Allowlist of formats that look random but are not secrets.
_NON_SECRET_PATTERN = re.compile(
    r"""
      (?:.*[/_-])? (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}) (?:/.*)?  # UUID
    | (?:.*[/_-])? (?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}
                      |[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}) (?:/.*)?      # MD5 or SHA digest
    | (?:md5|sha1|sha256|sha384|sha512)-.*                                    # integrity attribute
    | 0x[0-9A-Fa-f]{40}                                                       # ledger address
    | Qm[1-9A-HJ-NP-Za-km-z]{44} | bafy[a-z2-7]{55}                           # content identifier
    | 0[0-9A-HJKMNP-TV-Z]{25}                                                 # ULID
    | [^A-Za-z]*                                                              # number or date
    | [A-Z/_-]++ | [A-Za-z][a-z/_-]*+                                         # name in one case
    | [a-z]*+ (?:[/_-]?[A-Z]{1,4}[a-z]{2,}+[0-9]{0,4}+)++                     # camel-case name
    """,
    re.VERBOSE,
)
# Prefixes that mark the following string as a digest, an identifier or embedded data.
_NON_SECRET_PREFIX = re.compile(
    r"""(?:(?<![a-z])(?:md5|sha-?\d+|h1|digest|checksum|commit|etag|integrity|uuid|guid|id)
        ["']?\x20*[:=]?\x20*["']?|;base64,)\Z""",
    re.VERBOSE | re.IGNORECASE,
)
_PREFIX_CHARACTERS = 24
# BPE merging is slow on very long strings, so they are tokenized in chunks.
_CHUNK_CHARACTERS = 1024

_SCHEMA = (
    "secrets array<struct<kind string, start int, end int, chars_per_token double>>"
)


def find_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    max_chars_per_token: float = 2.0,
    vocabulary_file: str | None = None,
) -> DataFrame:
    """Add a ``secrets`` column of detected spans, sorted by start offset, then detection order.

    Each kind in ``FORMATS`` reports the leftmost non-overlapping matches of its pattern. A
    ``random`` span is a run of 20 or more key characters that is not contained in such a match, is
    not a known digest or identifier, and averages fewer than ``max_chars_per_token`` characters
    per token.

    Rows are scanned independently without a shuffle, so duplicate rows are kept and get identical
    spans. Null and empty texts have no spans, texts are never truncated, and empty input produces
    empty output.
    """
    ranks = read_ranks(vocabulary_file, _DEFAULT_VOCABULARY_FILE)
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(encoding)

    def scan_batch(texts: pa.Array) -> dict:
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, (pattern, group, min_length) in FORMATS.items():
            for row, matches in _find_matches(texts, pattern):
                spans_by_row[row] += [
                    (kind, *m.span(), None)
                    for m in matches
                    if len(m[group]) >= min_length
                ]
        for row, candidates in _find_matches(texts, _CANDIDATE):
            for match in _filter_candidates(
                candidates, sorted(span[1:3] for span in spans_by_row[row])
            ):
                ratio = chars_per_token(match[0], broadcast_tokenizer.value)
                if ratio < max_chars_per_token:
                    spans_by_row[row].append((RANDOM_KIND, *match.span(), ratio))
        return {
            "secrets": [
                sorted(spans, key=lambda span: span[1]) for spans in spans_by_row
            ]
        }

    return with_text_metrics(docs, text, scan_batch, _SCHEMA)


def redact_secrets(docs: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """Replace ``find_secrets`` spans with placeholders such as ``[HEX]``. Null texts stay null."""
    annotated_df = find_secrets(docs, text=text, **options)
    return annotated_df.withColumn(
        text, redact_spans(F.make_valid_utf8(text), F.col("secrets"))
    )


def chars_per_token(value: str, tokenizer: tiktoken.Encoding) -> float:
    chunks = (
        value[i : i + _CHUNK_CHARACTERS]
        for i in range(0, len(value), _CHUNK_CHARACTERS)
    )
    return len(value) / sum(len(tokenizer.encode_ordinary(chunk)) for chunk in chunks)


def _find_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield (row index, matches), prefiltering rows in Arrow, which is much faster than Python."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, re.finditer(pattern, texts[row].as_py(), re.ASCII)


def _filter_candidates(
    candidates: Iterator[re.Match], known_spans: list[tuple[int, int]]
) -> Iterator[re.Match]:
    """Yield candidates that are neither allowlisted nor within one of the sorted ``known_spans``."""
    span_index = max_end = 0
    for match in candidates:
        start, end = match.span()
        while span_index < len(known_spans) and known_spans[span_index][0] <= start:
            max_end = max(max_end, known_spans[span_index][1])
            span_index = span_index + 1
        if end <= max_end or _NON_SECRET_PATTERN.fullmatch(match[0]):
            continue
        if not _NON_SECRET_PREFIX.search(
            match.string, max(0, start - _PREFIX_CHARACTERS), start
        ):
            yield match
