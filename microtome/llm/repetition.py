"""Quality rules that measure the fraction of a text in repeated word n-grams and lines."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtome.llm.frames import with_text_metrics
from microtome.llm.words import (
    WHITESPACE,
    Words,
    offsets_to_parent_indices,
    splitmix64,
    build_word_rule,
)

# Maximum fraction of characters in duplicate n-grams (keyed by n) and in duplicate lines.
# Thresholds are from Rae et al., "Scaling Language Models" (2021), table A1.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

_WORD_RULE = build_word_rule(WHITESPACE)
_SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = bytes(byte in _SYMBOLS for byte in range(256))
_WINDOW = 3
_HASH_BASE = 0x9E3779B97F4A7C15
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def evaluate_repetition(
    docs: DataFrame,
    *,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = LINE_LIMIT,
) -> DataFrame:
    """Add per-document repetition metrics and the ``kept`` filter flag.

    Words are split on ASCII whitespace. Character counts include only code points within words.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, characters and ``#*$%&|<>``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words in a 3-word window that occurs at least twice
    - ``dup_line_share``: fraction of characters in duplicate lines
    - ``dup_<n>gram_share``: fraction in n-grams that duplicate an earlier one (overlaps count once)
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated words
    - ``kept``: ``base_failed`` is false and every fraction is at or below its limit

    Rows are evaluated independently without a shuffle, so duplicate rows are preserved and get the
    same result. Null or empty texts get zero metrics and fail. Long texts are never truncated, and
    empty input produces empty output.
    """
    ngram_sizes = sorted(ngram_limits)
    if min(ngram_sizes, default=2) < 2:
        raise ValueError("an n-gram has at least two words")
    limits = {"dup_line_share": line_limit} | {
        _ngram_share_column_name(n): ngram_limits[n] for n in ngram_sizes
    }
    schema = ", ".join(
        [f"{name} long" for name in _COUNT_COLUMNS]
        + [f"{name} double" for name in limits]
    )
    metrics_df = with_text_metrics(
        docs, text, lambda texts: measure_repetition(texts, ngram_sizes), schema
    )

    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeats > max_repeat_percent * n_words
    )
    within_limits = reduce(
        and_, [F.col(name) <= limit for name, limit in limits.items()]
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _ngram_share_column_name(n: int) -> str:
    return f"dup_{n}gram_share"


def measure_repetition(
    texts: pa.Array, ngram_sizes: Sequence[int]
) -> dict[str, np.ndarray]:
    """Compute the ``evaluate_repetition`` metrics for a batch, by column. Runs on executors."""
    words = Words.split(texts, _WORD_RULE)
    word_lengths = words.characters()
    word_chars = words.totals(word_lengths)
    symbol_offsets = np.flatnonzero(
        np.frombuffer(words.data.tobytes().translate(_IS_SYMBOL), bool)
    )
    doc_indices = offsets_to_parent_indices(words.bounds)

    def compute_char_fraction(
        parent_indices: np.ndarray, char_counts: np.ndarray
    ) -> np.ndarray:
        return np.bincount(parent_indices, char_counts, len(texts)) / np.maximum(
            word_chars, 1
        )

    line_doc_indices, line_chars = _find_duplicate_lines(texts)
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(symbol_offsets, words.offsets[words.bounds])
        ),
        "n_dup_lines": np.bincount(line_doc_indices, minlength=len(texts)),
        "dup_line_share": compute_char_fraction(line_doc_indices, line_chars),
    }
    for n, starts, hashes in _find_repeated_ngrams(
        words, doc_indices, max([_WINDOW, *ngram_sizes])
    ):
        if n == _WINDOW:
            covered = _covered_word_indices(starts, n, len(doc_indices))
            metrics["n_repeat_words"] = np.bincount(
                doc_indices[covered], minlength=len(texts)
            )
        if n in ngram_sizes:
            _, first_indices = np.unique(hashes, return_index=True)
            covered = _covered_word_indices(
                np.delete(starts, first_indices), n, len(doc_indices)
            )
            metrics[_ngram_share_column_name(n)] = compute_char_fraction(
                doc_indices[covered], word_lengths[covered]
            )
    return metrics


def _find_repeated_ngrams(
    words: Words, doc_indices: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start indices, hashes) of n-grams repeated within a text, for n = 2 to ``max_n``.

    Each n-gram's 64-bit polynomial rolling hash extends the hash of its (n - 1)-word prefix. An
    n-gram can only repeat if its prefix does, so each iteration prunes the candidate positions.
    """
    _, word_ids = words.distinct()
    tokens = splitmix64(doc_indices << 32 | word_ids)
    starts, hashes = np.arange(len(tokens)), tokens
    words_remaining = words.bounds[1:][doc_indices] - starts
    for n in range(2, max_n + 1):
        in_bounds = words_remaining[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_BASE + tokens[starts + n - 1]
        is_duplicate = _duplicate_mask(hashes)
        starts = starts[is_duplicate]
        hashes = hashes[is_duplicate]
        yield n, starts, hashes


def _covered_word_indices(
    starts: np.ndarray, ngram_size: int, n_words: int
) -> np.ndarray:
    is_covered = np.zeros(n_words, bool)
    for offset in range(ngram_size):
        is_covered[starts + offset] = True
    return np.flatnonzero(is_covered)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    tie_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[tie_indices]] = is_duplicate[order[tie_indices + 1]] = True
    return is_duplicate


def _find_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and character count of each non-blank repeat of an earlier line."""
    lines_per_doc = pc.split_pattern(texts, "\n")
    lines = lines_per_doc.flatten()
    doc_indices = pc.list_parent_indices(lines_per_doc).to_numpy()
    words = Words.split(lines, _WORD_RULE)
    line_chars = words.totals(words.characters())
    line_ids = lines.dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(doc_indices << 32 | line_ids, return_index=True)
    is_duplicate = line_chars > 0
    is_duplicate[first_indices] = False
    return doc_indices[is_duplicate], line_chars[is_duplicate]
