"""Property-based tests of the executor-side array helpers against plain Python references."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from microtome.llm.frames import iter_chunk_ranges
from microtome.llm.repetition import measure_repetition
from microtome.llm.words import WHITESPACE, Words, build_word_rule
from tests.llm import brute_force

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "a b ", "é", "😀", "#", " ", "\n", "\r", "\x00", "a b c d e\n"]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=6
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, derandomize=True)
def test_shingles_do_not_cross_text_boundaries(texts, shingle_size):
    sliced = pa.array(["unseen", *texts, "unseen"])[1:-1]
    shingles = Words.split(sliced, build_word_rule(WHITESPACE, lower=True)).shingles(
        shingle_size
    )
    for index, text in enumerate(texts):
        words = brute_force.split_words(brute_force.lower_ascii(text))
        ngrams = brute_force.ngrams(words, min(shingle_size, len(words)))
        assert list(shingles.of_text(index)) == [
            " ".join(ngram).encode() for ngram in ngrams
        ]


@given(TEXTS)
@settings(deadline=None, derandomize=True, max_examples=300)
def test_rolling_hash_repetition_stats_match_reference(texts):
    actual = measure_repetition(pa.array(texts), range(5, 11))
    for index, text in enumerate(texts):
        expected = brute_force.repetition_stats(text)
        assert {
            name: values[index] for name, values in actual.items()
        } == pytest.approx(
            {
                name: value
                for name, value in expected.items()
                if not isinstance(value, bool)
            }
        )


@given(TEXTS, st.integers(1, 60))
@settings(deadline=None, derandomize=True)
def test_chunks_cover_all_texts_within_size_limit(texts, max_bytes):
    chunks = [
        texts[start:end] for start, end in iter_chunk_ranges(pa.array(texts), max_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= max_bytes for chunk in chunks
    )
