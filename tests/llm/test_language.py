"""Tests for the forward algorithm (against brute-force segmentation) and language model fitting."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from microtome.llm import language
from microtome.llm.language import fit_language_model
from microtome.llm.lattice import Lattice, Trie

SINGLE_BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
BYTE_SEQUENCES = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff"]), min_size=1, max_size=9
)


def enumerate_segmentations(word, tokens):
    if not word:
        yield []
    for token_id, token in enumerate(tokens):
        if word.startswith(token):
            yield from (
                [token_id, *rest]
                for rest in enumerate_segmentations(word[len(token) :], tokens)
            )


@given(st.lists(BYTE_SEQUENCES.map(b"".join), max_size=5), st.integers(0, 99))
@settings(deadline=None, derandomize=True)
def test_likelihoods_and_expected_counts_match_brute_force(words, seed):
    rng = np.random.default_rng(seed)
    substrings = sorted(
        {word[a : a + n] for word in words for a in range(9) for n in (2, 3, 5)}
    )
    tokens = SINGLE_BYTE_TOKENS + [
        token for token in substrings if len(token) > 1 and rng.random() < 0.6
    ]
    p = rng.random(len(tokens))
    weights = np.arange(1.0, len(words) + 1)
    likelihoods, counts = [], np.zeros(len(tokens))
    for word, weight in zip(words, weights):
        paths = [
            (path, p[path].prod()) for path in enumerate_segmentations(word, tokens)
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(counts, path, weight * probability / likelihoods[-1])

    lattice = Lattice(pa.array([b"unseen", *words], pa.binary())[1:], Trie.of(tokens))
    assert np.allclose(lattice.log_likelihoods(np.log(p)), np.log(likelihoods))
    assert np.allclose(lattice.expected_counts(np.log(p), weights), counts)


def test_long_word_of_low_probability_tokens_does_not_underflow():
    lattice = Lattice(pa.array([b"a" * 500]), Trie.of([*SINGLE_BYTE_TOKENS, b"aa"]))
    n_paths = sum(math.comb(500 - n_pairs, n_pairs) for n_pairs in range(251))
    (actual,) = lattice.log_likelihoods(np.append(np.full(256, -20.0), -40.0))
    assert actual == pytest.approx(math.log(n_paths) - 20 * 500)


def test_fit_downsamples_only_large_languages(spark, monkeypatch):
    samples, count_words = [], language._word_counts
    monkeypatch.setattr(
        language, "_word_counts", lambda x: samples.append(x) or count_words(x)
    )
    labelled = spark.range(5000).selectExpr(
        "id AS doc_id", "'word' AS text", "IF(id < 30, 'small', 'large') AS lang"
    )
    model = fit_language_model(labelled, max_documents=100, iterations=1)
    sample_sizes = dict(samples[0].groupBy("lang").count().collect())
    assert sample_sizes["small"] == 30 and 85 <= sample_sizes["large"] <= 100
    assert np.allclose(np.exp(model.log_priors), [4970 / 5000, 30 / 5000])
