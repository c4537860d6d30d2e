"""Language identification with one unigram model per language over a shared, fixed vocabulary.

A text's likelihood under a language is the sum, over all segmentations into vocabulary tokens, of
the product of the token probabilities. Tokens never span a space, so the sum factorizes over words
and the forward algorithm runs once per distinct word in a chunk.

Texts are lowercased, and ASCII digits and all punctuation act as word separators. Runs of more than
512 bytes without a separator are split into consecutive words of that length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microtome.functions.draws import seeded_uniform
from microtome.llm.frames import with_text_metrics, iter_chunk_ranges, sanitize_text
from microtome.llm.lattice import Lattice, Trie
from microtome.llm.vocabulary import read_ranks
from microtome.llm.words import (
    ASCII_SEPARATORS,
    Words,
    normalize_texts,
    offsets_to_parent_indices,
    build_word_rule,
)
from microtome.operators.grouping import estimate_num_partitions
from microtome.sources.documents import Document
from microtome.workspace import stage

UNDETERMINED = "und"
# Limits the size of the broadcast model, which holds one value per language and token.
MAX_LANGUAGES = 500

_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_LETTERS = build_word_rule(ASCII_SEPARATORS + b"0123456789")
_LONGEST_WORD = 512
_PORTION_BYTES = 2 << 20
# Smoothing weights. Each language's distribution is interpolated with the mean of all languages,
# to limit the influence of a single loanword, and with a uniform one, to cover unseen tokens.
_POOLED_SHARE, _EVEN_SHARE = 0.02, 0.001
_NOISE_PRIOR = 0.001


class LanguageModel(NamedTuple):
    """Alphabetically sorted languages, their log priors, and one ``log_p`` row per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_p: np.ndarray
    pieces: list[bytes]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its vocabulary as the latest version in ``folder``."""
        serializable = self._replace(
            log_priors=self.log_priors.tolist(),
            log_p=self.log_p.tolist(),
            pieces=[token.hex() for token in self.pieces],
        )
        Document(spark, folder).write(serializable._asdict())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        if (saved := Document(spark, folder).read()) is None:
            raise FileNotFoundError(f"no language model at {folder}")
        return cls(
            saved["languages"],
            np.array(saved["log_priors"]),
            np.array(saved["log_p"], np.float32),
            [bytes.fromhex(token) for token in saved["pieces"]],
        )


def is_held_out(id_column: str) -> Column:
    """Flag a deterministic 25% of ids as a holdout set for evaluating accuracy."""
    return (F.crc32(F.col(id_column).cast("string")) % 4).eqNullSafe(2)


def fit_language_model(
    train_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    max_documents: int = 2000,
    iterations: int = 3,
    vocabulary_file: str | None = None,
) -> LanguageModel:
    """Fit each language's token probabilities with expectation-maximization (EM).

    Priors are estimated from all labeled rows. Token probabilities are fitted on the deduplicated
    full texts of at most ``max_documents`` ids per language, sampled by hash. Rows with a null
    label are ignored, as are labels whose texts contain no words; if nothing remains, the model
    has no languages.
    """
    if iterations < 1:
        raise ValueError("fitting takes at least one iteration")
    tokens = list(read_ranks(vocabulary_file, _VOCABULARY))
    labeled_df = train_df.select(
        F.col(label).cast("string").alias("lang"),
        sanitize_text(text).alias("text"),
        F.floor(-32 * F.log2(1 - seeded_uniform(0, id_column))).alias("rarity"),
    ).filter("lang IS NOT NULL")
    doc_counts, sample = _bounded_sample(labeled_df, max_documents)
    word_counts = _word_counts(sample)

    languages = sorted(doc_counts)
    trie_broadcast = train_df.sparkSession.sparkContext.broadcast(
        tuple(Trie.of(tokens))
    )
    log_p = np.full((len(languages), len(tokens)), -np.log(len(tokens)), np.float32)
    for _ in range(iterations):
        counts = _expected_token_counts(word_counts, trie_broadcast, languages, log_p)
        has_counts = counts.any(axis=1)
        languages = [
            language for language, has_words in zip(languages, has_counts) if has_words
        ]
        log_p = _smooth_counts(counts[has_counts])
    class_counts = np.array([doc_counts[language] for language in languages])
    return LanguageModel(
        languages, np.log(class_counts / class_counts.sum()), log_p, tokens
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most probable language of the full text, and its ``score``.

    The score is that language's posterior probability among all languages and a random-byte noise
    class, so it is low both for texts that fit several languages and for texts that fit none. Ties
    are broken alphabetically. Null and empty texts, and texts without letters, get ``und`` and a
    score of 0, as do all texts if the model has no languages.

    Only the text column is read, with no truncation and no shuffle. Duplicate rows are preserved
    and get identical results. Empty input gives empty output.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = np.append(model.log_priors, np.log(_NOISE_PRIOR))
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tuple(Trie.of(model.pieces)), model.log_p)
    )

    def predict(texts: pa.Array) -> dict:
        if len(labels) == 1:
            return {
                "lang_pred": labels.repeat(len(texts)),
                "score": np.zeros(len(texts)),
            }
        trie, log_p = model_broadcast.value
        log_joint = _log_likelihoods(texts, Trie(*trie), log_p) + log_priors[:, None]
        posterior = np.exp(
            log_joint[:-1].max(axis=0) - np.logaddexp.reduce(log_joint, axis=0)
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_idx = np.where(has_letter, log_joint[:-1].argmax(axis=0), -1)
        return {"lang_pred": labels[best_idx], "score": posterior * has_letter}

    return with_text_metrics(
        docs, text, predict, "lang_pred string, score double", _PORTION_BYTES
    )


def _words(texts: pa.Array) -> Words:
    return Words.split(normalize_texts(texts), _LETTERS).cut(_LONGEST_WORD)


def _log_likelihoods(texts: pa.Array, trie: Trie, log_p: np.ndarray) -> np.ndarray:
    """Return log-likelihoods of shape (languages + 1, texts); the last row is random-byte noise."""
    words = _words(texts)
    distinct_words, word_ids = words.distinct()
    lattice = Lattice(distinct_words, trie)
    text_indices = offsets_to_parent_indices(words.bounds)
    rows = [
        np.bincount(text_indices, lattice.log_likelihoods(p)[word_ids], len(texts))
        for p in log_p
    ]
    return np.stack([*rows, -np.log(256) * np.diff(words.offsets[words.bounds])])


def _bounded_sample(
    df: DataFrame, max_documents: int
) -> tuple[dict[str, int], DataFrame]:
    """Return each language's row count and a sample of its top rows by ``rarity``, up to the limit.

    ``rarity`` is a hash-based sampling priority. It has low cardinality, so the cutoff can be found
    from a histogram without sorting each language's rows.
    """
    rarity_window = Window.partitionBy("lang").orderBy(F.desc("rarity"))
    histogram = df.groupBy("lang", "rarity").count()
    flagged = histogram.withColumn(
        "fits", F.sum("count").over(rarity_window) <= max_documents
    )
    cutoff = F.coalesce(F.min(F.when(F.col("fits"), F.col("rarity"))), F.max("rarity"))
    language_stats = (
        flagged.groupBy("lang").agg(F.sum("count"), cutoff).take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    cutoffs = F.create_map(
        *[
            F.lit(x)
            for language, _, min_rarity in language_stats
            for x in (language, min_rarity)
        ]
    )
    sample = df.filter(
        F.col("rarity") >= cutoffs.cast("map<string, long>")[F.col("lang")]
    )
    return {language: n_rows for language, n_rows, _ in language_stats}, sample.drop(
        "rarity"
    )


def _word_counts(sample: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            for start, end in iter_chunk_ranges(batch["text"], _PORTION_BYTES):
                words, counts = pc.value_counts(
                    _words(batch["text"][start:end]).array()
                ).flatten()
                columns = [
                    pa.repeat(language, len(words)),
                    words.cast(pa.binary()),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "word", "n"])

    n_partitions = estimate_num_partitions(sample.sparkSession)
    partial_counts = sample.distinct().mapInArrow(
        count_words, "lang string, word binary, n long"
    )
    return stage(
        partial_counts.groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .repartition(n_partitions)
    )


def _expected_token_counts(
    word_counts: DataFrame,
    trie_broadcast: Broadcast,
    languages: list[str],
    log_p: np.ndarray,
) -> np.ndarray:
    """E-step: compute each language's expected token counts under the current model."""
    log_p_broadcast = word_counts.sparkSession.sparkContext.broadcast(log_p)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_p_broadcast.value.shape)
        for language, batch in _split_by_language(batches):
            lang_idx = languages.index(language)
            lattice = Lattice(batch["word"], Trie(*trie_broadcast.value))
            counts[lang_idx] += lattice.expected_counts(
                log_p_broadcast.value[lang_idx], batch["n"].to_numpy()
            )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch([flat_indices, counts.flat[flat_indices]], ["cell", "n"])

    partial_counts = word_counts.mapInArrow(accumulate_counts, "cell long, n double")
    aggregated = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    log_p_broadcast.unpersist()
    totals = np.zeros(log_p.shape)
    totals.flat[aggregated["cell"].to_numpy()] = aggregated["n"].to_numpy()
    return totals


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """M-step: convert expected counts to smoothed log probabilities."""
    probs = counts / counts.sum(axis=1, keepdims=True)
    smoothing = (
        _POOLED_SHARE * probs.sum(axis=0) / max(len(probs), 1)
        + _EVEN_SHARE / counts.shape[1]
    )
    return np.log((1 - _POOLED_SHARE - _EVEN_SHARE) * probs + smoothing).astype(
        np.float32
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))
