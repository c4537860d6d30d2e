"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero for a short item in a long document even if
the item is fully contained. Items are therefore partitioned by shingle count, in powers of two, and
for each partition a document is split into windows of that size, each with its own signature. If a
fraction t of an item's shingles appears anywhere in a document, then for each hash function some
window matches the item's MinHash value with probability at least t / 2, regardless of document
length. Candidate pairs that match on enough hash functions are verified by exact containment.

Words are lowercased runs of letters and digits, so matching ignores case and punctuation.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microtome.llm.frames import (
    with_text_metrics,
    iter_chunk_ranges,
    stash_columns,
    restore_columns,
    sanitize_text,
)
from microtome.llm.words import (
    ASCII_SEPARATORS,
    Shingles,
    Words,
    counts_to_offsets,
    normalize_texts,
    offsets_to_parent_indices,
    splitmix64,
    split_ranges,
    build_word_rule,
)
from microtome.operators.joins import join_lookup, salted_join, hint_shuffle_join
from microtome.workspace import stage

_WORD_RULE = build_word_rule(ASCII_SEPARATORS)
# A broadcast Bloom filter of the item signatures prunes nearly all windows before the join. It is
# capped at 32 MB; overfilling it slows the search but does not affect the results.
_FILTER_BITS_PER_KEY = 128
_MAX_FILTER_BITS = 1 << 28
_BLOOM_PROBES = splitmix64(np.arange(4) + (1 << 32)) | 1
# Approximate limit on the item text that a document is verified against at a time.
_BYTES_PER_SALT_BUCKET = 1 << 20


@dataclass(frozen=True)
class LeakSearchConfig:
    """Containment threshold and recall settings for leak detection.

    A document leaks an item if it contains at least ``threshold`` of the item's distinct shingles.
    The false negative probability for such a pair is at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 48
    miss_rate: float = 1e-6

    def min_votes(self) -> int:
        """Return the most MinHash matches that can be required without exceeding ``miss_rate``."""
        n, p = self.n_hashes, self.threshold / 2
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        votes = sum(cdf <= self.miss_rate for cdf in itertools.accumulate(pmf))
        if not votes:
            raise ValueError(
                f"{n} hash functions are too few for a threshold of {self.threshold}"
            )
        return votes

    def shingles(self, texts: pa.Array) -> Shingles:
        return Words.split(normalize_texts(texts), _WORD_RULE).shingles(
            self.shingle_words
        )

    def permuted(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the shingle hashes under each MinHash permutation."""
        return (
            hashes * multiplier
            for multiplier in splitmix64(np.arange(self.n_hashes)) | 1
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item, with both ids and the exact ``containment``.

    ``benchmark`` must have ``item_id`` and ``text`` columns and may be of any size. The threshold
    is inclusive. A text shorter than one shingle is treated as a single shingle, so such an item
    only matches documents that contain nothing else; null and empty texts never match. Texts are
    never truncated, and duplicate texts are verified once. Ids may be null. Duplicate id pairs are
    merged into one row with the maximum containment. The result is empty if either input is empty.
    Other columns are ignored.
    """
    df = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    candidate_docs, leaks = _find_leaking_texts(df, benchmark, config)
    pairs = salted_join(
        candidate_docs.select("id", "text_key"), leaks, ["text_key"], "inner"
    )
    max_containment = F.max("containment").alias("containment")
    return pairs.groupBy(F.col("id").alias(id_column), "item_id").agg(max_containment)


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add columns summarizing the items leaked by each row's text; see ``find_leaks``.

    ``n_items`` is the number of distinct leaked item ids, counting null as one id. ``containment``
    is the maximum containment, and ``items`` lists the non-null ids, sorted and comma-separated.
    Clean, null and empty texts get zeros and an empty ``items``. All rows are preserved, including
    those with null or duplicate ids.
    """
    _, leaks = _find_leaking_texts(
        docs.select(F.col(text).alias("text")), benchmark, config
    )
    item_ids = F.sort_array(F.collect_set(F.struct("item_id")))["item_id"]
    leak_summary = leaks.groupBy("text_key").agg(
        F.size(item_ids).cast("long").alias("n_items"),
        F.max("containment").alias("containment"),
        F.concat_ws(",", item_ids.cast("array<string>")).alias("items"),
    )
    keyed = stash_columns(docs, text_key=_digest(F.col(text)))
    marked = join_lookup(keyed, stage(leak_summary), ["text_key"], "left")
    defaults = {"n_items": 0, "containment": 0.0, "items": ""}
    return restore_columns(marked.fillna(defaults), docs, *defaults)


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    text: str = "text",
) -> DataFrame:
    """Drop rows whose text leaks an item and return the rest unchanged; see ``find_leaks``.

    Ids are ignored. Rows with null or empty text are kept, and clean rows are not deduplicated.
    """
    _, leaks = _find_leaking_texts(
        docs.select(F.col(text).alias("text")), benchmark, config
    )
    keyed = stash_columns(docs, text_key=_digest(F.col(text)))
    return restore_columns(
        join_lookup(keyed, leaks.select("text_key").distinct(), ["text_key"], "anti"),
        docs,
    )


def _find_leaking_texts(
    df: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate documents, with their ``text_key``, and the verified leaks per key."""
    min_votes = config.min_votes()
    items = stage(_minhash_items(benchmark, config))
    n_items, n_bytes, widths = items.agg(
        F.count("*"), F.sum(F.octet_length("text")), F.collect_set("width")
    ).first()
    item_index = items.select("item_key", F.explode("keys").alias("key"))
    bloom = _build_bloom_filter(item_index, n_items * config.n_hashes)

    probed = _with_window_keys(df, config, sorted(widths), bloom)
    candidate_docs = probed.filter(F.size("keys") >= min_votes)
    candidate_docs = stage(
        candidate_docs.withColumn("text_key", _digest(F.col("text")))
    )

    doc_keys = candidate_docs.select("text_key", "keys").distinct()
    matches = join_lookup(
        doc_keys.select("text_key", F.explode("keys").alias("key")), item_index, ["key"]
    )
    votes = matches.groupBy("text_key", "item_key").count()
    candidate_pairs = votes.filter(F.col("count") >= min_votes)
    n_salt_buckets = (n_bytes or 0) // _BYTES_PER_SALT_BUCKET + 1
    return candidate_docs, stage(
        _verify_candidates(
            candidate_pairs, candidate_docs, items, n_salt_buckets, config
        )
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _minhash_items(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Compute each item's size partition ``width`` and MinHash ``keys``, dropping wordless items.

    Each key is a MinHash value plus the width, so it only matches windows of the same partition.
    """

    def compute_signatures(texts: pa.Array) -> dict:
        shingles = config.shingles(texts)
        hashes = shingles.hashes()
        sizes = [
            len(np.unique(item_hashes))
            for item_hashes in np.split(hashes, shingles.bounds[1:-1])
        ]
        widths = np.array([1 << size.bit_length() >> 1 for size in sizes], np.uint64)
        keys = np.zeros((config.n_hashes, len(texts)), np.uint64)
        non_empty = np.flatnonzero(widths)
        for row, values in zip(keys, config.permuted(hashes)):
            row[non_empty] = (
                np.minimum.reduceat(values, shingles.bounds[non_empty])
                + widths[non_empty]
            )
        return {"width": widths, "keys": list(keys.view(np.int64).T)}

    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    items = items.withColumn(
        "item_key", _digest(F.to_json(F.struct("item_id", "text")))
    )
    return with_text_metrics(
        items, "text", compute_signatures, "width long, keys array<long>"
    ).filter("width > 0")


def _with_window_keys(
    df: DataFrame, config: LeakSearchConfig, widths: list[int], bloom: np.ndarray
) -> DataFrame:
    """Add ``keys``: the distinct MinHash keys of the text's windows that pass the Bloom filter."""
    bloom_broadcast = df.sparkSession.sparkContext.broadcast(bloom)

    def compute_window_keys(texts: pa.Array) -> dict:
        shingles = config.shingles(texts)
        # Build each width's windows by merging those of the previous width.
        partitions, bounds = [], shingles.bounds
        for prev_width, width in itertools.pairwise([1, *widths]):
            starts, bounds = split_ranges(bounds, width // prev_width)
            partitions.append((width, starts, offsets_to_parent_indices(bounds)))
        keys_per_text = [set() for _ in range(len(texts))]
        for min_hashes in config.permuted(shingles.hashes()):
            for width, starts, text_indices in partitions:
                min_hashes = np.minimum.reduceat(min_hashes, starts)
                windows, keys = _probe_bloom_filter(
                    min_hashes + width, bloom_broadcast.value
                )
                for text_idx, key in zip(
                    text_indices[windows].tolist(), keys.view(np.int64).tolist()
                ):
                    keys_per_text[text_idx].add(key)
        return {"keys": [sorted(keys) for keys in keys_per_text]}

    return with_text_metrics(df, "text", compute_window_keys, "keys array<long>")


def _build_bloom_filter(item_index: DataFrame, n_keys: int) -> np.ndarray:
    n_bits = min(
        1 << (_FILTER_BITS_PER_KEY * (n_keys + 1)).bit_length(), _MAX_FILTER_BITS
    )

    def compute_bit_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            for probe in _BLOOM_PROBES:
                yield pa.record_batch(
                    [_bloom_bit_indices(keys, probe, n_bits)], ["bit"]
                )

    bits = item_index.select("key").mapInArrow(compute_bit_indices, "bit long")
    bitmasks = bits.groupBy(F.shiftright("bit", 6)).agg(
        F.expr("bit_or(shiftleft(1L, int(bit & 63)))")
    )
    indices, masks = (column.to_numpy() for column in bitmasks.toArrow().columns)
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[indices] = masks
    return bloom


def _bloom_bit_indices(keys: np.ndarray, probe: np.uint64, n_bits: int) -> np.ndarray:
    return (keys * probe >> 65 - n_bits.bit_length()).view(np.int64)


def _probe_bloom_filter(
    keys: np.ndarray, bloom: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the keys that pass the Bloom filter."""
    indices = np.arange(len(keys))
    for probe in _BLOOM_PROBES:
        bits = _bloom_bit_indices(keys, probe, 64 * len(bloom))
        hits = np.flatnonzero(bloom[bits >> 6] >> (bits & 63) & 1 == 1)
        indices, keys = indices[hits], keys[hits]
    return indices, keys


def _verify_candidates(
    candidate_pairs: DataFrame,
    docs: DataFrame,
    items: DataFrame,
    n_salt_buckets: int,
    config: LeakSearchConfig,
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, comparing actual shingles, not hashes."""

    def compute_containments(texts: pa.Array, item_texts: pa.Array) -> pa.Array:
        containments = []
        for start, end in iter_chunk_ranges(texts, _BYTES_PER_SALT_BUCKET):
            item_lists = item_texts[start:end]
            doc_shingles, item_shingles = config.shingles(
                texts[start:end]
            ), config.shingles(item_lists.flatten())
            item_ranges = itertools.pairwise(
                counts_to_offsets(item_lists.value_lengths().to_numpy())
            )
            for doc_idx, (item_start, item_end) in enumerate(item_ranges):
                item_sets = [
                    set(item_shingles.of_text(item_idx))
                    for item_idx in range(item_start, item_end)
                ]
                overlap = (
                    set().union(*item_sets).intersection(doc_shingles.of_text(doc_idx))
                )
                containments.append(
                    [len(item_set & overlap) / len(item_set) for item_set in item_sets]
                )
        return pa.array(containments, pa.list_(pa.float64()))

    candidate_items = (
        join_lookup(
            candidate_pairs, items.select("item_key", "item_id", "text"), ["item_key"]
        )
        .groupBy("text_key", F.pmod(F.xxhash64("item_key"), F.lit(n_salt_buckets)))
        .agg(F.collect_list(F.struct("item_id", "text")).alias("wanted"))
    )
    texts = docs.select("text_key", "text").distinct()
    containment_udf = F.arrow_udf(
        compute_containments, "array<double>"
    ).asNondeterministic()
    scored = candidate_items.join(hint_shuffle_join(texts), "text_key").select(
        "text_key",
        F.col("wanted.item_id"),
        containment_udf(sanitize_text("text"), F.col("wanted.text")).alias(
            "containment"
        ),
    )
    pairs = scored.select("text_key", F.inline(F.arrays_zip("item_id", "containment")))
    return pairs.filter(F.col("containment") >= config.threshold)
