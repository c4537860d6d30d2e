"""SimHash near-duplicate detection using an exact, tiled comparison of fingerprints.

Distinct fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared
exhaustively by Hamming distance (XOR and bit count). Pairs whose popcounts differ by more than the
radius cannot contain a match and are never generated.

This pruning saves only a constant fraction of the work, which would still be quadratic in corpus
size. Tiles are therefore built within bounded-size buckets (the ``sector`` column), whose number
scales with the corpus. When split into radius + m bit blocks, two fingerprints within the radius
agree on at least m blocks. Each fingerprint is assigned to one bucket per combination of m blocks,
so every matching pair shares a bucket. At radius 4 this means 5 buckets per fingerprint for up to
200 million fingerprints, 15 for up to 40 billion, and 35 beyond that.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from microtome.llm.frames import (
    with_text_metrics,
    row_hash,
    stash_columns,
    restore_columns,
)
from microtome.llm.graphs import EDGE_SCHEMA, find_component_roots, build_star_edges
from microtome.llm.words import (
    WHITESPACE,
    Words,
    offsets_to_parent_indices,
    build_word_rule,
)
from microtome.operators.grouping import get_latest_records, estimate_num_partitions
from microtome.operators.joins import join_lookup, salted_join, hint_shuffle_join
from microtome.workspace import checkpoint, stage

_WORD_RULE = build_word_rule(WHITESPACE, lower=True)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_FINGERPRINTS_PER_TASK = 1 << 19
# Number of tile rows compared at once, small enough for the XOR results to fit in the CPU cache.
_COMPARISON_BATCH_ROWS = 32
_MATCHING_BLOCK_COUNTS = range(1, 7)


def with_fingerprints(
    docs: DataFrame, *, text: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash computed by bitwise majority vote over shingle hashes.

    Words are split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle
    counts. Tied bits are 0. A text shorter than ``shingle_words`` forms a single shingle, and a
    null or blank text has fingerprint 0. Long texts are never truncated.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        shingles = Words.split(texts, _WORD_RULE).shingles(shingle_words)
        bin_offsets = 256 * offsets_to_parent_indices(shingles.bounds)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BITS_OF_BYTE
            for byte in shingles.hashes().astype("<u8").view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = 2 * np.hstack(bit_counts) > np.diff(shingles.bounds)[:, None]
        return {
            "fingerprint": np.packbits(majority_bits, bitorder="little").view("<i8")
        }

    return with_text_metrics(docs, text, compute_fingerprints, "fingerprint long")


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``radius``. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved, as are rows with null ids; a group with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    texts_df = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    fingerprints_df = stage(
        with_fingerprints(texts_df, shingle_words=shingle_words).drop("text")
    )
    components_df = group_fingerprints(fingerprints_df, radius)
    return components_df.select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per ``near_duplicate_groups`` group.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text and
    then of the other columns, and only one copy of an exact duplicate is kept. Empty input produces
    empty output.
    """
    doc_id = F.col(id_column)
    text_hash = F.xxhash64(text)
    sort_key = F.struct(
        doc_id.isNull().alias("last"), doc_id.alias("id"), text_hash.alias("content")
    )
    texts_df = docs.select(sort_key.alias("id"), F.col(text).alias("text"))
    fingerprints_df = stage(
        with_fingerprints(texts_df, shingle_words=shingle_words).drop("text")
    )
    is_canonical = (F.col("id") == F.col("component_id")).alias("stays")
    counts_df = (
        group_fingerprints(fingerprints_df, radius).groupBy("id", is_canonical).count()
    )
    # Most groups have a single row, so build the lookup table from the duplicates only.
    duplicates_df = counts_df.filter("NOT stays OR count > 1")
    duplicates_df = stage(
        duplicates_df.select(F.col("id").cast("string").alias("key"), "stays")
    )

    keyed_df = stash_columns(docs, key=sort_key.cast("string"))
    deduped_df = join_lookup(keyed_df, duplicates_df.select("key"), ["key"], "anti")
    tied_keys_df = duplicates_df.filter("stays").select("key")
    if not tied_keys_df.isEmpty():
        tied_df = join_lookup(keyed_df, tied_keys_df, ["key"], "semi")
        deduped_df = deduped_df.union(
            get_latest_records(tied_df, ["key"], [row_hash()]).select(
                *deduped_df.columns
            )
        )
    return restore_columns(deduped_df, docs)


def group_fingerprints(
    fingerprints_df: DataFrame,
    radius: int,
    tile_rows: int = 1024,
    bucket_rows: int = 16384,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``id`` and ``fingerprint``.

    Fingerprints are deduplicated first, so exact duplicates add no comparisons. ``tile_rows`` and
    ``bucket_rows`` only affect how the work is partitioned, never the result.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    n_distinct = distinct_df.count()
    masks, n_buckets = plan_buckets(n_distinct, radius, bucket_rows)
    n_tasks = estimate_num_partitions(
        fingerprints_df.sparkSession, n_distinct * len(masks), _FINGERPRINTS_PER_TASK
    )
    pairs_df = build_tile_pairs(
        _assign_buckets(distinct_df, masks, n_buckets), radius, tile_rows, n_tasks
    )
    roots_df = find_component_roots(
        pairs_df.mapInArrow(
            lambda batches: _find_similarity_edges(batches, radius), EDGE_SCHEMA
        )
    )

    labeled_df = distinct_df.join(
        hint_shuffle_join(roots_df), F.col("fingerprint") == F.col("node"), "left"
    )
    labeled_df = stage(
        labeled_df.selectExpr(
            "fingerprint", "id", "coalesce(parent, fingerprint) AS root"
        )
    )
    min_ids_df = labeled_df.groupBy("root").agg(F.min("id").alias("component_id"))
    components_df = salted_join(
        labeled_df.drop("id"), min_ids_df, ["root"], "inner"
    ).drop("root")
    return salted_join(fingerprints_df, components_df, ["fingerprint"], "inner")


def plan_buckets(
    n_fingerprints: int, radius: int, bucket_rows: int
) -> tuple[list[int], int]:
    """Return the bit masks used for bucketing and the number of buckets per mask.

    Any two fingerprints within the radius are equal under at least one mask. Requiring more
    matching blocks allows more buckets but needs more masks, so the count is chosen to minimize
    comparisons.
    """

    def count_buckets(n_matching: int) -> int:
        n_bits = n_matching * (64 // (radius + n_matching))
        return min(n_fingerprints // bucket_rows + 1, 2**n_bits)

    n_matching = min(
        _MATCHING_BLOCK_COUNTS,
        key=lambda m: math.comb(radius + m, m) / count_buckets(m),
    )
    n_blocks = radius + n_matching
    block_masks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    return [
        sum(combo) for combo in itertools.combinations(block_masks, n_matching)
    ], count_buckets(n_matching)


def build_tile_pairs(
    bucketed_df: DataFrame, radius: int, tile_rows: int, n_tasks: int
) -> DataFrame:
    """Build the candidate tile pairs from rows of ``sector`` and ``fingerprint``.

    The ``tiles`` column holds two tiles, or one for a self-comparison. A skewed bucket simply has
    more tiles, and its pairs are distributed across all tasks.
    """
    bucketed_df = bucketed_df.withColumn("population", F.bit_count("fingerprint"))
    popcount_window = Window.partitionBy("sector").orderBy("population")
    radius_window = popcount_window.rangeBetween(Window.unboundedPreceding, radius)
    offsets_df = (
        bucketed_df.groupBy("sector", "population")
        .agg(F.count("*").alias("n"))
        .withColumn("first", F.sum("n").over(popcount_window) - F.col("n"))
        .withColumn("reach", F.sum("n").over(radius_window) - 1)
    )
    tile_id = F.expr(
        f"(first + pmod(xxhash64(fingerprint, sector), n)) div {tile_rows}"
    )
    tiles_df = checkpoint(
        join_lookup(bucketed_df, stage(offsets_df), ["sector", "population"])
        .groupBy("sector", tile_id.alias("tile"))
        .agg(F.collect_list("fingerprint").alias("own"), F.max("reach").alias("reach"))
    )
    candidate_tile_id = F.expr(
        f"explode(sequence(tile, reach div {tile_rows})) AS partner"
    )
    left_df = tiles_df.select("sector", "tile", "own", candidate_tile_id)
    right_df = tiles_df.selectExpr("sector", "tile AS partner", "own AS other")
    pairs_df = left_df.join(hint_shuffle_join(right_df), ["sector", "partner"])
    tile_pair = F.expr("IF(tile = partner, array(own), array(own, other))").alias(
        "tiles"
    )
    return pairs_df.repartition(n_tasks, "sector", "tile", "partner").select(tile_pair)


def _assign_buckets(
    distinct_df: DataFrame, masks: list[int], n_buckets: int
) -> DataFrame:
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    exploded_df = distinct_df.select(
        "fingerprint", F.posexplode(F.lit(signed_masks)).alias("choice", "mask")
    )
    bucket_expr = f"choice * {n_buckets}L + pmod(xxhash64(fingerprint & mask), {n_buckets}) AS sector"
    return exploded_df.selectExpr(bucket_expr, "fingerprint")


def _find_similarity_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges between matching fingerprints, at most one per fingerprint in each tile pair."""
    for batch in batches:
        edge_batches = []
        for tiles in batch["tiles"]:
            left, right = (tiles.values[side].values.to_numpy() for side in (0, -1))
            left_idx, right_idx = np.divmod(
                np.flatnonzero(_hamming_distances(left, right) <= radius), len(right)
            )
            is_distinct = left[left_idx] != right[right_idx]
            edge_batches.append(
                build_star_edges(
                    left[left_idx[is_distinct]], right[right_idx[is_distinct]]
                )
            )
        if edge_batches:
            yield pa.concat_batches(edge_batches)


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    distances = np.empty((len(left), len(right)), np.uint8)
    for start in range(0, len(left), _COMPARISON_BATCH_ROWS):
        row_slice = slice(start, start + _COMPARISON_BATCH_ROWS)
        np.bitwise_count(left[row_slice, None] ^ right, out=distances[row_slice])
    return distances
