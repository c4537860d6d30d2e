"""Tests that SimHash bucketing and tiling bound comparisons without missing near-duplicates."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from microtome.llm.simhash import plan_buckets, build_tile_pairs


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("n_fingerprints", [0, 10**4, 10**6, 10**9, 10**11])
def test_bucket_size_is_bounded_and_near_duplicates_share_a_bucket(n_fingerprints):
    masks, n_buckets = plan_buckets(n_fingerprints, 4, 16384)
    assert len(masks) * n_fingerprints / n_buckets <= 35 * 16384
    bits = np.uint64(1) << np.array(
        list(itertools.combinations(range(64), 4)), np.uint64
    )
    differences = np.bitwise_or.reduce(bits, axis=1)
    assert np.any([differences & np.uint64(mask) == 0 for mask in masks], axis=0).all()


def test_tile_size_is_bounded_and_distant_pairs_are_pruned(spark):
    bucketed = spark.range(20_000).selectExpr(
        "0L AS sector", "xxhash64(id) AS fingerprint"
    )
    bit_counts = F.transform(
        "tiles", lambda tile: F.transform(tile, lambda value: F.bit_count(value))
    )
    pairs = [
        row[0]
        for row in build_tile_pairs(bucketed, 4, 500, 8).select(bit_counts).collect()
    ]
    assert max(len(tile) for pair in pairs for tile in pair) < 600
    assert all(min(pair[-1]) - max(pair[0]) <= 4 for pair in pairs)
    assert len(pairs) < 0.7 * 40 * 41 / 2
