"""Tests that jump hashing moves minimal rows and slots are contiguous without a full shard sort."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from microtome.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tests.llm import brute_force
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize("n_shards", [1, 2, 40, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(n_shards):
    keys = [
        0,
        1,
        2**64 - 1,
        *np.random.default_rng(0).integers(0, 2**64, 500, np.uint64).tolist(),
    ]
    actual = jump_hash(np.array(keys, np.uint64), n_shards)
    assert actual.tolist() == [
        brute_force.jump_consistent_hash(key, n_shards) for key in keys
    ]


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moved = find_moved_rows(spark.range(100_000), 40, 50, key="id").toPandas()
    assert len(moved) == pytest.approx(100_000 * 10 / 50, rel=0.03)
    assert set(moved.grown_shard) == set(range(40, 50))
    assert moved.shard.value_counts().between(400, 600).all()


def assert_contiguous_slots(sharded):
    for _, slots in sharded.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_slots_are_independent_of_partitioning_and_separate_duplicates(
    spark, as_if_large
):
    df = spark.range(9000).selectExpr("id DIV 3 AS doc_id", "id % 2 AS content")
    sharded = assign_shards(df, 3, block_rows=200)
    assert_rows_equal(sharded, assign_shards(df.repartition(7), 3, block_rows=200))
    sharded_pdf = sharded.toPandas()
    assert sharded_pdf.set_index(["shard", "slot"]).index.is_monotonic_increasing
    assert_contiguous_slots(sharded_pdf)
    assert (np.diff(sharded_pdf.doc_id) == 0).mean() < 0.03


def test_shuffles_once_into_block_sized_partitions(spark, capsys):
    sharded = assign_shards(spark.range(6000), 4, key="id", block_rows=250)
    sharded.explain("formatted")
    assert len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.M)) == 1
    assert (
        max(n for _, n in sharded.groupBy(F.spark_partition_id()).count().collect())
        < 320
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, as_if_large, hot):
    df = spark.range(20_000).selectExpr(f"IF(id % 2 = 0, {hot}, id) AS doc_id")
    sharded = assign_shards(df, 40, block_rows=100).withColumn(
        "task", F.spark_partition_id()
    )
    sharded = sharded.toPandas()
    assert len(sharded) == 20_000 and sharded.shard.value_counts().max() > 10_000
    assert sharded.task.value_counts().max() < 0.3 * len(sharded)
    assert_contiguous_slots(sharded)


@pytest.mark.parametrize("n_rows", [0, 3000])
def test_manifest_covers_all_rows_in_slot_order(spark, tmp_path, n_rows):
    sharded = assign_shards(spark.range(n_rows), 3, key="id", block_rows=200)
    written_ids = []
    for entry in write_shards(sharded, str(tmp_path)).collect():
        path = tmp_path / "data" / f"shard={entry.shard}" / entry.file_name
        columns = pq.ParquetFile(path).read().to_pydict()
        assert (path.stat().st_size, len(columns["id"])) == (
            entry.size_bytes,
            entry.n_rows,
        )
        assert columns["slot"] == list(range(entry.first_slot, entry.last_slot + 1))
        assert {brute_force.shard(key, 3) for key in columns["id"]} == {entry.shard}
        written_ids += columns["id"]
    assert sorted(written_ids) == list(range(n_rows))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded, str(tmp_path))
