"""Assign rows to shards with jump consistent hashing, and number the rows within each shard.

Follows Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). No range
lookup table is needed, and growing from n to m shards moves only (m - n) / m of the keys, all of
them to the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microtome.llm.frames import row_hash, stash_columns, restore_columns
from microtome.operators.grouping import estimate_num_partitions
from microtome.operators.joins import join_lookup
from microtome.workspace import checkpoint, stage

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
# Past this limit the block size grows instead of the block count, keeping the offsets table small.
_MAX_BLOCKS = 60_000


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key: its last jump target below ``n_shards``."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _MULTIPLIER + 1
        next_shards = (shards[active_indices] + 1.0) * (2.0**31 / ((keys >> 33) + 1))
        in_range = next_shards < n_shards
        keys = keys[in_range]
        active_indices = active_indices[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def compute_shard_id(key: str, n_shards: int) -> Column:
    """Return the jump hash of the key's XXH64 (seed 42). Keys are cast to string, null to empty."""
    if not 0 < n_shards < 2**31:
        raise ValueError(f"cannot make {n_shards} shards")

    def jump_hash_batch(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy().view(np.uint64), n_shards))

    return F.arrow_udf(jump_hash_batch, "int")(
        F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("")))
    )


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``grown_shard`` when shards are added."""
    shard_cols = {
        "shard": compute_shard_id(key, n_shards),
        "grown_shard": compute_shard_id(key, new_n_shards),
    }
    return df.withColumns(shard_cols).filter("shard <> grown_shard")


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    key: str = "doc_id",
    seed: int = 42,
    block_rows: int = 4096,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number within the shard.

    The shard depends only on the key and ``n_shards``. Slots follow a seeded pseudo-random order.
    To avoid sorting a whole shard in one task, shards are split into blocks of about ``block_rows``
    rows, which are numbered independently and offset by the row count of the preceding blocks. A
    single shuffle gives each task a contiguous range of blocks, so the output is ordered by shard
    and slot, and ``write_shards`` produces a small number of large files.

    Rows with the same key, including null, share a shard whether or not they are exact duplicates.
    They get distinct slots that are scattered rather than adjacent. A hot key with more than
    ``block_rows`` rows is split by arrival order into dedicated blocks, which can go to any task.
    Other columns pass through unchanged, even if null or large. Empty input produces empty output.
    """
    # The shard is never null. Marking it non-nullable avoids a null filter that would recompute it.
    shard = F.coalesce(compute_shard_id(key, n_shards), F.lit(0))
    key_hash = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    blocks_df, n_tasks = _assign_blocks(
        stash_columns(df, shard=shard, draw=key_hash), n_shards, block_rows
    )

    block_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - F.col("count")
    offsets_df = checkpoint(
        blocks_df.groupBy("shard", "block").count().withColumn("before", block_offset)
    )

    # The row hash is only needed as a tiebreaker between rows with the same key.
    key_window = Window.partitionBy("task", "shard", "block", "draw")
    block_window = Window.partitionBy("task", "shard", "block")
    row_number = F.row_number().over(
        block_window.orderBy(F.xxhash64("draw", "copy"), "draw", "copy")
    )
    numbered_df = (
        join_lookup(blocks_df, offsets_df.drop("count"), ["shard", "block"])
        .repartitionById(n_tasks, "task")
        .withColumn("content", F.when(F.count("*").over(key_window) > 1, row_hash()))
        .withColumn("copy", F.row_number().over(key_window.orderBy("content")))
        .withColumn("slot", F.col("before") + row_number - 1)
    )
    return restore_columns(numbered_df, df, "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory as Parquet and return its manifest.

    Shard n is written to ``data/shard=n`` without a shuffle, with each file sorted by slot. The
    ``manifest`` table is written last and serves as a completion marker. It lists each file's
    ``shard``, ``file_name``, ``size_bytes``, ``n_rows``, ``first_slot`` and ``last_slot``. Empty
    shards have no files, so empty input produces an empty manifest.
    """
    spark = sharded_df.sparkSession
    data_path = f"{output_dir}/data"
    manifest_path = f"{output_dir}/manifest"
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        data_path
    )
    written_df = spark.read.schema("slot long, shard int").parquet(data_path)
    file_size = F.col("_metadata.file_size").alias("size_bytes")
    file_metadata_df = written_df.select("*", "_metadata.file_name", file_size)
    file_metadata_df.groupBy("shard", "file_name", "size_bytes").agg(
        F.count("*").alias("n_rows"),
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
    ).write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def _assign_blocks(
    df: DataFrame, n_shards: int, block_rows: int
) -> tuple[DataFrame, int]:
    """Add a ``block`` that is stable across recomputation, and the ``task`` that processes it.

    Blocks share a task only if the shards are too small to fill a quarter of a block each.
    """
    key_counts_df = df.groupBy("draw").count()
    n_rows, max_key_count = (
        n or 0 for n in key_counts_df.agg(F.sum("count"), F.max("count")).first()
    )
    n_blocks = min(n_rows // block_rows, _MAX_BLOCKS) // n_shards + 1
    n_tasks = min(
        n_shards * n_blocks,
        estimate_num_partitions(df.sparkSession, 4 * n_rows, block_rows),
    )
    blocks_df = df.withColumn("block", F.pmod("draw", F.lit(n_blocks)))
    if max_key_count > block_rows:
        hot_keys_df = checkpoint(
            key_counts_df.filter(F.col("count") > block_rows).select("draw")
        )
        skewed_df, regular_df = (
            join_lookup(blocks_df, hot_keys_df, ["draw"], how)
            for how in ("semi", "anti")
        )
        salt = F.floor(F.monotonically_increasing_id() / block_rows)
        blocks_df = regular_df.union(
            stage(skewed_df.withColumn("block", F.hash("draw", salt).cast("long")))
        )
    block_index = F.pmod(
        F.col("shard") * n_blocks + F.col("block"), F.lit(n_shards * n_blocks)
    )
    task = F.floor(block_index * n_tasks / (n_shards * n_blocks)).cast("int")
    return blocks_df.withColumn("task", task), n_tasks
