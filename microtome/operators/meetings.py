"""Cogroup two DataFrames by key and apply a function to both sides within one task.

The left side is ``rows`` and the right side is ``partners``. A join would materialise every pair.
Here the function receives both sides as Arrow tables and returns only the results it needs, such
as each row's nearest neighbour.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from microtome.functions.geometry import ceil_div, explode_range
from microtome.operators.grouping import estimate_num_partitions
from microtome.operators.joins import join_lookup, is_broadcastable
from microtome.workspace import checkpoint, checkpoint_with_metrics

CogroupFunc = Callable[[pa.Table, pa.Table], pa.Table]

_GROUP_ROWS = 8192
_BULK_ROWS = 1 << 17
_ROWS_PER_TASK = 200_000
_MATRIX_ENTRIES = 1 << 21


def cogroup_apply(
    rows: DataFrame, partners: DataFrame, key: str, work: CogroupFunc, schema: str
) -> DataFrame:
    """Apply ``work`` to each batch of ``rows`` together with all ``partners`` of the same key.

    The number of partners per key must be small. ``partners`` is measured first and broadcast if it
    is small enough, which avoids shuffling ``rows``.
    """
    if not is_broadcastable(partners):
        return _meet(checkpoint(rows), partners, key, work, schema, shard_by=None)
    broadcast_partners = rows.sparkSession.sparkContext.broadcast(
        partners.toArrow().sort_by(key)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partner_keys = broadcast_partners.value[key].to_numpy()
        for batch in batches:
            sorted_batch = pa.table(batch).sort_by(key)
            key_groups = np.unique(
                sorted_batch[key].to_numpy(), return_index=True, return_counts=True
            )
            for key_value, start, count in zip(*key_groups):
                partner_slice = slice(
                    *(
                        np.searchsorted(partner_keys, key_value, side)
                        for side in ("left", "right")
                    )
                )
                result = _apply_in_slices(
                    sorted_batch.slice(start, count),
                    broadcast_partners.value[partner_slice],
                    work,
                    arrow_schema,
                )
                yield from result.to_batches()

    return rows.mapInArrow(apply_to_partition, schema)


def cogroup_apply_sharded(
    rows: DataFrame,
    partners: DataFrame,
    key: str,
    work: CogroupFunc,
    schema: str,
    shard_by: str,
) -> DataFrame:
    """Like ``cogroup_apply``, but for any number of partners: ``work`` gets one shard at a time."""
    return _meet(checkpoint(rows), partners, key, work, schema, shard_by)


def cogroup_apply_bulk(
    rows: DataFrame,
    partners: DataFrame,
    key: str,
    work: CogroupFunc,
    schema: str,
    shard_by: str,
) -> DataFrame:
    """Like ``cogroup_apply_sharded``, for functions that compare a row with only some partners.

    Row buckets and partner shards are much larger, so little data is replicated in the shuffle.
    ``work`` receives them unsliced and should bound its matrix sizes with ``iter_row_slices``.
    """
    return _meet(checkpoint(rows), partners, key, work, schema, shard_by, bulk=True)


def iter_row_slices(n_rows: int, n_partners: int) -> Iterator[slice]:
    """Yield row slices sized to keep each rows-by-partners matrix small."""
    step = max(1, _MATRIX_ENTRIES // n_partners)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _meet(
    rows: DataFrame,
    partners: DataFrame,
    key: str,
    work: CogroupFunc,
    schema: str,
    shard_by: str | None,
    bulk: bool = False,
) -> DataFrame:
    """Cogroup with a shuffle and apply ``work`` to each group.

    To bound group sizes, each key's rows are hashed into buckets (``_lane``) and, if ``shard_by``
    is set, its partners into shards (``_shard``).
    """

    def count_by_key(side_df: DataFrame, count_col: str) -> DataFrame:
        return side_df.groupBy(key).agg(F.count("*").alias(count_col))

    key_counts_df, metrics = checkpoint_with_metrics(
        count_by_key(rows, "_rows").join(count_by_key(partners, "_partners"), key),
        n=F.sum("_rows"),
    )
    n_partitions = estimate_num_partitions(
        rows.sparkSession, metrics["n"] or 0, _ROWS_PER_TASK
    )
    rows_per_group = _BULK_ROWS if bulk else _GROUP_ROWS
    n_buckets = ceil_div("_rows", rows_per_group)
    n_shards = ceil_div("_partners", rows_per_group) if shard_by else F.lit(1)

    def group_by_bucket_and_shard(
        side_df: DataFrame, bucket: Column, shard: Column
    ) -> GroupedData:
        # Both sides may derive from the same table; aliasing avoids ambiguous column references.
        aliased_cols = [F.col(name).alias(name) for name in side_df.columns]
        bucketed_df = join_lookup(side_df, key_counts_df, [key]).select(
            *aliased_cols, bucket.alias("_lane"), shard.alias("_shard")
        )
        return bucketed_df.repartition(n_partitions, key, "_lane", "_shard").groupBy(
            key, "_lane", "_shard"
        )

    def hash_bucket(count: Column, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), count).cast("int")

    left = group_by_bucket_and_shard(
        rows, hash_bucket(n_buckets, *rows.columns), explode_range(n_shards)
    )
    right = group_by_bucket_and_shard(
        partners, explode_range(n_buckets), hash_bucket(n_shards, shard_by or key)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_group(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        left_table = left_table.drop_columns(["_lane", "_shard"])
        if bulk and len(left_table) and len(right_table):
            return work(left_table, right_table).cast(arrow_schema)
        return _apply_in_slices(left_table, right_table, work, arrow_schema)

    return left.cogroup(right).applyInArrow(apply_to_group, schema)


def _apply_in_slices(
    rows: pa.Table, partners: pa.Table, work: CogroupFunc, arrow_schema: pa.Schema
) -> pa.Table:
    """Apply ``work`` to each slice from ``iter_row_slices`` and concatenate the results."""
    if not len(rows) or not len(partners):
        return arrow_schema.empty_table()
    results = [
        work(rows[row_slice], partners)
        for row_slice in iter_row_slices(len(rows), len(partners))
    ]
    return pa.concat_tables(results).cast(arrow_schema)
