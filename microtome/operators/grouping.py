"""Per-key aggregations that do most of their work map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# About 1500 patches, or half a gigabyte of tiles.
PIXELS_PER_TASK = 128 << 20
_MAX_TASKS = 1 << 16


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus ``aggregates`` over all rows of that key."""
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    agg_cols = [agg.alias(name) for name, agg in aggregates.items()]
    return (
        df.groupBy(*keys).agg(latest, *agg_cols).select(*keys, "_last.*", *aggregates)
    )


def top(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with their 1-based rank in ``place``.

    For ``k`` up to 1000, Spark applies the limit within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def estimate_num_partitions(
    spark: SparkSession, total_work: int = 0, work_per_task: int = 1
) -> int:
    """Estimate the partition count for a stage whose cost is not reflected in its input size.

    The count is rounded up to a multiple of the core count, so that the last wave of tasks leaves
    no cores idle.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return min(
        n_cores * max(1, -(-total_work // (work_per_task * n_cores))), _MAX_TASKS
    )
