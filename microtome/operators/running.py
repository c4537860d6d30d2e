"""Running totals within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microtome.workspace import checkpoint


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and minima along ``order_by``, and each sum's group total as ``<name>_total``.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned,
    each partition is scanned independently, and the other partitions' contributions are joined from
    a small broadcast table. ``order_by`` must be unique within a group; group keys and summed
    values must not be null.
    """
    minima = minima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(minima, F.min)
    partition_keys = [*group_by, "_slice"]
    # Range boundaries are sampled, so checkpoint to keep them stable across both uses below.
    partitioned = checkpoint(
        df.withColumns({**sums, **minima})
        .repartitionByRange(*group_by, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )

    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    group_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_aggs = partitioned.groupBy(*partition_keys).agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )
    # Only a partition's first and last group can span partitions: at most two rows per partition.
    carryover = partial_aggs.select(
        *partition_keys,
        *[
            func(name).over(preceding_frame).alias(f"_before_{name}")
            for name, func in agg_funcs.items()
        ],
        *[F.sum(name).over(group_frame).alias(f"_all_{name}") for name in sums],
        F.count("*").over(group_frame).alias("_n_slices"),
    ).filter("_n_slices > 1")

    partition_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_frame = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partition_frame = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    results = {
        name: F.least(F.min(name).over(running_frame), f"_before_{name}")
        for name in minima
    }
    for name in sums:
        results[name] = F.sum(name).over(running_frame) + F.coalesce(
            f"_before_{name}", F.lit(0)
        )
        results[f"{name}_total"] = F.coalesce(
            f"_all_{name}", F.sum(name).over(partition_frame)
        )
    return partitioned.join(F.broadcast(carryover), partition_keys, "left").select(
        *[name for name in df.columns if name not in results],
        *[result.alias(name) for name, result in results.items()],
    )
