"""Distributed connected-component labelling of grid cells, for components of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from microtome.functions.geometry import floor_div
from microtome.operators.joins import join_lookup, hint_shuffle_join
from microtome.workspace import checkpoint, stage

# Only forward neighbour offsets are listed, so each adjacent pair is visited once.
FOUR_CONNECTIVITY = ((0, 1), (1, 0))
EIGHT_CONNECTIVITY = (*FOUR_CONNECTIVITY, (1, -1), (1, 1))

_STRIDE = 1 << 32

NeighbourOffsets = tuple[tuple[int, int], ...]


def label_components(
    cells: DataFrame,
    group_key: str,
    axes: tuple[str, str],
    connectivity: NeighbourOffsets,
    block: int = 512,
) -> DataFrame:
    """Add a ``component`` id that orders each group's components by their first cell.

    Cells must be distinct; their order is defined by ``axes``. Each grid block is labelled in a
    single task, and only fragments connected across block borders need the distributed merge.
    """
    major, minor = axes
    schema = StructType(list(cells.schema)).add("fragment", LongType())
    labelled_df = checkpoint(
        cells.withColumns(
            {"_a": floor_div(major, block), "_b": floor_div(minor, block)}
        )
        .groupBy(group_key, "_a", "_b")
        .applyInArrow(lambda table: _label_block(table, axes, connectivity), schema)
    )
    edges = _find_border_edges(labelled_df, group_key, axes, connectivity, block)
    roots_df = _merge_fragments(edges, group_key).withColumnRenamed("child", "fragment")
    joined_df = join_lookup(labelled_df, roots_df, [group_key, "fragment"], "left")
    return joined_df.select(
        *cells.columns, F.coalesce("parent", "fragment").alias("component")
    )


def _label_block(
    table: pa.Table, axes: tuple[str, str], connectivity: NeighbourOffsets
) -> pa.Table:
    """Label a block with vectorised union-find: link roots to smaller ones, then compress paths."""
    table = table.drop_columns(["_a", "_b"]).sort_by(
        [(axis, "ascending") for axis in axes]
    )
    major, minor = (table[axis].to_numpy().astype(np.int64) for axis in axes)
    cell_ids = major * _STRIDE + minor
    neighbour_ids = np.concatenate(
        [cell_ids + a * _STRIDE + b for a, b in connectivity]
    )
    positions = np.searchsorted(cell_ids, neighbour_ids).clip(max=len(cell_ids) - 1)
    matches = np.flatnonzero(cell_ids[positions] == neighbour_ids)
    edges = np.stack([matches % len(cell_ids), positions[matches]])

    root = np.arange(len(cell_ids))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return table.append_column("fragment", pa.array(cell_ids[root]))


def _find_border_edges(
    labelled_df: DataFrame,
    group_key: str,
    axes: tuple[str, str],
    connectivity: NeighbourOffsets,
    block: int,
) -> DataFrame:
    on_border = [F.pmod(axis, F.lit(block)).isin(0, block - 1) for axis in axes]
    cell_id = F.col(axes[0]).cast("long") * _STRIDE + F.col(axes[1])
    border_df = labelled_df.filter(on_border[0] | on_border[1])
    neighbour_id = F.explode(
        F.array(*[cell_id + (a * _STRIDE + b) for a, b in connectivity])
    )
    src_df = border_df.select(
        group_key, neighbour_id.alias("cell"), F.col("fragment").alias("one")
    )
    dst_df = border_df.select(
        group_key, cell_id.alias("cell"), F.col("fragment").alias("other")
    )
    return _normalize_edges(
        src_df.join(hint_shuffle_join(dst_df), [group_key, "cell"]),
        group_key,
        "one",
        "other",
    )


def _merge_fragments(edges: DataFrame, group_key: str) -> DataFrame:
    """Rewrite edges until each fragment points directly to the smallest one in its component.

    Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The iteration count is logarithmic in the chain length.
    """
    while not _has_converged(edges := stage(edges), group_key):
        symmetric_edges = edges.union(edges.select(group_key, "parent", "child"))
        large_star_df = _with_min_neighbour(symmetric_edges, group_key).filter(
            "parent > child"
        )
        small_star_df = _with_min_neighbour(
            _normalize_edges(large_star_df, group_key, "parent", "least"), group_key
        )
        endpoints_df = small_star_df.withColumn(
            "end", F.explode(F.array("child", "parent"))
        )
        edges = _normalize_edges(endpoints_df, group_key, "end", "least")
    return edges


def _normalize_edges(edges: DataFrame, group_key: str, src: str, dst: str) -> DataFrame:
    child = F.greatest(src, dst).alias("child")
    parent = F.least(src, dst).alias("parent")
    return (
        edges.filter(F.col(src) != F.col(dst))
        .select(group_key, child, parent)
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame, group_key: str) -> DataFrame:
    min_neighbour_df = edges.groupBy(group_key, "child").agg(
        F.least("child", F.min("parent")).alias("least")
    )
    return edges.join(hint_shuffle_join(min_neighbour_df), [group_key, "child"])


def _has_converged(edges: DataFrame, group_key: str) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints_df = edges.selectExpr(
        group_key, "stack(2, child, true, parent, false) AS (fragment, is_child)"
    )
    is_unresolved = (F.bool_or("is_child") & (F.count("*") > 1)).alias("tangled")
    return (
        endpoints_df.groupBy(group_key, "fragment")
        .agg(is_unresolved)
        .filter("tangled")
        .isEmpty()
    )
