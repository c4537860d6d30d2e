"""Approximate k-nearest-neighbour search over feature vectors, excluding same-slide matches.

A two-level k-means index clusters all vectors into groups, and each group into cells of a few
hundred vectors. A query first searches its home cell: the nearest one with enough vectors from
other slides. Those distances determine its search radius (``reach``), and it then probes every
other cell whose boundary lies within that radius. Unstructured data is therefore searched widely,
up to an exact search, while a query in a tight cluster needs few comparisons at any table size.

The number of candidate cells grows with the table, so a query is not shuffled to each cell. It is
sent once per candidate group with a bitmask of the cells to probe, and each returns k neighbours.
"""

import functools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microtome.functions.batches import to_blobs, to_images, to_matrix
from microtome.functions.draws import seeded_uniform
from microtome.functions.geometry import ceil_div
from microtome.operators.grouping import get_latest_records, top
from microtome.operators.joins import join_lookup
from microtome.operators.meetings import (
    cogroup_apply,
    cogroup_apply_bulk,
    cogroup_apply_sharded,
    iter_row_slices,
)
from microtome.workspace import checkpoint, checkpoint_with_metrics, stage

_CELL_ROWS = 256
_KMEANS_PASSES = 2
# Search radius as a fraction of the current k-th neighbour distance. 1.0 would make the search
# exact, but only a small component of the offset to a neighbour is normal to any one boundary.
_REACH = 0.42

_VECTOR = "vector_id bigint, slide bigint, features array<float>"
_PLACED = f"{_VECTOR}, cell bigint"
_PROBE = f"{_PLACED}, home bigint, reach double"
_VISIT = f"{_PLACED}, slots binary"
_FOUND = "neighbor_ids array<bigint>, distances array<double>"


def find_cross_slide_neighbors(vectors: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """Return approximate neighbours as (vector_id, place, neighbor_id, distance), with high recall."""
    root_cell = F.lit(0).cast("long").alias("cell")
    queries = vectors.select(
        "vector_id", F.xxhash64("pid").alias("slide"), "features", root_cell
    )
    members, metrics = checkpoint_with_metrics(
        _drop_excess_duplicates(queries, k), n=F.count("*")
    )
    members, groups = _split_cells(
        members, math.isqrt(metrics["n"] * _CELL_ROWS) + 1, seed
    )
    members, cells = _split_cells(members, _CELL_ROWS, seed)

    def route(
        rows: DataFrame, parts: DataFrame, route_func: Callable, schema: str
    ) -> DataFrame:
        return cogroup_apply(
            rows, parts, "cell", functools.partial(route_func, k=k), schema
        )

    routed = route(
        route(queries, groups, _route_to_home_subcell, _PLACED),
        cells,
        _route_to_home_subcell,
        _PLACED,
    )
    search_func, schema = (
        functools.partial(_search_home_cell, k=k),
        f"{_PROBE}, {_FOUND}",
    )
    home_results = stage(
        cogroup_apply_sharded(routed, members, "cell", search_func, schema, "vector_id")
    )

    # A very large cell is searched in shards, each with its own radius. Keep the smallest.
    probes = get_latest_records(
        home_results.drop("neighbor_ids", "distances"), ["vector_id"], [-F.col("reach")]
    )
    probes = route(
        probes.withColumn("cell", root_cell),
        groups,
        _route_to_candidate_subcells,
        _PROBE,
    )
    visits = route(probes, cells, _add_candidate_slots, _VISIT)
    search_func, schema = (
        functools.partial(_search_candidate_slots, k=k),
        f"vector_id bigint, {_FOUND}",
    )
    probe_results = cogroup_apply_bulk(
        visits,
        _assign_cell_slots(members, cells),
        "cell",
        search_func,
        schema,
        "vector_id",
    )

    neighbor = F.inline(F.arrays_zip("neighbor_ids", "distances")).alias(
        "neighbor_id", "distance"
    )
    candidates = probe_results.union(
        home_results.select(*probe_results.columns)
    ).select("vector_id", neighbor)
    nearest = top(candidates, ["vector_id"], ["distance", "neighbor_id"], k)
    return nearest.select("vector_id", "place", "neighbor_id", "distance")


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Limit identical vectors to the first k per slide and 2k overall; the rest cannot be neighbours."""
    hashed = vectors.withColumn("_hash", F.xxhash64("features"))
    per_slide = top(hashed, ["_hash", "features", "slide"], ["vector_id"], k)
    return top(per_slide, ["_hash", "features"], ["vector_id"], 2 * k).select(
        *vectors.columns
    )


def _split_cells(
    members: DataFrame, rows_per_subcell: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split all cells into subcells in parallel by running k-means on each cell's full contents.

    Returns the vectors with their subcell as the new ``cell``, and a table of each parent cell's
    subcells (``part``) with their centroid, size and most frequent slide.
    """

    def assign_subcells(centroids: DataFrame) -> DataFrame:
        return cogroup_apply(
            members,
            centroids,
            "cell",
            _assign_nearest_subcell,
            f"{_PLACED}, part bigint",
        )

    def compute_centroids(assigned: DataFrame, centroid_expr: Column) -> DataFrame:
        return checkpoint(
            assigned.groupBy("cell", "part").agg(centroid_expr.alias("features"))
        )

    subcell_counts = members.groupBy("cell").agg(
        ceil_div(F.count("*"), rows_per_subcell).alias("n_parts")
    )
    random_subcell = F.xxhash64(
        "cell", F.floor(seeded_uniform(seed, "vector_id", "cell") * F.col("n_parts"))
    )
    initial_assignments = join_lookup(members, subcell_counts, ["cell"]).withColumn(
        "part", random_subcell
    )
    centroids = compute_centroids(
        initial_assignments, F.min_by("features", seeded_uniform(seed + 1, "vector_id"))
    )
    mean = vector_to_array(Summarizer.mean(array_to_vector("features")), "float32")
    for _ in range(_KMEANS_PASSES):
        centroids = compute_centroids(assign_subcells(centroids), mean)

    assigned = checkpoint(
        assign_subcells(centroids).drop("cell").withColumnRenamed("part", "cell")
    )
    slide_counts = assigned.groupBy(F.col("cell").alias("part"), "slide").count()
    sizes = slide_counts.groupBy("part").agg(
        F.sum("count").alias("size"),
        F.max_by("slide", F.struct("count", "slide")).alias("main_slide"),
        F.max("count").alias("main_size"),
    )
    return assigned, checkpoint(centroids.join(sizes, "part"))


def _assign_cell_slots(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Set ``cell`` to each member's group, and add its cell's index within that group as ``slot``."""
    slot = F.row_number().over(Window.partitionBy("cell").orderBy("part")) - 1
    slots = checkpoint(cells.select("part", "cell", slot.alias("slot")))
    return join_lookup(members.withColumnRenamed("cell", "part"), slots, ["part"]).drop(
        "part"
    )


def _assign_nearest_subcell(vectors: pa.Table, parts: pa.Table) -> pa.Table:
    parts = parts.sort_by("part")
    nearest = _squared_distances(vectors, parts).argmin(axis=1)
    return vectors.append_column("part", parts["part"].take(nearest))


def _compute_subcell_distances(
    queries: pa.Table, parts: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances to the subcells and the index of each query's home subcell.

    The distance is infinite if a subcell has no vectors from other slides. The home subcell is the
    nearest one guaranteed to have k such vectors or, failing that, as many as any subcell has.
    """
    size, main_slide, main_size = (
        parts[name].to_numpy() for name in ("size", "main_slide", "main_size")
    )
    is_main_slide = queries["slide"].to_numpy()[:, None] == main_slide
    n_cross_slide = np.where(
        is_main_slide, size - main_size, np.maximum(size - main_size, main_size)
    ).clip(max=k)
    sq_distances = np.where(
        n_cross_slide > 0, _squared_distances(queries, parts), np.inf
    )
    is_eligible = n_cross_slide == n_cross_slide.max(axis=1, keepdims=True)
    return sq_distances, np.where(is_eligible, sq_distances, np.inf).argmin(axis=1)


def _route_to_home_subcell(queries: pa.Table, parts: pa.Table, k: int) -> pa.Table:
    parts = parts.sort_by("part")
    return _replace_cell_column(
        queries, parts["part"].take(_compute_subcell_distances(queries, parts, k)[1])
    )


def _compute_probe_mask(probes: pa.Table, parts: pa.Table, k: int) -> np.ndarray:
    """Return a probes x subcells mask: is the boundary with the home subcell within the search radius?"""
    sq_distances, home_idx = _compute_subcell_distances(probes, parts, k)
    centroid_distances = np.sqrt(_squared_distances(parts.take(home_idx), parts))
    threshold = (
        sq_distances[np.arange(len(home_idx)), home_idx, None]
        + 2 * centroid_distances * np.c_[probes["reach"]]
    )
    return np.isfinite(sq_distances) & (sq_distances <= threshold)


def _route_to_candidate_subcells(probes: pa.Table, parts: pa.Table, k: int) -> pa.Table:
    """Replicate each probe for every subcell within its search radius."""
    parts = parts.sort_by("part")
    probe_idx, subcell_idx = np.nonzero(_compute_probe_mask(probes, parts, k))
    return _replace_cell_column(probes.take(probe_idx), parts["part"].take(subcell_idx))


def _add_candidate_slots(probes: pa.Table, cells: pa.Table, k: int) -> pa.Table:
    """Add a ``slots`` bitmask of the group's cells left to search, dropping probes that have none."""
    cells = cells.sort_by("part")
    is_candidate = _compute_probe_mask(probes, cells, k) & (
        np.c_[probes["home"]] != cells["part"].to_numpy()
    )
    slots = to_blobs(np.packbits(is_candidate, axis=1, bitorder="little"))
    visits = probes.drop_columns(["home", "reach"]).append_column("slots", slots)
    return visits.filter(is_candidate.any(axis=1))


def _replace_cell_column(rows: pa.Table, cells: pa.ChunkedArray) -> pa.Table:
    return rows.set_column(rows.column_names.index("cell"), "cell", cells)


def _search_home_cell(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Add the nearest members and the search radius, which is unbounded if fewer than k are found."""
    ids, distances, kth_distance = _find_k_nearest(queries, members, k)
    search_radius = np.minimum(_REACH * kth_distance, np.finfo(np.float32).max)
    new_columns = {
        "home": queries["cell"],
        "reach": search_radius,
        **_to_neighbor_lists(ids, distances),
    }
    return pa.table(dict(zip(queries.column_names, queries.columns)) | new_columns)


def _search_candidate_slots(visits: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return each query's k nearest members across the group's cells set in its ``slots`` bitmask."""
    visits = visits.combine_chunks()
    members = members.sort_by("slot")
    bitmasks = to_images(
        visits["slots"].combine_chunks(), (len(visits["slots"][0].as_py()),)
    )
    ids = np.zeros((len(visits), k), np.int64)
    distances = np.full((len(visits), k), np.inf)
    cells = np.unique(members["slot"].to_numpy(), return_index=True, return_counts=True)
    for slot, offset, count in zip(*cells):
        query_idx = np.flatnonzero(bitmasks[:, slot // 8] >> slot % 8 & 1)
        for row_slice in iter_row_slices(len(query_idx), count):
            rows = query_idx[row_slice]
            new_ids, new_distances, _ = _find_k_nearest(
                visits.take(rows), members.slice(offset, count), k
            )
            merged = np.hstack([ids[rows], new_ids]), np.hstack(
                [distances[rows], new_distances]
            )
            top_k_idx = np.lexsort(merged)[:, :k]
            ids[rows], distances[rows] = (
                np.take_along_axis(values, top_k_idx, axis=1) for values in merged
            )
    return pa.table(
        {"vector_id": visits["vector_id"], **_to_neighbor_lists(ids, distances)}
    )


def _find_k_nearest(
    queries: pa.Table, members: pa.Table, k: int
) -> tuple[np.ndarray, ...]:
    """Return ids and distances of each query's k nearest cross-slide members, and the k-th distance.

    If there are fewer than k, the distances are padded with infinity.
    """
    members = members.sort_by("vector_id")
    sq_distances = _squared_distances(queries, members)
    sq_distances[
        queries["slide"].to_numpy()[:, None] == members["slide"].to_numpy()
    ] = np.inf
    sq_distances = np.pad(sq_distances, ((0, 0), (0, k)), constant_values=np.inf)
    top_k_idx = sq_distances.argpartition(k - 1, axis=1)[:, :k]
    top_k_sq_distances = np.take_along_axis(sq_distances, top_k_idx, axis=1)
    is_valid = np.isfinite(top_k_sq_distances)
    query_idx = np.nonzero(is_valid)[0]
    member_idx = top_k_idx[is_valid]
    # Recompute the returned distances directly to avoid the matrix product's cancellation error.
    diffs = (
        to_matrix(queries["features"])[query_idx]
        - to_matrix(members["features"])[member_idx]
    )
    ids = np.zeros(top_k_idx.shape, np.int64)
    distances = np.full(top_k_idx.shape, np.inf)
    ids[is_valid] = members["vector_id"].to_numpy()[member_idx]
    distances[is_valid] = np.linalg.norm(diffs, axis=1)
    return ids, distances, np.sqrt(top_k_sq_distances[:, -1])


def _to_neighbor_lists(ids: np.ndarray, distances: np.ndarray) -> dict[str, pa.Array]:
    is_valid = np.isfinite(distances)
    offsets = np.cumulative_sum(
        is_valid.sum(axis=1), dtype=np.int32, include_initial=True
    )
    return {
        "neighbor_ids": pa.ListArray.from_arrays(offsets, ids[is_valid]),
        "distances": pa.ListArray.from_arrays(offsets, distances[is_valid]),
    }


def _squared_distances(rows: pa.Table, others: pa.Table) -> np.ndarray:
    a = to_matrix(rows["features"])
    b = to_matrix(others["features"])
    return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T).clip(
        min=0
    )
