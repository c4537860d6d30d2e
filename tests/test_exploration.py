"""Compare clustering, PCA and nearest-neighbor search with NumPy reference results."""

from collections import defaultdict

import numpy as np
import pytest

from microtome.operators import meetings, neighbors
from microtome.plans import exploration
from microtome.sources.documents import Document
from microtome.sources.lab import get_input_path, read_input
from microtome.sources.table import Table
from tests.support.brute_force import InMemoryDataset
from tests.support.compare import assert_rows_equal
from tests.support.labs import at, add_row_ids, write_dataset


def load_valid_vectors(dataset):
    rows = dataset.rows("SELECT * FROM vectors ORDER BY vector_id")
    return rows, np.array([row["features"] for row in rows]).reshape(-1, 64)


def make_vector_dataset(folder, slide_ids, vectors):
    rows = [
        ("study", str(pid), 0, 0, 0, x.tolist(), at())
        for pid, x in zip(slide_ids, vectors)
    ]
    return InMemoryDataset(write_dataset(folder, patch_vectors=add_row_ids(rows)))


def distances(x, centroids):
    squared_distances = (
        (x**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * x @ centroids.T
    )
    return np.sqrt(squared_distances.clip(min=0))


def kmeans_inertia(x, seed):
    distinct = np.unique(x, axis=0)
    centroids = distinct[
        np.random.default_rng(seed).choice(len(distinct), 8, replace=False)
    ]
    for _ in range(25):
        assignments = distances(x, centroids).argmin(axis=1)
        centroids = np.array(
            [x[assignments == k].mean(axis=0) for k in np.unique(assignments)]
        )
    return (distances(x, centroids).min(axis=1) ** 2).sum()


@pytest.mark.parametrize("lab", ["sample", "odd"], indirect=True)
def test_clustering_has_low_inertia_and_is_deterministic(spark, lab, tmp_path):
    clustered = check_clusters(spark, lab, tmp_path)
    assert_rows_equal(exploration.patch_clusters(spark, lab.folder), clustered)


def test_clustering_large_input_finds_rare_cluster_in_any_row_order(spark, tmp_path):
    rng = np.random.default_rng(0)
    x = (
        rng.normal(size=(50_400, 64))
        + 3 * rng.normal(size=(7, 64))[np.arange(50_400) % 7]
    )
    x[:2] += 900
    dataset = make_vector_dataset(tmp_path / "lab", range(len(x)), x)
    clustered = check_clusters(spark, dataset, tmp_path)
    assert min(n for _, n in clustered.groupBy("cluster").count().collect()) == 2
    vectors = read_input(spark, dataset.folder, "patch_vectors")
    vectors.repartition(5).write.parquet(get_input_path(tmp_path, "patch_vectors"))
    reclustered = exploration.patch_clusters(spark, tmp_path).drop("distance")
    assert reclustered.exceptAll(clustered.drop("distance")).isEmpty()


def check_clusters(spark, dataset, output_dir):
    clustered = exploration.patch_clusters(spark, dataset.folder, output_dir)
    (rows, x), result = (
        load_valid_vectors(dataset),
        clustered.orderBy("vector_id").toPandas(),
    )
    assert list(result.vector_id) == [row["vector_id"] for row in rows]
    assert set(result.cluster) == set(range(8))
    centroids = np.array([x[result.cluster == k].mean(axis=0) for k in range(8)])
    assert np.allclose(
        result.distance, np.linalg.norm(x - centroids[result.cluster], axis=1)
    )
    assert (distances(x, centroids).argmin(axis=1) == result.cluster).mean() >= 0.9
    assert (result.distance**2).sum() <= 1.1 * min(
        kmeans_inertia(x, seed) for seed in range(8)
    )
    stored = Table(spark, output_dir / "clusters").read().orderBy("cluster").collect()
    assert np.allclose([row.mean for row in stored], centroids)
    assert [row.n_patches for row in stored] == np.bincount(result.cluster).tolist()
    return clustered


@pytest.mark.parametrize("lab", ["sample", "odd"], indirect=True)
def test_principal_components_match_leading_eigenvectors(spark, lab, tmp_path):
    rows, x = load_valid_vectors(lab)
    variances, eigenvectors = np.linalg.eigh(np.cov(x.T))
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in eigenvectors.T[:-3:-1]
    ]
    expected = [
        {"vector_id": row["vector_id"], "label": row["label"], "pc1": pc1, "pc2": pc2}
        for row, (pc1, pc2) in zip(rows, (x - x.mean(axis=0)) @ np.transpose(axes))
    ]
    assert_rows_equal(
        exploration.patch_components(spark, lab.folder, tmp_path), expected
    )
    projection = Document(spark, f"{tmp_path}/projection").read()
    assert np.allclose(
        projection["variance_shares"], variances[:-3:-1] / variances.sum()
    )


@pytest.mark.parametrize("n", [0, 1, 3])
def test_zero_variance_input(spark, tmp_path, n):
    dataset = make_vector_dataset(tmp_path, range(n), np.ones((n, 64)))
    clustered = exploration.patch_clusters(spark, dataset.folder).collect()
    assert [(row.cluster, row.distance) for row in clustered] == [(0, 0)] * n
    projected = exploration.patch_components(spark, dataset.folder).collect()
    assert [(row.pc1, row.pc2) for row in projected] == [(0, 0)] * n
    check_neighbours(spark, dataset)


def test_fewer_distinct_vectors_than_clusters(spark, tmp_path):
    dataset = make_vector_dataset(
        tmp_path, range(60), np.eye(3, 64)[np.arange(60) % 3] + 1
    )
    clustered = exploration.patch_clusters(spark, dataset.folder).collect()
    assert len({(row.vector_id % 3, row.cluster) for row in clustered}) == 3
    assert {row.distance for row in clustered} == {0}
    check_neighbours(spark, dataset)


def check_neighbours(spark, dataset):
    rows, x = load_valid_vectors(dataset)
    index_by_id = {row["vector_id"]: k for k, row in enumerate(rows)}
    slide_ids = np.array([row["pid"] for row in rows])
    neighbors_by_id, in_top_k = defaultdict(list), []
    for row in sorted(exploration.similar_patches(spark, dataset.folder).collect()):
        neighbors_by_id[row.vector_id].append(row)
    for vector_id, k in index_by_id.items():
        exact_distances = np.where(
            slide_ids != slide_ids[k], np.linalg.norm(x - x[k], axis=1), np.inf
        )
        n_expected, matches = (
            min(5, np.isfinite(exact_distances).sum()),
            neighbors_by_id[vector_id],
        )
        assert [row.place for row in matches] == list(range(1, n_expected + 1))
        assert len({row.neighbor_id for row in matches}) == n_expected
        assert matches == sorted(
            matches, key=lambda row: (row.distance, row.neighbor_id)
        )
        for row in matches:
            assert row.distance == pytest.approx(
                exact_distances[index_by_id[row.neighbor_id]]
            )
            in_top_k.append((exact_distances < row.distance - 1e-9).sum() < 5)
    assert sum(in_top_k) >= 0.93 * len(in_top_k)


def test_neighbor_search_meets_recall_target(spark, lab):
    check_neighbours(spark, lab)


@pytest.mark.parametrize("n_dimensions", [8, 64])
def test_neighbor_search_on_unclustered_data(spark, tmp_path, n_dimensions):
    x = np.random.default_rng(1).normal(size=(3000, 64)) * (
        np.arange(64) < n_dimensions
    )
    check_neighbours(spark, make_vector_dataset(tmp_path, np.arange(3000) % 20, x))


def test_neighbor_search_cost_is_near_linear_for_fixed_cluster_size(spark, monkeypatch):
    pair_counter = spark.sparkContext.accumulator(0)
    original = neighbors._squared_distances

    def counting_distances(queries, candidates):
        pair_counter.add(len(queries) * len(candidates))
        return original(queries, candidates)

    monkeypatch.setattr(neighbors, "_squared_distances", counting_distances)
    costs = []
    features_expr = (
        "transform(sequence(1, 8), k -> float(hash(id DIV 400, k) + hash(id, k) / 50))"
    )
    for n in (2400, 24_000):
        columns = (
            "id AS vector_id",
            "string(id % 20) AS pid",
            f"{features_expr} AS features",
        )
        neighbors.find_cross_slide_neighbors(
            spark.range(n).selectExpr(*columns), 5
        ).toArrow()
        costs.append(pair_counter.value - sum(costs))
    assert costs[1] < 15 * costs[0]


def test_vectors_are_shuffled_once_per_group_not_per_cell(spark, tmp_path, monkeypatch):
    shuffle_row_counts, original = [], meetings._meet

    def counting_wrapper(df, *args, **kwargs):
        shuffle_row_counts.append(df.count())
        return original(df, *args, **kwargs)

    monkeypatch.setattr(meetings, "_meet", counting_wrapper)
    # This yields five groups of about five cells, nearly all within every vector's search radius.
    x = np.random.default_rng(4).normal(size=(6000, 64))
    exploration.similar_patches(
        spark, make_vector_dataset(tmp_path, np.arange(len(x)) % 20, x).folder
    )
    assert len(x) < max(shuffle_row_counts) <= 5 * len(x)


def test_splitting_large_groups_preserves_neighbors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbors, "_CELL_ROWS", 8)
    x = np.random.default_rng(5).normal(size=(1200, 64)) * (np.arange(64) < 8)
    dataset = make_vector_dataset(tmp_path, np.arange(len(x)) % 20, x)
    expected = sorted(exploration.similar_patches(spark, dataset.folder).collect())
    monkeypatch.setattr(meetings, "_BULK_ROWS", 60)
    monkeypatch.setattr(meetings, "_MATRIX_ENTRIES", 200)
    assert (
        sorted(exploration.similar_patches(spark, dataset.folder).collect()) == expected
    )


def test_neighbor_search_with_large_outlier_slide_and_many_duplicates(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(meetings, "_GROUP_ROWS", 40)
    x = np.random.default_rng(2).normal(size=(900, 64))
    x[:300] += 9
    x[300:600] = x[300]
    check_neighbours(
        spark,
        make_vector_dataset(tmp_path, [-1] * 300 + [k % 4 for k in range(600)], x),
    )


@pytest.mark.parametrize("slides", [[0] * 200, [0] * 198 + [1, 2]])
def test_neighbor_search_with_fewer_than_k_candidates(spark, tmp_path, slides):
    x = np.random.default_rng(3).normal(size=(200, 64))
    check_neighbours(spark, make_vector_dataset(tmp_path, slides, x))
