"""Jobs for unsupervised analysis of the stored patches: clustering, PCA and similarity search."""

from pyspark.sql import DataFrame, SparkSession

from microtome.operators.features import ARCHIVE_WIDTH, filter_valid_vectors
from microtome.operators.neighbors import find_cross_slide_neighbors
from microtome.operators.patterns import (
    assign_clusters,
    describe_clusters,
    fit_pca,
    add_centroid_distance,
)
from microtome.sources.documents import Document
from microtome.sources.lab import read_input
from microtome.sources.table import Table
from microtome.workspace import resolve_output_folder


def patch_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 8
) -> DataFrame:
    """Cluster the stored patches into ``k`` tissue patterns using k-means.

    Returns each vector's cluster and its distance to the centroid. Writes each cluster's centroid,
    size and tumour fraction to the ``clusters`` table.
    """
    folder = resolve_output_folder(spark, "patch_clusters", out_dir)
    clustered = assign_clusters(_read_vectors(spark, data_dir), k)
    cluster_stats = (
        Table(spark, f"{folder}/clusters")
        .overwrite(describe_clusters(clustered))
        .read()
    )
    return add_centroid_distance(clustered, cluster_stats).select(
        "vector_id", "pid", "cluster", "distance"
    )


def patch_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project the stored patches onto their first two principal components for plotting.

    Saves the mean, the components and their explained variance ratios as ``projection``.
    """
    folder = resolve_output_folder(spark, "patch_components", out_dir)
    vectors = _read_vectors(spark, data_dir)
    projection = fit_pca(vectors, ARCHIVE_WIDTH, 2)
    Document(spark, f"{folder}/projection").write(projection._asdict())
    return projection.apply(vectors).select("vector_id", "label", "pc1", "pc2")


def similar_patches(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each patch's ``k`` nearest neighbours on other slides.

    The search is approximate, with recall above 90 percent. The returned distances are exact.
    """
    return find_cross_slide_neighbors(_read_vectors(spark, data_dir), k)


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(read_input(spark, data_dir, "patch_vectors"))
