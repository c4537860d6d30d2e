"""Jobs that build and maintain feature tables.

An *example* is a row of ``patch_vectors`` with 64 finite features and a label of 0 or 1.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.functions.geometry import PATCH, Scale
from microtome.operators.annotations import CENTER_KEY, store_labels
from microtome.operators.compaction import TARGET_FILE_BYTES, compact
from microtome.operators.features import (
    FeatureStore,
    MergedExperiments,
    as_arrays,
    class_balance,
    examples,
    feature_table,
    profile_features,
    store_features,
    quarantine_invalid_rows,
    with_checksums,
)
from microtome.operators.manifest import filter_listed_slides
from microtome.operators.networks import Network, make_packed_feature_step
from microtome.operators.slide_sets import Slides
from microtome.plans.inputs import resolve_slides, load_lab_network, read_listed_points
from microtome.sources.documents import write_report
from microtome.sources.lab import read_input
from microtome.sources.loads import ingest_delivery, split_into_weekly_loads
from microtome.sources.signatures import signature
from microtome.sources.table import Table, encode_partition_value
from microtome.workspace import resolve_output_folder, run_concurrently


def patch_feature_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    labels_dir: str | None = None,
    slides: Slides | None = None,
    network: Network | None = None,
    patch_size: int = PATCH,
    zoom_level: int = 0,
) -> DataFrame:
    """Build the training table by extracting features for every training point on a listed slide.

    Points are read from the label table at ``labels_dir``, which is built from ``coord_lines`` if
    not given. Overwrites ``features`` with training-ready vectors, compacts it, and lists its data
    files in ``feature_files``. Returns the rows of ``features`` with the features as arrays.
    """
    output_dir = resolve_output_folder(spark, "patch_feature_build", out_dir)
    slides = resolve_slides(spark, data_dir, slides, output_dir).at(
        Scale(patch_size, zoom_level)
    )
    network = network or load_lab_network(spark, data_dir)
    labels = Table(spark, labels_dir or f"{output_dir}/labels")
    if labels_dir is None:
        lines = read_input(spark, data_dir, "coord_lines")
        store_labels(lines, labels, Table(spark, f"{output_dir}/quarantine"))
    points = filter_listed_slides(
        labels.read().drop("list_name", "delivered_at"), slides.listing
    )
    n_patches = points.count()
    write_report(spark, output_dir, "patches_to_process", n_patches=n_patches)
    features = feature_table(spark, f"{output_dir}/features", network, patch_size)
    store_features(points, slides, network, features, n_patches)
    Table(spark, f"{output_dir}/feature_files").overwrite(features.files())
    return as_arrays(features.read())


def pretrained_network_features(
    spark: SparkSession,
    data_dir: str,
    network: Network,
    out_dir: str | None = None,
    slides: Slides | None = None,
) -> DataFrame:
    """Extract and store features for every training patch using a large pretrained image network.

    Without its top layer, such a network outputs on the order of 100,000 values per patch. These
    are written to ``features`` as packed floats; only their count, min and max are returned.
    """
    output_dir = resolve_output_folder(spark, "pretrained_network_features", out_dir)
    slides = resolve_slides(spark, data_dir, slides, output_dir)
    points = read_listed_points(spark, data_dir, slides).select(
        "line_id", *CENTER_KEY, "label"
    )
    table = feature_table(spark, f"{output_dir}/features", network)
    table.overwrite(slides.map_patches(points, make_packed_feature_step(network)))
    return table.read().drop("features")


def patch_feature_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slides: Slides | None = None,
    network: Network | None = None,
) -> DataFrame:
    """Upsert features in weekly loads, extracting only new patches and relabelling existing ones.

    Returns one row per patch with its latest label, the start dates (Mondays) of its first and
    last week, and two checksums of its stored features. Subsequent runs process only the weeks
    that are new or have gained rows.
    """
    output_dir = resolve_output_folder(spark, "patch_feature_upsert", out_dir)
    slides = resolve_slides(spark, data_dir, slides, output_dir)
    store = FeatureStore(
        spark, output_dir, network or load_lab_network(spark, data_dir)
    )
    points = read_listed_points(spark, data_dir, slides)
    store.catch_up(points, split_into_weekly_loads(points, "delivered_at"), slides)
    return with_checksums(store.read())


def experiment_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Merge all experiments into one table with the latest features and label for each patch.

    Only examples are included, and ``n_experiments`` counts the experiments that stored the patch.
    Vectors not seen by a previous run are merged in ``n_loads`` commits, regardless of their ids.
    """
    output_dir = resolve_output_folder(spark, "experiment_merge", out_dir)
    merged = MergedExperiments(spark, output_dir)
    vectors = read_input(spark, data_dir, "patch_vectors")
    tables = merged.patches, merged.members
    for load_name, load_df in ingest_delivery(
        examples(vectors), "vector_id", n_loads, output_dir, *tables
    ):
        merged.merge(load_df, load_name)
    columns = "vector_id", "experiment", "label", "features", "n_experiments"
    return merged.patches.read().select(*CENTER_KEY, *columns)


def feature_table_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean a working copy of the stored vectors in place and return each row's validation result.

    Examples stay in ``vectors``; all other rows move to ``quarantine`` with the first check they
    fail: no_features, wrong_length, bad_value, no_label or bad_label. The copy is rebuilt if the
    stored vectors have changed since the last run.
    """
    output_dir = resolve_output_folder(spark, "feature_table_validation", out_dir)
    vectors = read_input(spark, data_dir, "patch_vectors")
    input_signature = signature(vectors)
    table = Table(spark, f"{output_dir}/vectors", made_from=input_signature)
    quarantine = Table(spark, f"{output_dir}/quarantine", made_from=input_signature)
    quarantine_invalid_rows(table.overwrite(vectors, "copy"), quarantine)
    validated = (
        table.read().withColumn("verdict", F.lit("ok")).unionByName(quarantine.read())
    )
    n_features = F.array_size("features").alias("n_features")
    return validated.select("vector_id", "experiment", n_features, "verdict")


def feature_table_compact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_loads: int = 8,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append new stored vectors to a table partitioned by experiment, then compact it.

    Returns each experiment's row count, value count and id range, and its file counts before and
    after compaction. The ``files`` table lists every remaining file with its size.
    """
    output_dir = resolve_output_folder(spark, "feature_table_compact", out_dir)
    table = Table(spark, f"{output_dir}/vectors", partition_by="experiment")
    vectors = read_input(spark, data_dir, "patch_vectors")
    append_tasks = [
        functools.partial(table.append, load_df, load_name)
        for load_name, load_df in ingest_delivery(
            vectors, "vector_id", n_loads, output_dir, table
        )
    ]
    run_concurrently(spark, append_tasks)
    stats_before = table.files().groupBy("part").agg(F.count("*").alias("files_before"))
    files = Table(spark, f"{output_dir}/files").overwrite(
        compact(table, target_bytes).files()
    )
    files_by_partition = files.read().groupBy("part")
    stats_after = files_by_partition.agg(
        F.count("*").alias("files_after"), F.sum("size_bytes").alias("bytes_after")
    )
    rows_by_experiment = table.read().groupBy(
        "experiment", encode_partition_value(F.col("experiment")).alias("part")
    )
    row_stats = rows_by_experiment.agg(
        F.count("*").alias("n_rows"),
        F.sum(F.coalesce(F.array_size("features"), F.lit(0))).alias("n_values"),
        F.min("vector_id").alias("min_id"),
        F.max("vector_id").alias("max_id"),
    )
    return row_stats.join(stats_before, "part").join(stats_after, "part").drop("part")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of training patches and the fraction labelled as tumour.

    Returns one row per experiment and a total row with scope ``all``. ``ratio`` is rounded to one
    decimal place.
    """
    return class_balance(read_input(spark, data_dir, "patch_vectors"))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored feature by class, to see which ones separate tumour from normal.

    Returns one row per label and feature, with its zero count, mean, sample standard deviation,
    min and max.
    """
    return profile_features(examples(read_input(spark, data_dir, "patch_vectors")))
