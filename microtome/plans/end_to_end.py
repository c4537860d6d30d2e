"""End-to-end pipeline: ingest annotations, extract features, tune a classifier, build heatmaps."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.functions.geometry import PATCH, Scale
from microtome.functions.vectors import sigmoid
from microtome.operators.annotations import CENTER_KEY, store_labels
from microtome.operators.classifier import Classifier, fit
from microtome.operators.features import as_arrays, feature_table, write_features
from microtome.operators.grids import CELL_KEY, grid_cells
from microtome.operators.manifest import filter_listed_slides
from microtome.operators.networks import Network, make_feature_step
from microtome.operators.slide_sets import Slides
from microtome.operators.steps import Step, compute_step_signature
from microtome.operators.tuning import search, training_set
from microtome.plans.inputs import (
    resolve_slides,
    load_lab_network,
    get_scorable_segments,
)
from microtome.sources.documents import Document, write_report
from microtome.sources.lab import read_input
from microtome.sources.rows import create_small_df
from microtome.sources.signatures import signature
from microtome.sources.table import Table
from microtome.workspace import checkpoint, resolve_output_folder, run_concurrently

_RESULT = "segment_id bigint, i int, j int, x_center int, y_center int, n_patches bigint, z double"


def slides_to_heatmaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slides: Slides | None = None,
    network: Network | None = None,
    patch_size: int = PATCH,
    zoom_level: int = 0,
) -> DataFrame:
    """Train a classifier on the annotated slides and build a heatmap for each requested segment.

    The stages commit, in order: ``labels`` and ``quarantine``; ``features`` and ``cell_features``
    (in one pass over the pixels); ``trials`` and ``model``; ``predictions`` and ``heatmaps``.
    Reruns skip stages whose inputs are unchanged.

    Returns one row per heatmap cell, with the tumour probability in ``z`` and the training set
    size in ``n_patches``. If the training set lacks either class, no model can be trained and the
    result is empty.
    """
    folder = resolve_output_folder(spark, "slides_to_heatmaps", out_dir)
    slides = resolve_slides(spark, data_dir, slides, folder).at(
        Scale(patch_size, zoom_level)
    )
    network = network or load_lab_network(spark, data_dir)
    lines = read_input(spark, data_dir, "coord_lines")
    feature_step = make_feature_step(network)
    segments = get_scorable_segments(spark, data_dir, slides)
    # A run can only be resumed with an explicit out_dir, so skip the input signatures otherwise.
    lines_sig = points_sig = cells_sig = None
    if out_dir:
        lines_sig, pixels_sig = signature(lines), slides.signature()
        network_sig = compute_step_signature(feature_step, patch_size)
        points_sig, cells_sig = (
            signature(x, pixels_sig, network_sig) for x in (lines_sig, segments)
        )
    combined_sig = signature(points_sig, cells_sig)
    heatmaps = Table(
        spark, f"{folder}/heatmaps", cluster_by=CELL_KEY, made_from=combined_sig
    )
    if heatmaps.exists():
        return heatmaps.read()

    points = filter_listed_slides(
        _load_labels(lines, folder, lines_sig), slides.listing
    )
    cells = grid_cells(segments, slides.scale.pitch, carried=["pid", "n_x", "n_y"])
    features = feature_table(
        spark, f"{folder}/features", network, patch_size, points_sig
    )
    cell_features = feature_table(
        spark, f"{folder}/cell_features", network, patch_size, cells_sig
    )
    _materialize_feature_tables(
        {features: points, cell_features: cells}, slides, feature_step
    )

    model_report = _train_and_save_model(features, slides.scale, folder)
    if model_report["location"] is None:
        return heatmaps.overwrite(create_small_df(spark, [], _RESULT)).read()
    predictions = Table(spark, f"{folder}/predictions", made_from=combined_sig)
    if not predictions.exists():
        probability = sigmoid(Classifier.load(spark, model_report["location"]).margin())
        predictions.overwrite(
            as_arrays(cell_features.read())
            .withColumn("p", probability)
            .drop("features")
        )
    heatmap_cells = predictions.read().filter("i < n_x - 1 AND j < n_y - 1")
    n_patches = F.lit(model_report["n_patches"]).cast("long").alias("n_patches")
    columns = *CELL_KEY, "x_center", "y_center", n_patches, F.col("p").alias("z")
    return heatmaps.overwrite(heatmap_cells.select(*columns)).read()


def _load_labels(lines: DataFrame, folder: str, made_from: str | None) -> DataFrame:
    labels = Table(lines.sparkSession, f"{folder}/labels", made_from=made_from)
    quarantine = Table(lines.sparkSession, f"{folder}/quarantine", made_from=made_from)
    if not (labels.exists() and quarantine.exists()):
        store_labels(lines, labels, quarantine)
    return labels.read().select("line_id", *CENTER_KEY, "label")


def _materialize_feature_tables(
    points_by_table: Mapping[Table, DataFrame], slides: Slides, feature_step: Step
) -> None:
    """Write the feature tables that do not exist yet, extracting all their patches in one pass."""
    missing = {
        table: points for table, points in points_by_table.items() if not table.exists()
    }
    if not missing:
        return
    tagged_points = (
        points.withColumn("_table", F.lit(index))
        for index, points in enumerate(missing.values())
    )
    all_points = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_points
    )
    all_features = checkpoint(slides.map_patches(all_points, feature_step))

    def write_table(index: int, table: Table) -> None:
        table_features = all_features.filter(F.col("_table") == index).select(
            *missing[table].columns, "features"
        )
        write_features(table_features, table_features.count(), table, slides.scale)

    run_concurrently(
        all_features.sparkSession,
        [functools.partial(write_table, *args) for args in enumerate(missing)],
    )


def _train_and_save_model(features: Table, scale: Scale, folder: str) -> dict:
    """Train and save a model unless its report is up to date, and return the report.

    The report holds the patch counts and the model's location, which is None if a class is missing.
    """
    spark = features.spark
    report = Document(spark, f"{folder}/reports/model").read()
    if report and report.get("made_from") == features.made_from:
        return report
    with training_set(features.read()) as train_set:
        report = {
            "n_patches": train_set.n_examples,
            "n_tumor": train_set.n_tumor,
            "location": None,
        }
        if train_set.has_both_classes:
            best_params = search(
                train_set.rows,
                Table(spark, f"{folder}/trials"),
                at_once=train_set.at_once,
            )
            model = Classifier.from_model(fit(train_set.rows, best_params), scale)
            report["location"] = model.save(spark, f"{folder}/model")
    write_report(spark, folder, "model", **report, made_from=features.made_from)
    return report
