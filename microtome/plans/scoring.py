"""Jobs that apply a saved classifier to segments, whole slides, new files and stored vectors.

A segment is *valid* if it has a slide id and a positive width and height. Its grid has a patch
centre every 299 pixels starting at (x_min, y_min), with i along x and j along y.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from microtome.functions.geometry import HALF_PATCH, PATCH, TILE_BYTES
from microtome.functions.names import format_grid_index, is_in_allowlist
from microtome.operators.annotations import CENTER_KEY
from microtome.operators.classifier import Classifier, with_prediction
from microtome.operators.features import filter_valid_vectors
from microtome.operators.grids import (
    CELL_KEY,
    Segment,
    grid_cells,
    filter_valid_segments,
    with_status,
)
from microtome.operators.heatmaps import build_thumbnail_overlay, build_scored_heatmaps
from microtome.operators.joins import join_lookup
from microtome.operators.networks import Network
from microtome.operators.patches import plan_waves
from microtome.operators.scans import (
    get_latest_scans,
    generate_image_cells,
    validate_files,
    map_file_patches,
)
from microtome.operators.slide_sets import Slides
from microtome.operators.steps import compute_step_signature
from microtome.operators.tiles import compress_tiles, compute_tile_signature
from microtome.operators.windows import map_scanned_cells
from microtome.plans.inputs import (
    ARCHIVE_MODEL,
    export_model,
    resolve_slides,
    load_lab_slides,
    get_scorable_segments,
    get_requested_segments,
    load_scorer_with_scale,
    load_slide_scorer,
)
from microtome.sources.lab import read_input
from microtome.sources.signatures import signature
from microtome.sources.table import Table
from microtome.sources.uploads import land_uploads
from microtome.workspace import (
    checkpoint,
    divided,
    resolve_output_folder,
    run_concurrently,
)


def scoring_grid(
    spark: SparkSession, data_dir: str, from_corner: bool = False
) -> DataFrame:
    """Generate the grid of patch centres for every valid segment, one row per cell.

    With ``from_corner``, the first patch starts at the segment's corner instead of being centred
    on it.
    """
    segments = filter_valid_segments(read_input(spark, data_dir, "scoring_segments"))
    cells = grid_cells(segments, from_corner=from_corner)
    return cells.withColumn("i_j", format_grid_index("i", "j"))


def grid_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate scoring requests and compute their grid dimensions without reading pixel data.

    A request's ``status`` is incomplete, empty, no_slide or ready.
    """
    segments = read_input(spark, data_dir, "scoring_segments")
    requests = with_status(segments, read_input(spark, data_dir, "slide_files"))
    return requests.select("segment_id", "status", "n_x", "n_y", "n_cells")


def segment_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    slides: Slides | None = None,
    network: Network | None = None,
    pids: Sequence[str] | None = None,
    segment: Segment | None = None,
    patch_size: int | None = None,
    zoom_level: int | None = None,
) -> DataFrame:
    """Score every grid cell of the requested segments with a saved classifier.

    Writes each cell's tumour probability ``p`` and 0/1 ``prediction`` to ``predictions``. Requests
    that are invalid or reference an unlisted slide go to ``set_aside`` with the rejection reason.
    """
    output_dir = resolve_output_folder(spark, "segment_scoring", out_dir)
    scorer, scale = load_scorer_with_scale(
        spark,
        data_dir,
        output_dir,
        model_dir,
        network,
        patch_size=patch_size,
        zoom_level=zoom_level,
    )
    pids = [segment.pid] if segment else pids
    slides = resolve_slides(spark, data_dir, slides, output_dir, pids).at(scale)
    segments = get_requested_segments(spark, data_dir, segment).filter(
        is_in_allowlist("pid", pids)
    )
    requests = with_status(segments, slides.listing, scale.pitch)
    scored = slides.map_patches(grid_cells(requests.filter("status = 'ready'")), scorer)
    rejected = requests.filter("status != 'ready'").withColumnRenamed(
        "status", "reason"
    )
    predictions, _ = run_concurrently(
        spark,
        [
            lambda: Table(spark, f"{output_dir}/predictions").overwrite(
                with_prediction(scored)
            ),
            lambda: Table(spark, f"{output_dir}/set_aside").overwrite(rejected),
        ],
    )
    return predictions.read()


def segment_heatmap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    slides: Slides | None = None,
    network: Network | None = None,
    pids: Sequence[str] | None = None,
    segment: Segment | None = None,
    patch_size: int | None = None,
    zoom_level: int | None = None,
) -> DataFrame:
    """Build plot-ready tumour probability heatmaps for the requested segments.

    Returns one row per rectangle between adjacent grid centres, with its probability ``z`` and its
    heatmap's symmetric colour range. The ``heatmaps`` table is clustered by segment.
    """
    output_dir = resolve_output_folder(spark, "segment_heatmap", out_dir)
    scorer, scale = load_scorer_with_scale(
        spark,
        data_dir,
        output_dir,
        model_dir,
        network,
        patch_size=patch_size,
        zoom_level=zoom_level,
    )
    pids = [segment.pid] if segment else pids
    slides = resolve_slides(spark, data_dir, slides, output_dir, pids).at(scale)
    heatmaps = build_scored_heatmaps(
        get_scorable_segments(spark, data_dir, slides, segment), slides, scorer
    )
    return (
        Table(spark, f"{output_dir}/heatmaps", cluster_by=CELL_KEY)
        .overwrite(heatmaps)
        .read()
    )


def heatmap_overlay(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    network: Network | None = None,
) -> DataFrame:
    """Overlay each requested segment's probabilities on its slide's thumbnail.

    Returns one row per segment and thumbnail pixel, with the tissue colour and the ``p`` of the
    patch that contains the pixel's centre.
    """
    output_dir = resolve_output_folder(spark, "heatmap_overlay")
    slides = load_lab_slides(spark, data_dir)
    scorer = load_slide_scorer(spark, data_dir, output_dir, model_dir, network)
    return build_thumbnail_overlay(
        get_scorable_segments(spark, data_dir, slides), slides.tiles, scorer
    )


def whole_slide_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    network: Network | None = None,
    tiles_per_wave: int = 200_000_000,
) -> DataFrame:
    """Score the entire scanned area of every slide on a patch grid aligned to the slide's origin.

    The ``scores`` table is clustered by slide and committed in batches (waves) of whole slides. A
    restart with the same tiles and model skips the slides that are already scored.
    """
    output_dir = resolve_output_folder(spark, "whole_slide_scoring", out_dir)
    scorer = load_slide_scorer(spark, data_dir, output_dir, model_dir, network)
    pending_tiles = read_input(spark, data_dir, "slide_tiles")
    input_signature = signature(
        compute_tile_signature(pending_tiles), compute_step_signature(scorer, PATCH)
    )
    scores = Table(
        spark,
        f"{output_dir}/scores",
        cluster_by=["pid", "i", "j"],
        made_from=input_signature,
    )
    if scores.exists():
        pending_tiles = join_lookup(
            pending_tiles,
            checkpoint(scores.read().select("pid").distinct()),
            ["pid"],
            "anti",
        )

    def score_tiles(tiles: DataFrame) -> DataFrame:
        return with_prediction(map_scanned_cells(tiles, PATCH, scorer)).selectExpr(
            "pid",
            "i",
            "j",
            f"i * {PATCH} + {HALF_PATCH} AS x_center",
            f"j * {PATCH} + {HALF_PATCH} AS y_center",
            "p",
        )

    wave_col, wave_ids = plan_waves(pending_tiles, tiles_per_wave)
    with divided(compress_tiles(pending_tiles), wave_col, TILE_BYTES) as get_wave_tiles:
        for wave_id in wave_ids:
            scores.append(score_tiles(get_wave_tiles(wave_id)))
    return scores.read()


def new_slide_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    network: Network | None = None,
) -> DataFrame:
    """Score each slide's latest readable upload directly from its file, without tiling it.

    Uploads are written to ``files``. Patches cover each image from its top-left corner, and their
    scores go to ``predictions``. Unreadable or incorrectly named files go to ``quarantine``.
    """
    output_dir = resolve_output_folder(spark, "new_slide_scoring", out_dir)
    scorer = load_slide_scorer(spark, data_dir, output_dir, model_dir, network)
    files = land_uploads(
        read_input(spark, data_dir, "slide_uploads"), f"{output_dir}/files"
    )
    validated = checkpoint(validate_files(files))
    Table(spark, f"{output_dir}/quarantine").overwrite(
        validated.filter("verdict != 'readable'")
    )
    scored = with_prediction(
        map_file_patches(generate_image_cells(get_latest_scans(validated)), scorer)
    )
    predictions = Table(spark, f"{output_dir}/predictions").overwrite(
        scored.drop("file_path")
    )
    return predictions.read().drop("prediction")


def stored_feature_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Apply a saved classifier to all stored vectors with finite values and a matching dimension.

    The ``predictions`` table holds each vector's ``p`` and ``prediction``, but not its features.
    """
    output_dir = resolve_output_folder(spark, "stored_feature_scoring", out_dir)
    model_path = model_dir or export_model(spark, data_dir, ARCHIVE_MODEL, output_dir)
    classifier = Classifier.load(spark, model_path)
    vectors = read_input(spark, data_dir, "patch_vectors")
    scored = filter_valid_vectors(vectors, len(classifier.coefficients)).select(
        "vector_id", *CENTER_KEY, classifier.margin().alias("margin")
    )
    return (
        Table(spark, f"{output_dir}/predictions")
        .overwrite(with_prediction(scored))
        .read()
    )
