"""Jobs that build heatmaps and findings from logged scores.

All jobs use each cell's *current* score: the latest one with a valid probability. A cell is
*positive* if that score exceeds 0.5. A *trimmed* heatmap omits the last row and column of its grid,
because it is drawn between the patch centres.
"""

from pyspark.sql import DataFrame, SparkSession

from microtome.operators.annotations import ALL_LISTS, CENTER_KEY, parse_labelled_points
from microtome.operators.figures import PAGE_SIDE, export_figures
from microtome.operators.grids import CELL_KEY, filter_valid_segments
from microtome.operators.heatmaps import (
    compute_axis_ticks,
    build_dense_grid,
    compute_heatmap_extents,
    build_heatmap_matrices,
    regions,
    smooth_scores,
)
from microtome.operators.scores import (
    compute_label_agreement,
    get_current_scores,
    find_hotspots,
    build_mosaic,
    compute_tumor_burden,
)
from microtome.sources.lab import read_input
from microtome.workspace import resolve_output_folder


def heatmap_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scores onto the full grid of every valid segment, filling unscored cells with zero.

    ``scored`` distinguishes real zeros from filled ones. Scores outside their grid are ignored.
    """
    return build_dense_grid(_read_grids(spark, data_dir), _read_scores(spark, data_dir))


def heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each scored segment's trimmed heatmap as a matrix, one array per matrix row.

    Row i holds the cells at one x position, ordered by j. Unscored cells are filled with zero.
    """
    return build_heatmap_matrices(
        _read_grids(spark, data_dir), _read_scores(spark, data_dir)
    )


def heatmap_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heatmap's coordinate bounds and symmetric colour range.

    The bounds cover all scored centres, while the colour range covers only the trimmed heatmap.
    """
    return _read_extents(spark, data_dir).drop("n_x", "n_y")


def heatmap_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evenly spaced axis ticks for each heatmap.

    Each axis has one tick per grid centre, from the minimum to the maximum scored coordinate.
    """
    return compute_axis_ticks(_read_extents(spark, data_dir))


def heatmap_figure_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    page_side: int = PAGE_SIDE,
) -> DataFrame:
    """Render every scored segment's heatmap as an SVG file with axes and a colour bar.

    Every cell is drawn, so grids with more than ``page_side`` cells along an axis are paginated.
    The executors write the files to ``figures``. Returns the list of files.
    """
    output_dir = resolve_output_folder(spark, "heatmap_figure_export", out_dir)
    grids = _read_grids(spark, data_dir)
    scores = _read_scores(spark, data_dir)
    return export_figures(grids, scores, f"{output_dir}/figures", page_side)


def heatmap_smoothing(spark: SparkSession, data_dir: str, passes: int = 5) -> DataFrame:
    """Smooth each heatmap to suppress isolated false positives while preserving tumour regions.

    Each pass sets a cell's ``z`` to the mean of its own ``p`` and the average ``z`` of its scored
    4-connected neighbours. Missing cells are ignored rather than treated as zero.
    """
    return smooth_scores(_read_scores(spark, data_dir), passes)


def tumor_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the positive cells of each heatmap into metastatic regions and measure them.

    A region is an 8-connected component (shared edge or corner), identified by its first cell.
    """
    return regions(_read_scores(spark, data_dir))


def heatmap_hotspots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-scoring cells of each slide for pathologist review.

    Cells are ranked across all segments of the slide; ties are broken by segment, then cell index.
    """
    hotspots = find_hotspots(_read_scores(spark, data_dir, *CENTER_KEY), k)
    return hotspots.select("pid", "place", *CELL_KEY, "x_center", "y_center", "p")


def slide_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each slide's scores into tumour burden metrics for triage.

    Returns one row per slide with its fraction of positive cells and its mean, exact median and
    maximum score.
    """
    return compute_tumor_burden(_read_scores(spark, data_dir, "pid"))


def slide_score_mosaic(
    spark: SparkSession, data_dir: str, n_levels: int = 4
) -> DataFrame:
    """Combine all scored segments of a slide into one probability map at several zoom levels.

    Scores are binned into squares that are patch-sized at level 0 and double in width per level.
    """
    return build_mosaic(_read_scores(spark, data_dir, *CENTER_KEY), n_levels)


def heatmap_vs_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the heatmaps with the labelled points, counting the flagged points in each class.

    A point is covered if its patch-sized bin contains a score, and flagged if any score in that
    bin is positive.
    """
    points = parse_labelled_points(
        read_input(spark, data_dir, "coord_lines"), ALL_LISTS
    )
    return compute_label_agreement(points, _read_scores(spark, data_dir, *CENTER_KEY))


def _read_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_segments(read_input(spark, data_dir, "scoring_segments"))


def _read_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return get_current_scores(read_input(spark, data_dir, "cell_scores"), *columns)


def _read_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_heatmap_extents(
        _read_grids(spark, data_dir),
        _read_scores(spark, data_dir, "x_center", "y_center"),
    )
