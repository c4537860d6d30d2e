"""Input loaders shared by multiple jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from microtome.functions.geometry import Scale
from microtome.operators.annotations import TRAINING_LISTS, parse_labelled_points
from microtome.operators.classifier import Classifier, load_classifier, margin_step
from microtome.operators.grids import Segment, filter_valid_segments
from microtome.operators.manifest import filter_listed_slides
from microtome.operators.networks import FilterBank, Network
from microtome.operators.slide_sets import Slides, TiledSlides
from microtome.operators.steps import Step
from microtome.sources.lab import SCHEMAS, read_input
from microtome.sources.rows import create_small_df
from microtome.sources.table import Table

# Names of the stored classifiers for network features and for vectors from earlier experiments.
SLIDE_MODEL = "slide_lr"
ARCHIVE_MODEL = "archive_lr"


def load_lab_slides(spark: SparkSession, data_dir: str) -> TiledSlides:
    """Load the slides listed in ``slide_files``, with pixel data from ``slide_tiles``."""
    listing, tiles = (
        read_input(spark, data_dir, name) for name in ("slide_files", "slide_tiles")
    )
    return TiledSlides(listing, tiles)


def resolve_slides(
    spark: SparkSession,
    data_dir: str,
    given: Slides | None,
    folder: str,
    pids: Sequence[str] | None = None,
) -> Slides:
    """Return the given slides (default: the lab's), optionally filtered to ``pids``.

    Unreadable files are recorded in the ``unreadable_files`` table.
    """
    slides = (given or load_lab_slides(spark, data_dir)).only(pids)
    return slides.screened(Table(spark, f"{folder}/unreadable_files"))


def load_lab_network(spark: SparkSession, data_dir: str) -> FilterBank:
    """Load the feature extraction network from ``net_filters``."""
    return FilterBank(read_input(spark, data_dir, "net_filters"))


def read_listed_points(
    spark: SparkSession,
    data_dir: str,
    slides: Slides,
    lists: Mapping[str, int] = TRAINING_LISTS,
) -> DataFrame:
    """Read the labelled points that belong to the given slides."""
    points = parse_labelled_points(read_input(spark, data_dir, "coord_lines"), lists)
    return filter_listed_slides(points, slides.listing)


def get_requested_segments(
    spark: SparkSession,
    data_dir: str,
    segment: Segment | None,
    table: str = "scoring_segments",
) -> DataFrame:
    """Return ``segment`` as a single row with id 0, or all rows of ``table`` if it is None."""
    if segment is None:
        return read_input(spark, data_dir, table)
    return create_small_df(
        spark, [segment._asdict() | {"segment_id": 0}], SCHEMAS[table]
    )


def get_scorable_segments(
    spark: SparkSession, data_dir: str, slides: Slides, segment: Segment | None = None
) -> DataFrame:
    """Return the valid segments that belong to the given slides, with their grid dimensions."""
    segments = filter_valid_segments(
        get_requested_segments(spark, data_dir, segment), slides.scale.pitch
    )
    return filter_listed_slides(segments, slides.listing)


def export_model(spark: SparkSession, data_dir: str, name: str, folder: str) -> str:
    """Save the named model from ``stored_models`` under ``folder`` and return its path."""
    classifier = load_classifier(read_input(spark, data_dir, "stored_models"), name)
    return classifier.save(spark, f"{folder}/model")


def load_scorer_with_scale(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    model_dir: str | None,
    network: Network | None,
    **scale: int | None,
) -> tuple[Step, Scale]:
    """Return a step that maps patches to classifier margins, and the patch scale it expects.

    Uses the model saved at ``model_dir``, defaulting to the stored slide model. Values in ``scale``
    that are not None override the model's own scale.
    """
    model_path = model_dir or export_model(spark, data_dir, SLIDE_MODEL, folder)
    overrides = {name: value for name, value in scale.items() if value is not None}
    classifier = Classifier.load(spark, model_path)._replace(**overrides)
    return (
        margin_step(network or load_lab_network(spark, data_dir), classifier),
        classifier.scale,
    )


def load_slide_scorer(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    model_dir: str | None,
    network: Network | None,
) -> Step:
    """Load the scorer via ``load_scorer_with_scale`` for jobs whose grids use the default scale.

    Raises ``ValueError`` if the model requires a different scale.
    """
    scorer, scale = load_scorer_with_scale(spark, data_dir, folder, model_dir, network)
    if scale != Scale():
        raise ValueError(
            f"this job cuts patches at {Scale()}, but the model needs {scale}"
        )
    return scorer
