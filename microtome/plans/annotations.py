"""Jobs that ingest and validate coordinate lists and join their points to slides.

Each ``slide,x,y`` line gives a patch centre in level-0 pixels. It is parsed into a *point* with the
lowercased slide name as ``pid`` and its list's class as ``label`` (0 for normal, 1 for tumour).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.functions.geometry import HALF_PATCH
from microtome.operators.annotations import (
    ALL_LISTS,
    CENTER_KEY,
    TRAINING_LISTS,
    parse_labelled_points,
    preview_lists,
    upsert_labels,
    rejected_lines,
    store_labels,
)
from microtome.operators.joins import join_lookup
from microtome.operators.manifest import build_manifest, add_listed_flag
from microtome.sources.coord_lists import read_lists, write_lists
from microtome.sources.lab import read_input
from microtome.sources.loads import ingest_delivery
from microtome.sources.table import Table
from microtome.workspace import resolve_output_folder


def annotation_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Load the normal and tumour training lists into one table of labelled patch centres.

    The lists are read from the CSV files in ``lists_dir``. If it is omitted, they are first
    exported from ``coord_lines``. Overwrites ``labels`` with the points, including duplicates, and
    ``quarantine`` with the malformed lines.
    """
    folder = resolve_output_folder(spark, "annotation_ingest", out_dir)
    if lists_dir is None:
        lists_dir = resolve_output_folder(spark, "coord_lists")
        write_lists(
            read_input(spark, data_dir, "coord_lines"), lists_dir, list(TRAINING_LISTS)
        )
    lines = read_lists(spark, lists_dir, list(TRAINING_LISTS))
    labels = Table(spark, f"{folder}/labels")
    store_labels(lines, labels, Table(spark, f"{folder}/quarantine"))
    return labels.read().select(*CENTER_KEY, "label")


def annotation_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every invalid coordinate line to ``quarantine`` with its rejection reason.

    The reason is the first match among unknown_list, blank, field_count, no_slide and
    bad_coordinate.
    """
    folder = resolve_output_folder(spark, "annotation_rejects", out_dir)
    rejected = rejected_lines(read_input(spark, data_dir, "coord_lines")).drop(
        "delivered_at"
    )
    return Table(spark, f"{folder}/quarantine").overwrite(rejected).read()


def annotation_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Incrementally upsert deliveries into ``labels``, keeping the latest label per training point.

    The most recently delivered line takes precedence, and ``conflicting`` flags points that have
    received both labels. Lines not seen by a previous run are merged in ``n_loads`` commits,
    regardless of their IDs.
    """
    folder = resolve_output_folder(spark, "annotation_upsert", out_dir)
    labels = Table(spark, f"{folder}/labels")
    lines = read_input(spark, data_dir, "coord_lines")
    for load_name, points in ingest_delivery(
        parse_labelled_points(lines), "line_id", n_loads, folder, labels
    ):
        upsert_labels(labels, points, load_name)
    return labels.read().drop("delivered_at")


def coord_list_heads(
    spark: SparkSession, data_dir: str, n_bytes: int = 111
) -> DataFrame:
    """Return the line count, size and first ``n_bytes`` bytes of each coordinate list.

    The bytes are hex-encoded because truncation may split a multi-byte character.
    """
    previews = preview_lists(read_input(spark, data_dir, "coord_lines"), n_bytes)
    return previews.withColumn("head_hex", F.lower(F.hex("head"))).drop("head")


def patch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file path and pixel bounds for each training point on a listed slide.

    If a slide has several files, the latest is used. Bounds are inclusive and never clipped.
    """
    points = parse_labelled_points(read_input(spark, data_dir, "coord_lines"))
    files = build_manifest(read_input(spark, data_dir, "slide_files")).select(
        "pid", "file_path"
    )
    return join_lookup(points, files, ["pid"]).selectExpr(
        "line_id",
        "pid",
        "file_path",
        "x_center",
        "y_center",
        "label",
        f"x_center - {HALF_PATCH} AS x_left",
        f"y_center - {HALF_PATCH} AS y_top",
        f"x_center + {HALF_PATCH} AS x_right",
        f"y_center + {HALF_PATCH} AS y_bottom",
    )


def patch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each list's extractable patches and those dropped because their slide is missing.

    ``n_slides`` is the number of distinct slides in ``slide_files`` that the list references.
    """
    points = parse_labelled_points(
        read_input(spark, data_dir, "coord_lines"), ALL_LISTS
    )
    flagged_points = add_listed_flag(points, read_input(spark, data_dir, "slide_files"))
    is_listed = F.col("listed")
    return flagged_points.groupBy("list_name", "label").agg(
        F.count("*").alias("n_points"),
        F.count_if(is_listed).alias("n_patches"),
        F.count_if(~is_listed).alias("n_dropped"),
        F.count_distinct(F.when(is_listed, F.col("pid"))).alias("n_slides"),
    )
