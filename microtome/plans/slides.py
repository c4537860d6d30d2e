"""Slide inventory and ingestion jobs for the file listing, uploads and the tile table.

A *slide file* is named ``<pid>.tif`` (case-insensitive). A tile is *valid* if it contains exactly
64 x 64 RGBA pixels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.functions.geometry import TILE_BYTES
from microtome.operators.annotations import parse_labelled_points
from microtome.operators.joins import join_lookup, hint_shuffle_join
from microtome.operators.manifest import (
    build_manifest,
    compute_size_histogram,
    slide_files,
)
from microtome.operators.scans import decode_tiles, validate_files, read_headers
from microtome.operators.slide_sets import Slides
from microtome.operators.tile_store import TileStore
from microtome.operators.tiles import (
    TILE_KEY,
    deduplicate_tiles,
    check_tile_integrity,
    is_valid_tile,
    find_connected_regions,
)
from microtome.sources.lab import get_input_path, read_input
from microtome.sources.table import Table, get_large_row_options
from microtome.sources.uploads import land_uploads
from microtome.workspace import checkpoint, resolve_output_folder


def slide_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slides: Slides | None = None,
) -> DataFrame:
    """Build the ``manifest`` table from the slide file listing, with one row per slide.

    If a slide has multiple files, the latest is kept and ``n_files`` counts all of them.
    """
    folder = resolve_output_folder(spark, "slide_manifest", out_dir)
    listing = slides.listing if slides else read_input(spark, data_dir, "slide_files")
    return Table(spark, f"{folder}/manifest").overwrite(build_manifest(listing)).read()


def slide_size_distribution(
    spark: SparkSession,
    data_dir: str,
    slides: Slides | None = None,
    bin_bytes: int = 250_000_000,
) -> DataFrame:
    """Compute a histogram of slide file sizes.

    Returns one row per non-empty bin, with its fraction of all slide files.
    """
    listing = slides.listing if slides else read_input(spark, data_dir, "slide_files")
    return compute_size_histogram(slide_files(listing), bin_bytes)


def slide_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile annotations, the file listing and the tile table for each slide.

    ``status`` is the first failed check (no_file, no_pixels, no_points), or ready if all pass.
    """
    points = parse_labelled_points(read_input(spark, data_dir, "coord_lines"))
    files = slide_files(read_input(spark, data_dir, "slide_files"))
    tile_kind = F.when(is_valid_tile(), "tiles").otherwise("damaged").alias("kind")
    tiles = (
        read_input(spark, data_dir, "slide_tiles")
        .select(*TILE_KEY, tile_kind)
        .distinct()
    )
    combined_df = (
        points.selectExpr("pid", "IF(label = 1, 'tumor', 'normal') AS kind")
        .union(files.selectExpr("pid", "'files'"))
        .union(tiles.select("pid", "kind"))
    )
    kinds = "normal", "tumor", "files", "tiles"
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds]
    status = (
        F.when(F.col("n_files") == 0, "no_file")
        .when(F.col("n_tiles") == 0, "no_pixels")
        .when(F.col("n_normal") + F.col("n_tumor") == 0, "no_points")
        .otherwise("ready")
    )
    return combined_df.groupBy("pid").agg(*counts).withColumn("status", status)


def slide_header_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the structure of each uploaded file and read its dimensions and zoom levels.

    Uploads are written to ``files``, and only their headers are read back. ``header_ok`` is false
    for unsupported formats and truncated files.
    """
    folder = resolve_output_folder(spark, "slide_header_scan", out_dir)
    files = land_uploads(
        read_input(spark, data_dir, "slide_uploads"), f"{folder}/files"
    )
    return read_headers(files).select(
        "upload_id",
        "size_bytes",
        F.col("header_fault").isNull().alias("header_ok"),
        "width",
        "height",
        "tile_width",
        "tile_height",
        "n_levels",
    )


def slide_tiling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode each slide's latest readable upload into tiles and return their SHA-256 hashes.

    A rescan overwrites the slide's entire partition in ``tiles``. Unreadable or misnamed uploads go
    to ``quarantine`` and overwrite nothing. Subsequent runs decode only new uploads.
    """
    store = TileStore(spark, resolve_output_folder(spark, "slide_tiling", out_dir))
    tiles = store.ingest(read_input(spark, data_dir, "slide_uploads")).tiles.read()
    return tiles.select(
        *TILE_KEY, "upload_id", F.sha2("rgba", 256).alias("rgba_sha256")
    )


def slide_folder_import(
    spark: SparkSession, data_dir: str, slides: Slides
) -> DataFrame:
    """Create the ``slide_files`` and ``slide_tiles`` input tables from a folder of slide files.

    Jobs that require tiles, such as thumbnails and zoomed views, can then run on these slides.
    Neither table may already exist in ``data_dir``. Returns each slide's file path, dimensions
    and validation result (``verdict``). Only readable files are decoded.
    """
    latest_files = build_manifest(slides.listing).selectExpr(
        "file_path", "pid || '.tif' AS file_name"
    )
    validated_df = checkpoint(validate_files(latest_files))
    tiles = decode_tiles(
        validated_df.filter("verdict = 'readable'").withColumn("upload_id", F.lit(0))
    )
    export_df = tiles.select(
        *TILE_KEY, "rgba", F.current_timestamp().alias("exported_at")
    )
    writer = export_df.write.options(**get_large_row_options(TILE_BYTES))
    writer.parquet(get_input_path(data_dir, "slide_tiles"))
    slides.listing.write.parquet(get_input_path(data_dir, "slide_files"))
    return validated_df.select(
        "pid", "file_path", "width", "height", "n_levels", "verdict"
    )


def tile_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each slide's bounding box and its counts of corrupt, duplicate and missing tiles.

    A hole is a position that has no valid tile but whose four adjacent tiles are all valid.
    """
    return check_tile_integrity(read_input(spark, data_dir, "slide_tiles"))


def tissue_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each slide's connected scanned regions, whose bounding boxes define scoring segments.

    Valid tiles that share an edge belong to the same region. Regions are numbered in row-major
    order.
    """
    return find_connected_regions(read_input(spark, data_dir, "slide_tiles"))


def slide_subset_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the valid tiles of the slides in ``view_requests`` to a separate table.

    Requested slides with no valid tiles are written to the ``without_tiles`` table.
    """
    folder = resolve_output_folder(spark, "slide_subset_export", out_dir)
    requested_pids = (
        read_input(spark, data_dir, "view_requests").select("pid").dropna().distinct()
    )
    tiles = join_lookup(
        read_input(spark, data_dir, "slide_tiles"), requested_pids, ["pid"], "semi"
    )
    export_table = Table(
        spark, f"{folder}/tiles", partition_by="pid", row_bytes=TILE_BYTES
    )
    exported_df = export_table.overwrite(deduplicate_tiles(tiles)).read()
    missing_pids = requested_pids.join(
        hint_shuffle_join(exported_df.select("pid").distinct()), "pid", "anti"
    )
    Table(spark, f"{folder}/without_tiles").overwrite(missing_pids)
    return exported_df.select(*TILE_KEY, F.sha2("rgba", 256).alias("rgba_sha256"))
