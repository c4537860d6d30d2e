"""Streaming jobs over annotation coordinate lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from microtome.functions.geometry import explode_range
from microtome.operators.annotations import (
    CENTER_KEY,
    parse_labelled_points,
    rejected_lines,
)
from microtome.operators.manifest import filter_listed_slides, slide_files
from microtome.operators.networks import Network, make_feature_step
from microtome.operators.slide_sets import Slides
from microtome.sources.table import Table
from microtome.streaming.sinks import append_stream, as_changes


def ingest_lines(
    lines: DataFrame,
    labels_table: Table,
    quarantine_table: Table,
    counts_table: Table,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append training points, rejected lines and a changelog of counts per ``pid`` and ``label``."""
    points = parse_labelled_points(lines)
    running_counts = points.groupBy("pid", "label").agg(
        F.count("*").alias("n_points"),
        F.min("delivered_at").alias("first_at"),
        F.max("delivered_at").alias("last_at"),
    )
    return [
        append_stream(running_counts, counts_table, as_changes, every, mode="update"),
        append_stream(points, labels_table, every=every),
        append_stream(rejected_lines(lines), quarantine_table, every=every),
    ]


def join_points_with_files(
    lines: DataFrame,
    listing: DataFrame,
    output_table: Table,
    n_salts: int = 64,
    every: str | None = None,
) -> StreamingQuery:
    """Join training points to their slide's files, in either arrival order, and append the result.

    The join key is salted to avoid state skew: a slide's points are spread over ``n_salts`` keys
    and its files are replicated for each. ``n_salts`` must stay the same across restarts.
    """
    salt = F.pmod(F.xxhash64("line_id"), F.lit(n_salts)).cast("int").alias("salt")
    points = parse_labelled_points(lines).select(
        "line_id", *CENTER_KEY, "label", "delivered_at", salt
    )
    files = slide_files(listing).select(
        "pid", "file_path", "modified_at", explode_range(F.lit(n_salts)).alias("salt")
    )
    joined = points.join(files, ["pid", "salt"]).select(
        "line_id",
        "file_path",
        *CENTER_KEY,
        "label",
        F.greatest("delivered_at", "modified_at").alias("ready_at"),
        (F.col("modified_at") > F.col("delivered_at")).alias("waited"),
    )
    return append_stream(joined, output_table, every=every)


def extract_features(
    lines: DataFrame,
    slides: Slides,
    network: Network,
    features_table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Extract and append the features of every training point on a listed slide."""

    def featurize(points: DataFrame, batch_id: int) -> DataFrame:
        return slides.map_patches(
            filter_listed_slides(points, slides.listing), make_feature_step(network)
        )

    points = parse_labelled_points(lines).select("line_id", *CENTER_KEY, "label")
    return append_stream(points, features_table, featurize, every)
