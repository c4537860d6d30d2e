"""Jobs that run the streaming queries over all available data in the input tables.

Each job returns the final state of its output. Late rows are never dropped, results do not depend
on micro-batch boundaries, and restarting with the same ``out_dir`` neither loses nor duplicates
rows. To run a query continuously, call it directly from ``microtome.streaming``.

Jobs that extract patches first copy the tiles into ``tiles``, a compressed table clustered and
indexed by position, so that each micro-batch reads only the files that cover its points.
"""

from pyspark.sql import DataFrame, SparkSession

from microtome.operators.features import feature_table, with_checksums
from microtome.operators.networks import Network
from microtome.operators.slide_sets import Slides
from microtome.operators.tile_store import TileStore
from microtome.operators.tiles import compute_channel_sums
from microtome.plans.inputs import (
    resolve_slides,
    load_lab_network,
    load_scorer_with_scale,
)
from microtome.sources.lab import read_input
from microtome.sources.table import Table
from microtome.streaming.annotations import (
    extract_features,
    ingest_lines,
    join_points_with_files,
)
from microtome.streaming.replay import replay_as_stream
from microtome.streaming.scores import (
    score_requests,
    count_scores,
    compute_hourly_throughput,
    track_progress,
)
from microtome.streaming.sinks import get_current_rows, await_queries
from microtome.streaming.slides import sessionize_exports, tile_uploads, track_exports
from microtome.workspace import resolve_output_folder


def stream_annotation_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest coordinate lines as they arrive, with running counts of points per slide and label.

    Training points are appended to ``labels`` and malformed lines to ``quarantine``.
    """
    folder = resolve_output_folder(spark, "stream_annotation_ingest", out_dir)
    labels, quarantine, counts = _open_tables(
        spark, folder, "labels", "quarantine", "counts"
    )
    lines = replay_as_stream(spark, data_dir, "coord_lines", folder)
    await_queries(*ingest_lines(lines, labels, quarantine, counts))
    return get_current_rows(counts.read(), ["pid", "label"])


def stream_patch_readiness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each training point for patch extraction once its line and slide file have arrived.

    Each matching (point, slide file) pair is appended to ``work``, with the time it became ready
    and whether the point arrived before the file.
    """
    folder = resolve_output_folder(spark, "stream_patch_readiness", out_dir)
    work_queue = Table(spark, f"{folder}/work")
    lines = replay_as_stream(spark, data_dir, "coord_lines", folder)
    await_queries(
        join_points_with_files(
            lines, replay_as_stream(spark, data_dir, "slide_files", folder), work_queue
        )
    )
    return work_queue.read()


def stream_patch_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slides: Slides | None = None,
    network: Network | None = None,
) -> DataFrame:
    """Extract patches and append their features to a training table as annotations arrive.

    The full arrays are written to ``features``; the result replaces them with two checksums.
    """
    folder = resolve_output_folder(spark, "stream_patch_features", out_dir)
    slides = resolve_slides(spark, data_dir, slides, folder).indexed(f"{folder}/tiles")
    network = network or load_lab_network(spark, data_dir)
    features = feature_table(spark, f"{folder}/features", network)
    lines = replay_as_stream(spark, data_dir, "coord_lines", folder)
    await_queries(extract_features(lines, slides, network, features))
    return with_checksums(features.read())


def stream_segment_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    slides: Slides | None = None,
    network: Network | None = None,
) -> DataFrame:
    """Score segment requests as they arrive and write a summary of each to ``findings``.

    Cell-level scores are appended to ``predictions``. Each summary records whether the request was
    accepted, its cell count, and the min, mean and max probability.
    """
    folder = resolve_output_folder(spark, "stream_segment_scoring", out_dir)
    scorer, scale = load_scorer_with_scale(spark, data_dir, folder, model_dir, network)
    slides = (
        resolve_slides(spark, data_dir, slides, folder)
        .at(scale)
        .indexed(f"{folder}/tiles")
    )
    predictions, findings = _open_tables(spark, folder, "predictions", "findings")
    requests = replay_as_stream(spark, data_dir, "scoring_segments", folder)
    await_queries(score_requests(requests, slides, scorer, predictions, findings))
    return findings.read()


def stream_slide_tiling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the tile table incrementally as scans and rescans are uploaded.

    Returns each stored slide's upload ID, tile count and channel sums.
    """
    folder = resolve_output_folder(spark, "stream_slide_tiling", out_dir)
    store = TileStore(spark, folder)
    await_queries(
        tile_uploads(replay_as_stream(spark, data_dir, "slide_uploads", folder), store)
    )
    return compute_channel_sums(store.tiles.read(), ["pid", "upload_id"])


def stream_tile_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each slide's tile exports to detect when an export becomes inactive.

    A gap of more than 30 minutes ends a session; a late-arriving tile can merge two sessions.
    """
    folder = resolve_output_folder(spark, "stream_tile_sessions", out_dir)
    bursts = Table(spark, f"{folder}/bursts")
    await_queries(
        track_exports(replay_as_stream(spark, data_dir, "slide_tiles", folder), bursts)
    )
    return sessionize_exports(bursts.read())


def stream_heatmap_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each heatmap's progress and completion time as scores arrive.

    ``cells`` holds each cell's latest score. Each micro-batch logs its segments to ``progress``.
    """
    folder = resolve_output_folder(spark, "stream_heatmap_progress", out_dir)
    cells, progress = _open_tables(spark, folder, "cells", "progress")
    segments = read_input(spark, data_dir, "scoring_segments")
    score_stream = replay_as_stream(spark, data_dir, "cell_scores", folder)
    await_queries(track_progress(score_stream, segments, cells, progress))
    return get_current_rows(progress.read(), ["segment_id"])


def stream_scoring_throughput(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute hourly scoring metrics per slide: patches scored, failures and mean probability.

    Duplicate scores are counted once, regardless of how far apart they arrive.
    """
    folder = resolve_output_folder(spark, "stream_scoring_throughput", out_dir)
    score_counts = Table(spark, f"{folder}/tallies")
    await_queries(
        count_scores(
            replay_as_stream(spark, data_dir, "cell_scores", folder), score_counts
        )
    )
    return compute_hourly_throughput(score_counts.read())


def _open_tables(spark: SparkSession, folder: str, *names: str) -> list[Table]:
    return [Table(spark, f"{folder}/{name}") for name in names]
