"""Streaming jobs over scoring requests and the score log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from microtome.functions.times import HOUR, period_start
from microtome.functions.vectors import sigmoid
from microtome.operators.file_index import FileIndex
from microtome.operators.grids import (
    CELL_KEY,
    grid_cells,
    filter_valid_segments,
    with_status,
)
from microtome.operators.grouping import get_latest_records
from microtome.operators.joins import join_lookup, hint_shuffle_join
from microtome.operators.scores import (
    indexed,
    filter_inside_grids,
    is_positive,
    is_usable,
    filter_usable_scores,
)
from microtome.operators.slide_sets import Slides
from microtome.operators.steps import Step
from microtome.sources.table import Table
from microtome.streaming.sinks import (
    append_batch,
    append_stream,
    as_changes,
    deduplicate_stream,
    for_each_batch,
)
from microtome.workspace import checkpoint, run_concurrently


def score_requests(
    segments: DataFrame,
    slides: Slides,
    scorer: Step,
    predictions_table: Table,
    findings_table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Score every cell of each accepted request, and append one summary row for every request."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("status") == "ready"
        requests = with_status(batch, slides.listing, slides.scale.pitch)
        centers = grid_cells(requests.filter(is_accepted), slides.scale.pitch)
        scored = slides.map_patches(centers, scorer)
        predictions = checkpoint(
            scored.withColumn("p", sigmoid("margin")).drop("margin")
        )
        segment_stats = predictions.groupBy("segment_id").agg(
            F.count("*").alias("n_cells"),
            F.min("p").alias("p_min"),
            F.avg("p").alias("p_mean"),
            F.max("p").alias("p_max"),
        )
        statuses = requests.select("segment_id", is_accepted.alias("accepted"))
        findings = statuses.join(
            hint_shuffle_join(segment_stats), "segment_id", "left"
        ).fillna({"n_cells": 0})
        run_concurrently(
            batch.sparkSession,
            [
                lambda: append_batch(predictions_table, predictions, batch_id),
                lambda: append_batch(findings_table, findings, batch_id),
            ],
        )

    return for_each_batch(segments, process_batch, findings_table.path, every)


def track_progress(
    score_log: DataFrame,
    segments: DataFrame,
    cells_table: Table,
    progress_table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each batch into a table with one row per cell, and append updated segment progress.

    A retry can lower a segment's maximum score, so progress must be recomputed from all its cells.
    The table is clustered and indexed by segment, so a batch reads and rewrites only the files that
    contain its segments. Other segments in those files are moved to separate files, so that later
    batches do not keep rewriting them.
    """
    index = FileIndex(cells_table, segment_id=F.col("segment_id"))

    def upsert_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        updates = checkpoint(
            _get_latest_per_cell(
                filter_inside_grids(batch, filter_valid_segments(segments))
            )
        )
        segment_ids = updates.select("segment_id").distinct()
        files = index.files_with(segment_ids)
        existing = (
            cells_table.read_files(files) if cells_table.exists() else updates.limit(0)
        )
        matched, unmatched = (
            join_lookup(existing, segment_ids, ["segment_id"], how)
            for how in ("semi", "anti")
        )
        merged = checkpoint(_get_latest_per_cell(matched.unionByName(updates)))
        clustered = merged.hint("rebalance", F.col("segment_id")).sortWithinPartitions(
            *CELL_KEY
        )
        cells_table.replace_files(files, clustered.unionByName(unmatched), batch_id)
        return as_changes(_compute_progress(merged), batch_id)

    scores = filter_usable_scores(score_log).selectExpr(
        *CELL_KEY, "scored_at", "score_id", "p", "scored_at AS first_at"
    )
    return append_stream(scores, progress_table, upsert_batch, every)


def _get_latest_per_cell(scores: DataFrame) -> DataFrame:
    return get_latest_records(
        scores, CELL_KEY, ["scored_at", "score_id"], first_at=F.min("first_at")
    )


def _compute_progress(cells: DataFrame) -> DataFrame:
    return cells.groupBy("segment_id", F.expr("bigint(n_x) * n_y AS n_cells")).agg(
        F.count("*").alias("n_scored"),
        F.count_if(is_positive()).alias("n_positive"),
        F.max("p").alias("p_max"),
        F.expr("IF(count(*) = bigint(n_x) * n_y, max(first_at), NULL) AS completed_at"),
    )


def count_scores(
    score_log: DataFrame, counts_table: Table, every: str | None = None
) -> StreamingQuery:
    """Append partial aggregates of new scores by slide and hour; see ``compute_hourly_throughput``."""

    def aggregate_batch(new_scores: DataFrame, batch_id: int) -> DataFrame:
        return new_scores.groupBy("pid", "hour_start").agg(
            F.count("*").alias("n_scores"),
            F.count("p").alias("n_usable"),
            F.count_if(is_positive()).alias("n_positive"),
            F.sum("p").alias("p_sum"),
        )

    projected = indexed(score_log).select(
        "score_id",
        "pid",
        period_start("scored_at", HOUR).alias("hour_start"),
        F.when(is_usable(), F.abs("p")).alias("p"),
    )
    return append_stream(
        deduplicate_stream(projected),
        counts_table,
        aggregate_batch,
        every,
        mode="update",
    )


def compute_hourly_throughput(partial_counts: DataFrame) -> DataFrame:
    """Return total, unusable and positive score counts and mean probability per slide and UTC hour."""
    return partial_counts.groupBy("pid", "hour_start").agg(
        F.expr("sum(n_scores) AS n_scores"),
        F.expr("sum(n_scores - n_usable) AS n_unusable"),
        F.expr("sum(n_positive) AS n_positive"),
        F.expr("try_divide(sum(p_sum), sum(n_usable)) AS p_mean"),
    )
