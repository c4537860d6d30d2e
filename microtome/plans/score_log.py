"""Jobs that maintain and monitor the score log.

A logged score is *usable* if it has a valid probability and a well-formed grid index. A cell's
latest usable score is its *current* score.
"""

from pyspark.sql import DataFrame, SparkSession

from microtome.operators.grids import CELL_KEY
from microtome.operators.scores import (
    estimate_percentiles,
    audit_scores,
    build_daily_sketches,
    estimate_distinct_patches,
    newest_per_cell,
    find_unscored_cells,
    filter_unusable_scores,
    filter_usable_scores,
)
from microtome.operators.upserts import upsert
from microtome.sources.lab import read_input
from microtome.sources.loads import ingest_delivery
from microtome.sources.table import Table
from microtome.workspace import resolve_output_folder


def score_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert the log into ``scores``, reducing retries and duplicates to each cell's current score.

    Unusable rows are deduplicated and written to ``quarantine``. Rows not seen by a previous run
    are merged in ``n_loads`` commits, regardless of their ids.
    """
    output_dir = resolve_output_folder(spark, "score_upsert", out_dir)
    scores = Table(spark, f"{output_dir}/scores")
    quarantine = Table(spark, f"{output_dir}/quarantine")
    score_log = read_input(spark, data_dir, "cell_scores")
    for load_name, load_df in ingest_delivery(
        score_log, "score_id", n_loads, output_dir, scores, quarantine
    ):
        quarantine.append(filter_unusable_scores(load_df).distinct(), load_name)
        upsert(
            scores, filter_usable_scores(load_df), CELL_KEY, newest_per_cell, load_name
        )
    return scores.read().drop("scored_at")


def scoring_resume_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unscored grid cells, so that a resumed run can skip completed work.

    ``attempted`` marks the cells that have a failed scoring attempt in the log.
    """
    segments = read_input(spark, data_dir, "scoring_segments")
    return find_unscored_cells(segments, read_input(spark, data_dir, "cell_scores"))


def score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run for duplicate, unusable, superseded, out-of-grid and missing scores.

    Returns one row per requested or logged segment, with a ``status`` of unknown, invalid,
    complete or incomplete.
    """
    segments = read_input(spark, data_dir, "scoring_segments")
    return audit_scores(segments, read_input(spark, data_dir, "cell_scores"))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of each slide's logged probabilities for drift monitoring.

    Returns five percentiles per slide, each a logged value with a rank error of at most 0.1%.
    """
    return estimate_percentiles(
        read_input(spark, data_dir, "cell_scores"), (5, 25, 50, 75, 95)
    )


def scored_patches_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Estimate the daily and cumulative number of distinct patches scored.

    Daily sketches are stored in ``days``. If ``delivery`` is set, the log must contain only scores
    not seen by a previous run, and their sketches are appended once per delivery name. This avoids
    rereading earlier scores, and late-arriving scores still count towards the day they were scored.
    """
    sketch_table = Table(
        spark, f"{resolve_output_folder(spark, 'scored_patches_approx', out_dir)}/days"
    )
    sketches = build_daily_sketches(read_input(spark, data_dir, "cell_scores"))
    updated_table = (
        sketch_table.overwrite(sketches)
        if delivery is None
        else sketch_table.append(sketches, delivery)
    )
    return estimate_distinct_patches(updated_table.read())
