"""Score log validation and deduplication, and per-slide score aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microtome.functions.geometry import (
    PATCH,
    ceil_div,
    explode_range,
    floor_div,
    level_scale,
)
from microtome.functions.names import parse_grid_index
from microtome.functions.times import utc_date
from microtome.operators.grids import (
    CELL_KEY,
    grid_cells,
    filter_valid_segments,
    with_shape,
)
from microtome.operators.grouping import get_latest_records, top
from microtome.operators.joins import join_lookup, hint_shuffle_join
from microtome.operators.running import add_running_totals

# Sketch sizes: rank error within 0.1%, and distinct counts with a standard error below 1%.
_QUANTILE_ACCURACY = 1000
_DISTINCT_LOG_BUCKETS = 14


def is_probability() -> Column:
    """Check that ``p`` is in [0, 1]. Never null, and false for NaN, which Spark sorts last."""
    return F.col("p").isNotNull() & F.col("p").between(0, 1)


def is_usable() -> Column:
    """Check that a row from ``indexed`` has a valid grid index and probability. Never null."""
    return is_probability() & F.col("i").isNotNull()


def is_positive() -> Column:
    """Check whether ``p`` classifies the patch as tumor."""
    return F.col("p") > 0.5


def indexed(log_df: DataFrame) -> DataFrame:
    """Add the grid indices ``i`` and ``j``, parsed from ``i_j``."""
    return log_df.withColumns(parse_grid_index("i_j"))


def filter_usable_scores(log_df: DataFrame) -> DataFrame:
    """Return the rows with a valid grid index and probability."""
    return indexed(log_df).filter(is_usable()).drop("i_j")


def filter_unusable_scores(log_df: DataFrame) -> DataFrame:
    """Return the rows with an invalid grid index or probability, with a ``reason`` column."""
    reason = F.when(is_probability(), "bad_index").otherwise("bad_probability")
    return (
        indexed(log_df)
        .filter(~is_usable())
        .select(*log_df.columns, reason.alias("reason"))
    )


def newest_per_cell(usable: DataFrame) -> DataFrame:
    """Return the latest score for each cell, breaking ties by ``score_id``."""
    return get_latest_records(usable, CELL_KEY, ["scored_at", "score_id"])


def get_current_scores(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest usable ``p`` for each cell, plus the given columns from the same row."""
    usable_df = filter_usable_scores(log_df).select(
        *CELL_KEY, "scored_at", "score_id", *columns, "p"
    )
    return newest_per_cell(usable_df).drop("scored_at", "score_id")


def filter_inside_grids(cells_df: DataFrame, grids_df: DataFrame) -> DataFrame:
    """Keep the cells within their segment's grid bounds, adding ``n_x`` and ``n_y``."""
    shapes_df = grids_df.select("segment_id", "n_x", "n_y")
    return join_lookup(cells_df, shapes_df, ["segment_id"]).filter(
        "i < n_x AND j < n_y"
    )


def find_unscored_cells(segments_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return grid cells with no usable score; ``attempted`` flags those with a failed attempt."""
    indexed_df = indexed(log_df).filter("i IS NOT NULL")
    attempts_df = indexed_df.groupBy(*CELL_KEY).agg(
        F.bool_or(is_probability()).alias("succeeded")
    )
    return (
        grid_cells(filter_valid_segments(segments_df))
        .join(hint_shuffle_join(attempts_df), list(CELL_KEY), "left")
        .filter("succeeded IS NOT TRUE")
        .withColumn("attempted", F.col("succeeded").isNotNull())
        .drop("succeeded")
    )


def audit_scores(segments_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Report each segment's status, log row counts by outcome, and number of unscored cells."""
    index_cols = [F.when(is_probability(), F.col(index)).alias(index) for index in "ij"]
    scores_df = (
        indexed(log_df)
        .groupBy("segment_id", *index_cols, "score_id")
        .agg(F.count("*").alias("n_rows"))
    )
    cells_df = scores_df.groupBy(*CELL_KEY).agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_ids")
    )
    shapes_df = with_shape(segments_df)
    counts_df = (
        join_lookup(
            cells_df,
            shapes_df.select("segment_id", "n_x", "n_y"),
            ["segment_id"],
            "left",
        )
        .groupBy("segment_id")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_rows - n_ids) AS n_repeats"),
            F.expr("sum(IF(i IS NULL, n_ids, 0)) AS n_unusable"),
            F.expr("sum(IF(i IS NULL, 0, n_ids - 1)) AS n_superseded"),
            F.expr("count_if(i < n_x AND j < n_y) AS n_placed"),
            F.expr("count(i) - count_if(i < n_x AND j < n_y) AS n_stray"),
        )
    )
    count_cols = counts_df.columns[1:]
    status = (
        F.when(F.col("n_cells").isNull(), "unknown")
        .when(F.col("n_cells") == 0, "invalid")
        .when(F.col("n_cells") == F.col("n_placed"), "complete")
        .otherwise("incomplete")
    )
    n_missing = F.expr("coalesce(n_cells, 0) - n_placed AS n_missing")
    joined_df = counts_df.join(
        shapes_df.select("segment_id", "n_cells"), "segment_id", "full"
    )
    return joined_df.fillna(0, count_cols).select(
        "segment_id", status.alias("status"), *count_cols, n_missing
    )


def find_hotspots(scores_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` scores for each slide."""
    return top(scores_df, ["pid"], [F.desc("p"), *CELL_KEY], k)


def compute_tumor_burden(scores_df: DataFrame) -> DataFrame:
    """Compute each slide's positive cell count and its mean, exact median and maximum score."""
    counts_df = scores_df.groupBy("pid", "p", "segment_id").agg(F.count("*").alias("n"))
    ranked_df = add_running_totals(
        counts_df, ["pid"], ["p", "segment_id"], {"rank": F.col("n")}
    )
    n, p = F.col("n"), F.col("p").cast("double")
    n_positive = F.sum(F.when(is_positive(), n).otherwise(0))
    return ranked_df.groupBy("pid").agg(
        F.count_distinct("segment_id").alias("n_segments"),
        F.sum(n).alias("n_cells"),
        n_positive.alias("n_positive"),
        (n_positive / F.sum(n)).alias("positive_share"),
        (F.sum(n * p) / F.sum(n)).alias("p_mean"),
        F.min(F.when(F.col("rank") >= ceil_div("rank_total", 2), p)).alias("p_median"),
        F.max(p).alias("p_max"),
    )


def _get_mosaic_coords(bin_size: Column | int) -> list[Column]:
    return [
        floor_div("x_center", bin_size).alias("gx"),
        floor_div("y_center", bin_size).alias("gy"),
    ]


def build_mosaic(scores_df: DataFrame, n_levels: int) -> DataFrame:
    """Bin the scores of all segments into one grid per slide, doubling the bin size per level."""
    levels_df = scores_df.withColumn("zoom_level", explode_range(F.lit(n_levels)))
    bins_df = levels_df.groupBy(
        "pid", "zoom_level", *_get_mosaic_coords(PATCH * level_scale())
    ).agg(
        F.count("*").alias("n_scores"),
        F.count_distinct("segment_id").alias("n_segments"),
        F.avg("p").alias("p_mean"),
        F.max("p").cast("double").alias("p_max"),
    )
    return bins_df.withColumns(
        {index: F.col(index).cast("int") for index in ("gx", "gy")}
    )


def compute_label_agreement(points_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Count the points that fall in scored bins and in positive bins, per slide and label."""
    bins_df = scores_df.groupBy("pid", *_get_mosaic_coords(PATCH)).agg(
        F.max("p").cast("double").alias("p")
    )
    counts_df = points_df.groupBy("pid", "label", *_get_mosaic_coords(PATCH)).agg(
        F.count("*").alias("n")
    )
    n = F.col("n")
    n_covered = F.sum(F.when(F.col("p").isNotNull(), n).otherwise(0))
    return (
        counts_df.join(hint_shuffle_join(bins_df), ["pid", "gx", "gy"], "left")
        .groupBy("pid", "label")
        .agg(
            F.sum(n).alias("n_points"),
            n_covered.alias("n_covered"),
            F.sum(F.when(is_positive(), n).otherwise(0)).alias("n_flagged"),
            F.try_divide(F.sum(n * F.col("p")), n_covered).alias("value_mean"),
        )
    )


def estimate_percentiles(log_df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the logged probabilities, using one mergeable sketch per slide."""
    estimates = F.percentile_approx(
        "p", [q / 100 for q in percentiles], _QUANTILE_ACCURACY
    )
    by_slide = log_df.filter(is_probability()).groupBy("pid")
    return (
        by_slide.agg(F.count("*").alias("n"), estimates.alias("estimate"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select("pid", "n", F.inline(F.arrays_zip("percentile", "estimate")))
        .select("pid", "percentile", "n", "estimate")
    )


def build_daily_sketches(log_df: DataFrame) -> DataFrame:
    """Compute the score count and a HyperLogLog sketch of distinct patches per UTC day."""
    patch_hash = F.xxhash64("pid", "x_center", "y_center")
    by_day = log_df.filter(is_probability()).groupBy(
        utc_date("scored_at").alias("scored_on")
    )
    return by_day.agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(patch_hash, _DISTINCT_LOG_BUCKETS).alias("sketch"),
    )


def estimate_distinct_patches(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct patch counts. A day may have multiple sketches."""
    daily_df = sketches_df.groupBy("scored_on").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("scored_on"))
    return daily_df.select(
        "scored_on",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("n_patches"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_patches_to_date"),
    )
