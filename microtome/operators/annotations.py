"""Parse coordinate list lines into labelled points."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtome.functions.names import (
    coordinate_error_reason,
    parse_coordinates,
    is_coordinate_line,
)
from microtome.operators.grouping import get_latest_records, top
from microtome.operators.upserts import upsert
from microtome.sources.table import Table
from microtome.workspace import run_concurrently

# Class label for each coordinate list: 0 is normal tissue, 1 is tumour.
TRAINING_LISTS = {"normal_train.txt": 0, "tumor_train.txt": 1}
VALIDATION_LISTS = {"normal_valid.txt": 0, "tumor_valid.txt": 1}
ALL_LISTS = TRAINING_LISTS | VALIDATION_LISTS

CENTER_KEY = ("pid", "x_center", "y_center")


def parse_labelled_points(
    lines: DataFrame, list_labels: Mapping[str, int] = TRAINING_LISTS
) -> DataFrame:
    """Parse the valid lines of the given lists into ``pid``, centre coordinates and ``label``."""
    label_map = F.create_map(
        *[F.lit(entry) for pair in list_labels.items() for entry in pair]
    )
    return (
        lines.filter(
            F.col("list_name").isin(*list_labels) & is_coordinate_line("line_text")
        )
        .withColumns(
            {**parse_coordinates("line_text"), "label": label_map[F.col("list_name")]}
        )
        .drop("line_text")
    )


def rejected_lines(
    lines: DataFrame, list_labels: Mapping[str, int] = ALL_LISTS
) -> DataFrame:
    """Return exactly the lines that ``parse_labelled_points`` drops, each with a ``reason``."""
    is_unknown_list = ~F.col("list_name").isin(*list_labels)
    reason = F.when(is_unknown_list, "unknown_list").otherwise(
        coordinate_error_reason("line_text")
    )
    return lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def store_labels(lines: DataFrame, labels: Table, quarantine: Table) -> None:
    """Overwrite ``labels`` with the training points and ``quarantine`` with the rejected lines."""
    run_concurrently(
        lines.sparkSession,
        [
            lambda: labels.overwrite(parse_labelled_points(lines)),
            lambda: quarantine.overwrite(rejected_lines(lines)),
        ],
    )


def preview_lists(lines: DataFrame, n_bytes: int) -> DataFrame:
    """Return each list's line count, file size and first ``n_bytes`` bytes (``head``)."""
    terminated_df = lines.withColumn("text", F.concat_ws("", "line_text", F.lit("\n")))
    sizes_df = terminated_df.groupBy("list_name").agg(
        F.count("*").alias("n_lines"), F.sum(F.octet_length("text")).alias("n_bytes")
    )
    # Every line and character is at least one byte, so the head needs at most n_bytes of each.
    prefixes_df = terminated_df.select(
        "list_name", "line_id", F.substring("text", 1, n_bytes).alias("text")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "text")))["text"]
    head = F.substring(F.array_join(sorted_lines, "").cast("binary"), 1, n_bytes)
    first_lines_by_list = top(prefixes_df, ["list_name"], ["line_id"], n_bytes).groupBy(
        "list_name"
    )
    return sizes_df.join(first_lines_by_list.agg(head.alias("head")), "list_name")


def upsert_labels(table: Table, points: DataFrame, load_name: str) -> Table:
    """Upsert a batch of points, keeping one row per centre with its latest label."""
    updates_df = points.select(
        *CENTER_KEY,
        "label",
        "line_id",
        "delivered_at",
        F.lit(1).cast("long").alias("n_lines"),
        F.lit(False).alias("conflicting"),
    )
    return upsert(table, updates_df, CENTER_KEY, _get_latest_labels, load_name)


def _get_latest_labels(rows: DataFrame) -> DataFrame:
    return get_latest_records(
        rows,
        CENTER_KEY,
        ["delivered_at", "line_id"],
        n_lines=F.sum("n_lines"),
        conflicting=F.bool_or("conflicting") | (F.min("label") != F.max("label")),
    )
