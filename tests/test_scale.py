"""Scalability tests for physical plan shape and skewed key distribution."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from microtome.functions.geometry import TILE_BYTES, patch_box
from microtome.operators.components import (
    FOUR_CONNECTIVITY,
    EIGHT_CONNECTIVITY,
    label_components,
)
from microtome.operators.grids import grid_cells, filter_valid_segments
from microtome.operators.heatmaps import smooth_scores
from microtome.operators.joins import (
    BROADCAST_SETTING,
    HOT_KEY_SETTING,
    KeyBloomFilter,
    join_lookup,
)
from microtome.operators.running import add_running_totals
from microtome.operators.slide_sets import TiledSlides
from microtome.operators.windows import bundle, unbundle
from microtome.plans import inputs
from microtome.sources.files import list_files
from microtome.sources.lab import read_input
from microtome.sources.rows import create_small_df
from microtome.sources.table import Table
from tests.support.brute_force import connected_components
from tests.support.compare import assert_rows_equal
from tests.support.expected import JOBS
from tests.support.labs import make_edge_case_tables, write_dataset
from tests.support.reading import track_pixel_reads
from tests.support.settings import configured

SALTED_JOIN_SETTINGS = {
    BROADCAST_SETTING: "0",
    HOT_KEY_SETTING: "500",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan(capsys):
    """Return a function that lists a DataFrame's physical plan nodes as (name, details) pairs."""

    def get_plan_nodes(df):
        capsys.readouterr()
        df.explain("formatted")
        return re.findall(
            r"^\(\d+\) (\w+)(.*?)\n\n", capsys.readouterr().out, re.M | re.S
        )

    return get_plan_nodes


def largest_partition_fraction(df):
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_tiles_df(spark, count, tx, ty):
    rgba_expr = f"binary(repeat('x', {TILE_BYTES})) AS rgba"
    df = spark.range(count, numPartitions=4)
    return df.selectExpr(
        "'a' AS pid", f"int({tx}) AS tx", f"int({ty}) AS ty", rgba_expr
    )


def make_identical_patches(spark, count):
    center_exprs = (
        "'a' AS pid",
        "0 AS zoom_level",
        "1000 AS x_center",
        "1000 AS y_center",
    )
    points_df = spark.range(count, numPartitions=40).selectExpr(*center_exprs)
    return points_df.withColumns(patch_box().as_columns())


def assert_compressed(df, column, n_tiles):
    """Assert that the column is non-empty and under 1% of the raw size of ``n_tiles`` tiles."""
    (n_bytes,) = df.agg(F.sum(F.octet_length(column))).first()
    assert 0 < n_bytes < n_tiles * TILE_BYTES / 100


@pytest.mark.parametrize("name", ["patch_normalize", "patch_zoom_levels"])
@pytest.mark.parametrize("copies, passes", [(5, 1), (20, 2)])
def test_pixels_are_scanned_and_shuffled_once_unless_heavily_duplicated(
    spark, tmp_path, plan, name, copies, passes
):
    tables = make_edge_case_tables()
    tables["slide_tiles"] = list(dict.fromkeys(tables["slide_tiles"])) * copies
    nodes = plan(JOBS[name](spark, write_dataset(tmp_path, **tables)))
    pixel_nodes = [node for node in nodes if re.search(r"\b(rgba|pixels)#", node[1])]
    counts = Counter(node_type for node_type, _ in pixel_nodes)
    assert (counts["Scan"], counts["Exchange"], counts["BroadcastExchange"]) == (
        passes,
        passes,
        0,
    )
    assert "In(pid" in dict(pixel_nodes)["Scan"]


@pytest.mark.parametrize(
    "name", ["heatmap_overlay", "slide_zoom_series", "segment_view", "patch_extract"]
)
def test_every_tile_is_read_once(spark, tmp_path, monkeypatch, name):
    tables = make_edge_case_tables()
    tables["slide_tiles"] = {
        row for row in tables["slide_tiles"] if row[0] in ("edge", "prép")
    }
    lab_dir = write_dataset(tmp_path, **tables)
    tiles_df, n_read = track_pixel_reads(read_input(spark, lab_dir, "slide_tiles"))
    monkeypatch.setattr(
        inputs, "TiledSlides", lambda listing, _: TiledSlides(listing, tiles_df)
    )
    assert len(JOBS[name](spark, lab_dir).toArrow())
    assert n_read.value == len(tables["slide_tiles"])


def test_slide_filter_is_pushed_down_to_scan(spark, odd, plan):
    nodes = plan(JOBS["slide_thumbnails"](spark, odd.folder, pids=["edge", "far"]))
    assert "In(pid, [edge,far])" in dict(nodes)["Scan"]


@pytest.mark.parametrize(
    "name",
    [
        "slide_thumbnails",
        "tile_integrity_report",
        "patch_coverage",
        "slide_reconciliation",
    ],
)
def test_tile_reports_do_not_shuffle_pixels(spark, odd, plan, name):
    nodes = plan(JOBS[name](spark, odd.folder))
    assert not [
        details
        for node_type, details in nodes
        if "Exchange" in node_type and "rgba#" in details
    ]


@pytest.mark.parametrize(
    "name",
    ["patch_worklist", "heatmap_dense", "score_audit", "auc_hard", "dataset_summary"],
)
def test_relational_jobs_avoid_python_udfs_and_non_equi_joins(spark, odd, plan, name):
    node_types = " ".join(
        node_type for node_type, _ in plan(JOBS[name](spark, odd.folder))
    )
    assert "Scan" in node_types and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", node_types
    )


def test_hotspots_apply_window_group_limit_before_shuffle(spark, odd, plan):
    nodes = plan(JOBS["heatmap_hotspots"](spark, odd.folder))
    assert any(
        node_type == "WindowGroupLimit" and "Partial" in details
        for node_type, details in nodes
    )


def test_list_files_prunes_content_column(spark, odd, plan):
    assert "content" not in dict(plan(list_files(spark, odd.folder)))["Scan"]


def test_unneeded_tiles_are_not_shuffled(spark):
    bundled_df = bundle(
        make_identical_patches(spark, 1),
        make_tiles_df(spark, 4096, "id % 64", "id DIV 64"),
        None,
    )
    assert bundled_df.where("pixels IS NOT NULL").count() == 5 * 5


def test_tiles_needed_at_multiple_zoom_levels_are_compressed_before_shuffle(spark):
    box_exprs = "'a' AS pid", "int(id) AS zoom_level", "0L AS `left`", "0L AS top"
    windows_df = spark.range(3).selectExpr(*box_exprs, "256 AS width", "256 AS height")
    bundled_df = bundle(
        windows_df, make_tiles_df(spark, 256, "id % 16", "id DIV 16"), None
    )
    assert_compressed(bundled_df, "pixels", 256)


def test_full_size_tiles_are_compressed_before_shuffle(spark):
    bundled_df = bundle(
        make_identical_patches(spark, 1),
        make_tiles_df(spark, 1024, "id % 32", "id DIV 32"),
        None,
    )
    assert_compressed(bundled_df, "pixels", 5 * 5)


def test_zoomed_patches_are_extracted_from_compressed_chips(
    spark, tmp_path, monkeypatch
):
    tables, bundled_dfs = make_edge_case_tables(), []
    tables["slide_tiles"] = {
        (*row[:3], b"x" * TILE_BYTES, row[4]) for row in tables["slide_tiles"]
    }

    def spy_bundle(*args):
        bundled_dfs.append(bundle(*args))
        return bundled_dfs[-1]

    monkeypatch.setattr("microtome.operators.windows.bundle", spy_bundle)
    JOBS["patch_zoom_levels"](spark, write_dataset(tmp_path, **tables))
    max_size_ratio = F.expr(
        "max(octet_length(pixels) / size(slots) / shiftright(12288, 2 * zoom_level))"
    )
    ratio_by_level = dict(
        bundled_dfs[0].groupBy("zoom_level").agg(max_size_ratio).collect()
    )
    assert set(ratio_by_level) == {1, 2} and max(ratio_by_level.values()) < 0.1


@pytest.mark.parametrize("name", ["whole_slide_scoring", "patch_extract"])
def test_tiles_are_compressed_before_partitioned_write(
    spark, tmp_path, monkeypatch, name
):
    tables = make_edge_case_tables()
    max_lengths = []
    original_overwrite = Table.overwrite
    tables["slide_tiles"] = {
        (*row[:3], b"x" * TILE_BYTES, row[4]) for row in tables["slide_tiles"]
    }

    def spy_overwrite(table, df, *args):
        if table.partition_by:
            (pixel_col,) = (column for column, dtype in df.dtypes if dtype == "binary")
            max_lengths.extend(df.agg(F.max(F.octet_length(pixel_col))).first())
        return original_overwrite(table, df, *args)

    monkeypatch.setattr(Table, "overwrite", spy_overwrite)
    assert JOBS[name](spark, write_dataset(tmp_path, **tables)).count()
    assert len(max_lengths) == 1 and max_lengths[0] < TILE_BYTES / 100


def test_hot_location_is_split_and_tiles_are_deduplicated(spark):
    bundled_df = bundle(
        make_identical_patches(spark, 2000), make_tiles_df(spark, 5000, 15, 15), None
    )
    lane_counts = (
        bundled_df.groupBy("_lane").agg(F.count("window"), F.count("pixels")).collect()
    )
    assert sum(n_windows for _, n_windows, _ in lane_counts) == 2000
    assert all(
        n_windows <= 400 and n_tiles == 1 for _, n_windows, n_tiles in lane_counts
    )


@pytest.mark.parametrize("level", [0, 1, 2])
def test_skewed_block_is_split_with_bounded_tile_replication(spark, level):
    box_exprs = (
        "'a' AS pid",
        f"{level} AS zoom_level",
        "id % 64 * 32 AS `left`",
        "id DIV 64 * 32 AS top",
    )
    windows_df = spark.range(4096).selectExpr(
        *box_exprs, "299 AS width", "299 AS height"
    )
    tiles_df = make_tiles_df(
        spark, 1024, f"id % 32 * {1 << level}", f"id DIV 32 * {1 << level}"
    )

    def count_per_lane(batches):
        for tiles, windows in unbundle(batches):
            yield pa.record_batch(
                {"n_tiles": [len(tiles)], "n_windows": [len(list(windows))]}
            )

    counts_df = bundle(windows_df, tiles_df, None).mapInArrow(
        count_per_lane, "n_tiles long, n_windows long"
    )
    n_tiles, n_windows = zip(*counts_df.collect())
    assert sum(n_windows) == 4096 and max(n_windows) <= 400
    assert 1024 <= sum(n_tiles) < 5 * 1024


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    marked_df = KeyBloomFilter(spark.range(500_000), ["id"]).mark(
        spark.range(1_000_000), ["id"], "found"
    )
    n_true_positives, n_matches = (
        marked_df.where("found").selectExpr("count_if(id < 500000)", "count(*)").first()
    )
    assert n_true_positives == 500_000 and n_matches - n_true_positives < 500


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_too_large_to_broadcast_uses_salted_join(spark, how):
    skewed_df = spark.range(30_000, numPartitions=32).selectExpr(
        "IF(id % 2 = 0, 1, id % 200) AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    with configured(spark, SALTED_JOIN_SETTINGS):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
        assert largest_partition_fraction(joined_df) < 0.35
        assert Counter(joined_df.collect()) == Counter(
            skewed_df.join(lookup_df, "key", how).collect()
        )


def test_large_grid_is_distributed_across_partitions(spark):
    bounds = "0 AS x_min", "500000 AS x_max", "0 AS y_min", "500000 AS y_max"
    segment_df = spark.range(1).selectExpr("id AS segment_id", "'a' AS pid", *bounds)
    cells_df = grid_cells(filter_valid_segments(segment_df), from_corner=True)
    assert tuple(cells_df.agg(F.count("*"), F.min("x_center")).first()) == (
        1673**2,
        149,
    )
    assert largest_partition_fraction(cells_df) <= max(
        2 / spark.sparkContext.defaultParallelism, 0.1
    )


def test_running_totals_carry_over_between_slices(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, id % 7, 3) AS key", "hash(id) AS v"
    )
    key_window = Window.partitionBy("key")
    expected_cols = {
        "low": F.min("v").over(key_window.orderBy("id")),
        "sum": F.sum("v").over(key_window.orderBy("id")),
        "sum_total": F.sum("v").over(key_window),
    }
    actual_df = add_running_totals(
        df, ["key"], ["id"], {"sum": F.col("v")}, {"low": F.col("v")}
    )
    assert_rows_equal(actual_df, df.withColumns(expected_cols))


@pytest.mark.parametrize(
    "touching, density", [(FOUR_CONNECTIVITY, 0.6), (EIGHT_CONNECTIVITY, 0.42)]
)
def test_labels_connected_components_spanning_many_blocks(spark, touching, density):
    cells = list(
        map(tuple, np.argwhere(np.random.default_rng(4).random((60, 60)) < density))
    )
    rows = [{"key": 1, "a": a, "b": b} for a, b in cells]
    labelled_df = label_components(
        create_small_df(spark, rows, "key int, a int, b int"),
        "key",
        ("a", "b"),
        touching,
        block=4,
    )
    components_df = (
        labelled_df.groupBy("component")
        .agg(F.collect_set(F.struct("a", "b")))
        .sort("component")
    )
    offsets = [*touching, *[(-a, -b) for a, b in touching]]
    assert [set(row[1]) for row in components_df.collect()] == list(
        map(set, connected_components(cells, offsets))
    )


def test_smoothing_is_independent_of_block_size(spark):
    cell_exprs = "1L AS segment_id", "int(id DIV 30) AS i", "int(id % 30) AS j"
    scores_df = (
        spark.range(900)
        .where("hash(id) % 5 != 0")
        .selectExpr(*cell_exprs, "float(sin(id)) AS p")
    )
    assert_rows_equal(
        smooth_scores(scores_df, 5, block=7), smooth_scores(scores_df, 5), 1e-12
    )
