"""Tests that table writes are atomic and that compaction preserves all rows."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from microtome.operators import compaction
from microtome.operators.compaction import compact
from microtome.plans import features
from microtome.sources.documents import Document, Folder
from microtome.sources.lab import read_input
from microtome.sources.table import Table
from microtome.workspace import resolve_output_folder, get_shared_folder
from tests.support.compare import assert_rows_equal
from tests.support.labs import SPECIAL_CHARS_ID


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, tmp_path).overwrite(spark.range(3))
    failing_df = spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id")
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert collect_sorted_ids(Table(spark, tmp_path).read()) == [0, 1, 2]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_table_can_be_overwritten_from_itself(spark, tmp_path, file_format):
    table = Table(spark, tmp_path / "a b", file_format=file_format).overwrite(
        spark.range(3)
    )
    old_df = table.read()
    old_locations = table.locations()
    table.overwrite(old_df.filter("id > 0"))
    assert (collect_sorted_ids(table.read()), collect_sorted_ids(old_df)) == (
        [1, 2],
        [0, 1, 2],
    )
    assert table.unused_folders() == old_locations


@pytest.mark.parametrize("first, second", [("monday", "tuesday"), (0, 1)])
def test_append_is_idempotent_per_load_id(spark, tmp_path, first, second):
    for load_id, start in ((first, 0), (first, 1), (second, 2), (first, 3)):
        Table(spark, tmp_path).append(spark.range(start, start + 1), load_id)
    assert collect_sorted_ids(Table(spark, tmp_path).read()) == [0, 2]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="does not fit"):
        table.append(spark.range(1)).append(spark.range(1).selectExpr("string(id)"))
    assert collect_sorted_ids(table.read()) == [0]


def test_supports_arbitrary_string_partition_values(spark, tmp_path):
    names = ["a", "A", "", "007", "7", SPECIAL_CHARS_ID]
    df = spark.range(6).withColumn("name", F.lit(names)[F.col("id").cast("int")])
    table = Table(spark, tmp_path, partition_by="name").overwrite(df)
    table.replace_partitions(df.filter("name = 'A'").withColumn("id", F.col("id") + 10))
    assert [collect_sorted_ids(table.read(name)) for name in [*names, "b"]] == [
        [0],
        [11],
        [2],
        [3],
        [4],
        [5],
        [],
    ]


def test_document_retains_all_versions(spark, tmp_path):
    for value in range(3):
        Document(spark, str(tmp_path)).write({"value": value})
    assert Document(spark, str(tmp_path)).read() == {"value": 2}
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_text("00000002.json", "{}")


def test_compaction_merges_small_files_and_skips_large_files(spark, tmp_path):
    def make_hashed_ids_df(n_rows, n_files):
        return spark.range(n_rows, numPartitions=n_files).selectExpr(
            "xxhash64(id) AS id"
        )

    table = Table(spark, tmp_path).append(make_hashed_ids_df(20_000, 1))
    (large_file,) = table.files().collect()
    ids_before = collect_sorted_ids(table.append(make_hashed_ids_df(12_000, 12)).read())
    files = compact(table, target_bytes=60_000).files().collect()
    assert large_file in files and len(files) == 3
    assert collect_sorted_ids(table.read()) == ids_before
    assert sorted(compact(table, target_bytes=60_000).files().collect()) == sorted(
        files
    )


def test_compaction_splits_large_partition_of_identical_rows(spark, tmp_path):
    df = spark.range(12, numPartitions=12).selectExpr("'hot' AS name", "7L AS id")
    table = Table(spark, tmp_path, partition_by="name").append(df)
    compact(table, target_bytes=4 * table.files().first().size_bytes)
    assert table.files().count() == 3
    assert collect_sorted_ids(table.read("hot")) == [7] * 12


def test_compaction_aborts_on_fingerprint_mismatch(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path).append(spark.range(4, numPartitions=4))
    monkeypatch.setattr(compaction, "fingerprint", lambda df: object())
    with pytest.raises(RuntimeError, match="would change"):
        compact(table)
    assert table.files().count() == 4


def test_compacts_each_experiment_to_one_file_without_data_loss(spark, lab, tmp_path):
    result_df = features.feature_table_compact(spark, lab.folder, tmp_path)
    expected = lab.sql(
        """SELECT experiment, count(*) AS n_rows, sum(coalesce(len(features), 0)) AS n_values,
                  min(vector_id) AS min_id, max(vector_id) AS max_id, 1 AS files_after
        FROM patch_vectors GROUP BY experiment"""
    )
    assert_rows_equal(result_df.select(expected.column_names), expected)
    stored_df = Table(spark, tmp_path / "vectors").read()
    assert read_input(spark, lab.folder, "patch_vectors").exceptAll(stored_df).isEmpty()
    file_sizes = [
        Path(uri.removeprefix("file://")).stat().st_size
        for uri in stored_df.inputFiles()
    ]
    assert sorted(row.bytes_after for row in result_df.collect()) == sorted(file_sizes)


def test_default_output_folder_is_unique_and_under_checkpoint_dir(spark):
    first, second = (resolve_output_folder(spark, "job") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
