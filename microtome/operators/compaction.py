"""Compact a table's small files into fewer, larger ones."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtome.operators.joins import join_lookup
from microtome.sources.rows import create_small_df
from microtome.sources.signatures import fingerprint
from microtome.sources.table import Table, get_source_file
from microtome.workspace import run_concurrently

TARGET_FILE_BYTES = 64 << 20


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Table:
    """Merge files under half the target size within each partition; larger files are not read.

    The new files replace the old ones only after their row fingerprints are verified to match.
    """
    groups = _plan_file_groups(table, target_bytes)
    if not groups:
        return table
    files = [file for group in groups for file in group]
    source_df = table.read_files(files)
    if table.partition_by is None:
        compacted_df = source_df.coalesce(len(groups))
    else:
        assignments = [
            {"_file": file, "_group": i}
            for i, group in enumerate(groups)
            for file in group
        ]
        lookup_df = create_small_df(
            table.spark, assignments, "_file string, _group int"
        )
        assigned_df = join_lookup(
            source_df.withColumn("_file", get_source_file()), lookup_df, ["_file"]
        )
        compacted_df = assigned_df.repartitionById(len(groups), "_group").select(
            *source_df.columns
        )

    def verify_rows_unchanged(written_df: DataFrame) -> None:
        old_fingerprint, new_fingerprint = run_concurrently(
            table.spark,
            [lambda: fingerprint(source_df), lambda: fingerprint(written_df)],
        )
        if old_fingerprint != new_fingerprint:
            raise RuntimeError(f"compaction would change the rows of {table.path}")

    return table.replace_files(files, compacted_df, check=verify_rows_unchanged)


def _plan_file_groups(table: Table, target_bytes: int) -> list[list[str]]:
    """Bin-pack each partition's small files into groups of at most ``target_bytes``.

    Only the file listing is collected to the driver, as it is when planning any table scan.
    """
    small_files_df = table.files().filter(F.col("size_bytes") * 2 < target_bytes)
    sorted_files = sorted(small_files_df.select("part", "file", "size_bytes").collect())
    groups = []
    for _, entries in itertools.groupby(sorted_files, lambda entry: entry.part):
        remaining_bytes = -1
        for entry in entries:
            if entry.size_bytes > remaining_bytes:
                groups.append([])
                remaining_bytes = target_bytes
            groups[-1].append(entry.file)
            remaining_bytes -= entry.size_bytes
    return [group for group in groups if len(group) > 1]
