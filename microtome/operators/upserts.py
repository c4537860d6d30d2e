"""Upserts into tables that have one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from microtome.operators.joins import KeyBloomFilter, hint_shuffle_join
from microtome.sources.table import LoadId, Table, get_source_file
from microtome.workspace import checkpoint

# Up to this many files, a full rewrite is faster than finding the affected files.
SMALL_TABLE_SETTING = "spark.microtome.smallTableFiles"
_SMALL_TABLE_FILES = 32


def upsert(
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    load_id: LoadId | None = None,
) -> Table:
    """Upsert rows into the table; ``merge_fn`` reduces existing and new rows to one per key.

    For a large table, only the keys are shuffled and only files containing an incoming key are
    rewritten. The other rows in those files are copied without a shuffle, so old rows stay
    clustered in files that later loads do not touch. Keys must not be null.
    """
    if table.contains(load_id):
        return table
    if not table.exists():
        return table.overwrite(merge_fn(updates_df), load_id)
    existing_df = table.read()
    small_table_threshold = int(
        table.spark.conf.get(SMALL_TABLE_SETTING, str(_SMALL_TABLE_FILES))
    )
    if len(existing_df.inputFiles()) <= small_table_threshold:
        return table.overwrite(merge_fn(existing_df.unionByName(updates_df)), load_id)

    update_keys_df = hint_shuffle_join(updates_df.select(*keys).distinct())
    existing_keys_df = existing_df.select(*keys, get_source_file().alias("_file"))
    matched_keys_df = checkpoint(
        existing_keys_df.join(update_keys_df, list(keys), "semi")
    )
    affected_files = [
        file for (file,) in matched_keys_df.select("_file").distinct().collect()
    ]
    flagged_df = KeyBloomFilter(matched_keys_df, keys).mark(
        table.read_files(affected_files), keys, "_known"
    )
    matched_df, unmatched_df = (
        flagged_df.filter(condition).drop("_known")
        for condition in ("_known", "NOT _known")
    )
    merged_df = merge_fn(matched_df.unionByName(updates_df))
    return table.replace_files(
        affected_files, merged_df.unionByName(unmatched_df), load_id
    )
