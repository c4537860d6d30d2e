"""File pruning for clustered tables: find the files that contain given keys and skip the rest."""

from pyspark.sql import Column, DataFrame

from microtome.operators.compaction import compact
from microtome.operators.joins import hint_shuffle_join
from microtome.sources.table import Table, get_source_file

_APPENDS_PER_COMPACTION = 100


class FileIndex:
    """A small sidecar table with one row per data file and distinct value of ``keys``.

    New writes are indexed lazily on lookup, so a failure between the table commit and the index
    commit is harmless.
    """

    def __init__(self, table: Table, **keys: Column):
        self._table, self._keys = table, keys
        self._index = Table(
            table.spark, f"{table.path}/_index", made_from=table.made_from
        )

    def files_with(self, lookup_df: DataFrame) -> list[str]:
        """Return the table's current files that contain any of the keys in ``lookup_df``."""
        entries = set(self._table.entries())
        if not entries:
            return []
        self._catch_up(entries)
        keys_df = hint_shuffle_join(lookup_df.select(*self._keys).distinct())
        matched_df = (
            self._index.read()
            .join(keys_df, list(self._keys), "semi")
            .select("file")
            .distinct()
        )
        return [
            file
            for (file,) in matched_df.collect()
            if {file, file.rpartition("/")[0]} & entries
        ]

    def _catch_up(self, entries: set[str]) -> None:
        keys = [key.alias(name) for name, key in self._keys.items()]
        for write_id in {entry.partition("/")[0] for entry in entries} - set(
            self._index.loads()
        ):
            unindexed_df = self._table.read_files(
                [entry for entry in entries if entry.startswith(write_id)]
            )
            self._index.append(
                unindexed_df.select(*keys, get_source_file().alias("file")).distinct(),
                write_id,
            )
            if len(self._index.loads()) % _APPENDS_PER_COMPACTION == 0:
                compact(self._index)
