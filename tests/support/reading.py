"""Helpers for tracking the data that a job reads."""

import contextlib
import functools
from unittest import mock

from pyspark.sql import functions as F

from microtome.sources.table import Table


def track_pixel_reads(tiles_df):
    """Return the tiles with an accumulator that counts per-tile reads of the ``rgba`` column."""
    counter = tiles_df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def increment_counter():
        counter.add(1)
        return True

    tracked_df = tiles_df.withColumn("seen", increment_counter.asNondeterministic()())
    return (
        tracked_df.withColumn("rgba", F.when(F.col("seen"), F.col("rgba"))).drop(
            "seen"
        ),
        counter,
    )


def track_row_scans(df):
    """Return the rows with an accumulator that counts row scans, whichever columns are selected."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def increment_counter():
        counter.add(1)
        return True

    return df.filter(increment_counter.asNondeterministic()()), counter


@contextlib.contextmanager
def files_read(table_name):
    """Yield a list that captures a DataFrame for each read of the table's individual Parquet files."""
    captured_dfs, original = [], Table.read_files

    @functools.wraps(original)
    def read_files(table, files):
        df = original(table, files)
        if table.path.endswith(f"/{table_name}") and all(
            f.endswith(".parquet") for f in files
        ):
            captured_dfs.append(df)
        return df

    with mock.patch.object(Table, "read_files", read_files):
        yield captured_dfs
