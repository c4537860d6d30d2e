"""Split a growing log into named loads, so jobs commit incrementally and can be rerun safely."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microtome.functions.times import DAY, utc_week
from microtome.sources.signatures import checksum
from microtome.sources.table import Table


class LoadBatch(NamedTuple):
    """A load's name, as recorded in the commit log, and the filter that selects its rows."""

    name: str
    condition: Column


def ingest_delivery(
    delivery_df: DataFrame, key: str, n_loads: int, folder: str, *targets: Table
) -> list[tuple[str, DataFrame]]:
    """Ingest a delivery and return the name and rows of each load still pending for any target.

    Rows with a previously unseen ``key`` are hashed into ``n_loads`` new loads and appended to the
    folder's ``journal`` table in one commit. A delivery may therefore be the full log or any
    subset of it, with keys in any order. Interrupted loads are resumed from the journal regardless
    of what is delivered next.
    """
    journal = Table(delivery_df.sparkSession, f"{folder}/journal", partition_by="_load")
    new_df = journal.absent(delivery_df, [key])
    if not journal.exists() or not new_df.isEmpty():
        delivery_id = f"delivery{len(journal.loads()) + 1}_of_{n_loads}"
        bucket = F.pmod(F.xxhash64(key), F.lit(n_loads))
        journal.append(
            new_df.withColumn("_load", F.concat_ws("_", F.lit(delivery_id), bucket)),
            delivery_id,
        )
    load_names = [
        f"{prefix}_{i}"
        for prefix in journal.loads()
        for i in range(int(prefix.split("_")[-1]))
    ]
    return [
        (name, journal.read(name).drop("_load"))
        for name in load_names
        if not all(target.contains(name) for target in targets)
    ]


def split_into_weekly_loads(log_df: DataFrame, timestamp_col: str) -> list[LoadBatch]:
    """Split the log into one load per UTC week, starting on Monday.

    Load names include a checksum, so a week whose rows have changed gets a new name.
    """
    weeks_df = log_df.groupBy(utc_week(timestamp_col).alias("monday")).agg(
        checksum(log_df).alias("content")
    )
    weeks = sorted(
        weeks_df.select("monday", "content", F.unix_date("monday")).collect()
    )
    loads = [
        LoadBatch(
            f"week-{monday}:{week_checksum}",
            _in_time_range(timestamp_col, day * DAY, (day + 7) * DAY),
        )
        for monday, week_checksum, day in weeks
    ]
    # An empty load ensures the target tables are created even when there are no rows.
    return loads or [LoadBatch("no-rows", F.lit(False))]


def _in_time_range(timestamp_col: str, start_micros: int, end_micros: int) -> Column:
    """Build a half-open time range filter, using literal bounds to allow predicate pushdown."""
    start, end = (
        F.timestamp_micros(F.lit(bound)) for bound in (start_micros, end_micros)
    )
    return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)
