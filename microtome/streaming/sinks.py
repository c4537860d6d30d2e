"""Exactly-once streaming sinks: each micro-batch is written to a table as an idempotent load."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from microtome.operators.compaction import compact
from microtome.operators.grouping import get_latest_records
from microtome.sources.table import Table

_BATCHES_PER_COMPACTION = 100


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_folder: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its checkpoint location under ``output_folder``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output_folder}/_stream"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch to the table, and periodically compact the resulting small files."""
    table.append(rows, batch_id)
    if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
        compact(table)


def append_stream(
    stream: DataFrame,
    table: Table,
    transform: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Append each micro-batch to the table, after applying the optional ``transform``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.contains(batch_id):
            # Spark replays the batch after a restart, and it must still run to commit its state.
            batch.write.format("noop").mode("append").save()
        else:
            append_batch(table, transform(batch, batch_id), batch_id)

    return for_each_batch(stream, process_batch, table.path, every, mode)


def as_changes(rows: DataFrame, batch_id: int) -> DataFrame:
    """Tag updated rows with ``batch_id`` for a changelog, so a batch writes only what changed."""
    return rows.withColumn("batch_id", F.lit(batch_id).cast("long"))


def get_current_rows(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key in a changelog of ``as_changes`` rows."""
    return get_latest_records(changelog, keys, ["batch_id"]).drop("batch_id")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. A row is new if its earliest and latest batch timestamps are equal.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, the others are stopped too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
