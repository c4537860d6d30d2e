"""Streaming jobs over uploaded slides and exported tiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from microtome.functions.times import MINUTE, period_start
from microtome.operators.tile_store import TileStore
from microtome.operators.tiles import TILE_KEY, is_valid_tile
from microtome.sources.table import Table
from microtome.streaming.sinks import append_stream, deduplicate_stream, for_each_batch

SESSION_GAP = 30 * MINUTE


def tile_uploads(
    uploads: DataFrame, store: TileStore, every: str | None = None
) -> StreamingQuery:
    """Ingest uploaded slides into the tile store. Its ledger makes batch replays idempotent."""
    return for_each_batch(
        uploads, lambda batch, _: store.ingest(batch), store.ledger.path, every
    )


def track_exports(
    tiles: DataFrame, stats_table: Table, every: str | None = None
) -> StreamingQuery:
    """Append partial aggregates of new tiles by slide and half hour; see ``sessionize_exports``."""

    def aggregate_batch(new_tiles: DataFrame, batch_id: int) -> DataFrame:
        return new_tiles.groupBy(
            "pid", period_start("exported_at", SESSION_GAP).alias("period")
        ).agg(
            F.min("exported_at").alias("started_at"),
            F.max("exported_at").alias("ended_at"),
            F.count("*").alias("n_tiles"),
            F.count_if(~F.col("sound")).alias("n_damaged"),
        )

    projected = tiles.select(*TILE_KEY, "exported_at", is_valid_tile().alias("sound"))
    return append_stream(
        deduplicate_stream(projected),
        stats_table,
        aggregate_batch,
        every,
        mode="update",
    )


def sessionize_exports(period_stats: DataFrame) -> DataFrame:
    """Group each slide's exports into sessions, split at gaps longer than ``SESSION_GAP``.

    Tiles within one period of that length always share a session, so the window runs over a
    slide's periods, not over its tiles.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_tiles").alias("n_tiles"),
        F.sum("n_damaged").alias("n_damaged"),
    ]
    slide_window = Window.partitionBy("pid").orderBy("period")
    gap = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(slide_window)
    )
    return (
        period_stats.groupBy("pid", "period")
        .agg(*aggregations)
        .withColumn("after_pause", gap > SESSION_GAP)
        .withColumn("session", F.count_if("after_pause").over(slide_window))
        .groupBy("pid", "session")
        .agg(*aggregations)
        .drop("session")
    )
