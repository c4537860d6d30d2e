"""Spark session configuration tuned for pixel tables. None of these settings affect results."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tiles are many times larger in memory than on disk, so input splits are kept small.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Avoid sorting pixel data when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Streams never drop late rows, so state grows without bound and must be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("microtome").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        # Spark does not coalesce streaming state partitions, and 200 is too many for local mode.
        builder = builder.config("spark.sql.shuffle.partitions", 2 * os.cpu_count())
    return builder.config(map=dict(overrides or {})).getOrCreate()
