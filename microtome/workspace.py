"""Helpers for keeping intermediate results in durable storage shared by all cluster nodes."""

import contextlib
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from microtome.sources.documents import Folder
from microtome.sources.table import Table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="microtome-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, name: str, output_folder: str | None = None
) -> str:
    """Return ``output_folder`` if given, otherwise a unique path under the shared folder."""
    if output_folder is not None:
        return str(output_folder).rstrip("/")
    return f"{get_shared_folder(spark)}/microtome/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute aggregate metrics over it.

    ``observe`` would save a pass, but in Spark 4.1 it leaves the session unable to ship Spark ML
    models to tasks.
    """
    checkpointed = checkpoint(rows)
    aggregations = [metric.alias(name) for name, metric in metrics.items()]
    return checkpointed, checkpointed.agg(*aggregations).first().asDict()


def stage(rows: DataFrame, row_bytes: int | None = None) -> DataFrame:
    """Truncate lineage via a staging table, which allows filter pushdown and accurate size stats."""
    spark = rows.sparkSession
    return (
        Table(spark, resolve_output_folder(spark, "stage"), row_bytes=row_bytes)
        .overwrite(rows)
        .read()
    )


@contextlib.contextmanager
def scratch_table(spark: SparkSession, **options: Any) -> Iterator[Table]:
    """Yield a temporary table in the shared folder and delete it on exit."""
    with Folder.temporary(spark, f"{get_shared_folder(spark)}/microtome") as location:
        yield Table(spark, location, **options)


@contextlib.contextmanager
def divided(
    rows: DataFrame, part: Column, row_bytes: int
) -> Iterator[Callable[[int], DataFrame]]:
    """Write a scratch table partitioned by ``part`` and yield a function that reads one partition.

    The input is scanned once, without a shuffle. A task may sort all of its rows by the partition
    column, so pixel data should already be compressed.
    """
    with scratch_table(
        rows.sparkSession, partition_by="_part", row_bytes=row_bytes
    ) as table:
        table.overwrite(rows.withColumn("_part", part))
        yield lambda partition_id: table.read(partition_id).drop("_part")


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the context, e.g. across model fits. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool, within the caller's job group."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
