"""Replay a stored input table as a stream, so that a streaming job can backfill from it."""

from pyspark.sql import DataFrame, SparkSession

from microtome.sources.documents import Folder
from microtome.sources.lab import SCHEMAS, get_input_path, read_input
from microtome.sources.table import Table

_MAX_FILES_PER_BATCH = 10_000
# By default Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    staging_folder: str,
    min_batches: int = 3,
) -> DataFrame:
    """Stream the table in at least ``min_batches`` micro-batches, given enough files or rows.

    A folder of files is read in place, and later runs pick up newly added files. A single file is
    first split into smaller files under ``staging_folder``. The split happens only once, so a
    restart sees the same files.
    """
    df = read_input(spark, data_dir, table_name)
    source_path = get_input_path(data_dir, table_name)
    if not Folder(spark, source_path).exists():
        rows_per_file = max(1, -(-df.count() // min_batches))
        staging_table = Table(
            spark, f"{staging_folder}/inbox/{table_name}", rows_per_file=rows_per_file
        )
        df, (source_path,) = (
            staging_table.overwrite(df, "history").read(),
            staging_table.locations(),
        )
    n_files = len(df.inputFiles())
    files_per_batch = min(
        -(-n_files // min_batches), (n_files - 1) // max(min_batches - 1, 1)
    )
    max_files = min(max(files_per_batch, 1), _MAX_FILES_PER_BATCH)
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=max_files, maxFileAge=_MAX_FILE_AGE
    ).parquet(source_path)
