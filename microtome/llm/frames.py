"""Helpers for adding derived columns to a document DataFrame while preserving existing columns."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MetricsFn = Callable[[pa.Array], Mapping[str, Any]]


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def identity(id_column: str, text: str) -> Column:
    """Hash the row's id, which may be of any type, falling back to the text if the id is null."""
    return F.xxhash64(F.coalesce(F.col(id_column).cast("string"), F.col(text)))


def row_hash() -> Column:
    """Hash all of a row's columns, regardless of type, for use as a tie-breaker."""
    return F.xxhash64(F.struct("*").cast("string"))


def temp_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def stash_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Rename existing columns by position and add ``working_columns`` without name collisions."""
    positional_names = [f"_{i}" for i in range(len(df.columns))]
    return df.select("*", *working_columns.values()).toDF(
        *positional_names, *working_columns
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, *added_columns: str
) -> DataFrame:
    """Undo ``stash_columns(original_df)``, keeping only the original columns and ``added_columns``.

    An added column replaces any original column with the same name.
    """
    retained = [
        (i, name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in added_columns
    ]
    return df.select(
        *(F.col(f"_{i}").alias(name) for i, name in retained), *added_columns
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating the struct only once."""
    temp_name = temp_column_name(df, "fields")
    struct_df = df.withColumn(temp_name, struct)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_text_metrics(
    docs: DataFrame,
    text: str,
    metrics_fn: MetricsFn,
    schema: str,
    chunk_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``metrics_fn`` from an array of full texts.

    Only the text column is sent to Python. Each call to ``metrics_fn`` receives about
    ``chunk_bytes`` of text, or a single longer text, so its memory use does not depend on the
    session's Arrow batch size.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in iter_chunk_ranges(batch, chunk_bytes):
                metrics = metrics_fn(batch[start:end])
                columns = [
                    pa.array(metrics[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    metrics_udf = F.arrow_udf(compute_metrics, struct_type).asNondeterministic()
    return with_struct_fields(docs, metrics_udf(sanitize_text(text)))


def iter_chunk_ranges(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges, each covering at most ``max_bytes`` or one oversized text."""
    offsets = np.cumulative_sum(
        pc.binary_length(texts).to_numpy(), include_initial=True
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield start, end
        start = end
