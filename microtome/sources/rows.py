"""Create small DataFrames from Python records, such as model weights or a log entry."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from microtome.functions.batches import Record


def create_small_df(
    spark: SparkSession, records: Sequence[Record], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so that reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
