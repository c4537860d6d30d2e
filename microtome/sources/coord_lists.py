"""Read and write coordinate lists: headerless CSV with one ``slide,x,y`` line per patch centre."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.workspace import run_concurrently

_LINE_SCHEMA = "line_text string"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def read_lists(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Read the named lists, each a file or a folder of files, as ``list_name`` and ``line_text``.

    Lines are read as raw text and parsed later. Spark's CSV parser would skip blank lines and
    fail on concatenated ones, and both must be quarantined.
    """
    list_dfs = [
        spark.read.schema(_LINE_SCHEMA)
        .text(f"{folder}/{name}")
        .select(F.lit(name).alias("list_name"), "line_text")
        for name in names
    ]
    return functools.reduce(DataFrame.unionByName, list_dfs)


def write_lists(lines: DataFrame, folder: str, names: Sequence[str]) -> None:
    """Write the named lists to a new folder so that they round-trip through ``read_lists``."""
    text = F.coalesce("line_text", F.lit(""))
    # Readers strip one BOM from the start of a file, so double it if it is part of the data.
    is_first_line = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK) == 0
    bom_prefix = F.when(
        is_first_line & text.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")

    def write_list(name: str) -> None:
        list_df = lines.filter(F.col("list_name") == name)
        list_df.select(F.concat(bom_prefix, text)).write.text(f"{folder}/{name}")

    run_concurrently(
        lines.sparkSession, [functools.partial(write_list, name) for name in names]
    )
