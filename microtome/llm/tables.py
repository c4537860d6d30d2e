"""Corpus tables. Explicit schemas avoid triggering a Spark job for schema inference on read."""

from pyspark.sql import DataFrame, SparkSession

from microtome.sources.lab import get_input_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the tables defined in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_input_path(data_dir, name))
