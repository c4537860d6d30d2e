"""Build the slide manifest from the file listing of the slide folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtome.functions.names import slide_id
from microtome.operators.joins import join_lookup


def slide_files(listing_df: DataFrame) -> DataFrame:
    """Filter the listing to slide files and add their ``pid``."""
    return listing_df.withColumn("pid", slide_id("file_name")).filter(
        F.col("pid").isNotNull()
    )


def build_manifest(listing_df: DataFrame) -> DataFrame:
    """Return each slide's latest file and ``n_files``, breaking ties by ascending path."""
    entry = F.struct("file_path", "size_bytes", "modified_at")
    newest_first = F.struct(-F.unix_micros("modified_at"), "file_path")
    return (
        slide_files(listing_df)
        .groupBy("pid")
        .agg(
            F.min_by(entry, newest_first).alias("entry"), F.count("*").alias("n_files")
        )
        .select("pid", "entry.*", "n_files")
    )


def filter_listed_slides(df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Keep the rows whose slide has a file in the listing."""
    return join_lookup(df, slide_files(listing_df).select("pid"), ["pid"], "semi")


def add_listed_flag(df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Add a ``listed`` flag indicating whether the row's slide has a file in the listing."""
    listed_df = (
        slide_files(listing_df).select("pid", F.lit(True).alias("listed")).distinct()
    )
    return join_lookup(df, listed_df, ["pid"], "left").fillna({"listed": False})


def compute_size_histogram(files_df: DataFrame, bin_bytes: int) -> DataFrame:
    """Compute the file count and share of all files for each size bin."""
    size = F.col("size_bytes")
    bins_df = files_df.groupBy((size - size % bin_bytes).alias("bin_start")).agg(
        F.count("*").alias("n_files"),
        F.sum(size).alias("total_bytes"),
        F.min(size).alias("min_bytes"),
        F.max(size).alias("max_bytes"),
    )
    return bins_df.withColumn(
        "share", F.col("n_files") / files_df.agg(F.count("*")).scalar()
    )
