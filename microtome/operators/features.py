"""Validate, profile and merge feature tables."""

import functools
import operator
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from microtome.functions.batches import to_images, to_lists
from microtome.functions.geometry import PATCH, Scale
from microtome.functions.times import utc_week
from microtome.functions.vectors import all_finite
from microtome.operators.annotations import CENTER_KEY
from microtome.operators.compaction import TARGET_FILE_BYTES, compact
from microtome.operators.grouping import PIXELS_PER_TASK, get_latest_records
from microtome.operators.joins import hint_shuffle_join
from microtome.operators.networks import Network, count_features, make_feature_step
from microtome.operators.slide_sets import Slides
from microtome.operators.upserts import upsert
from microtome.sources.documents import Document
from microtome.sources.loads import LoadBatch
from microtome.sources.table import Table
from microtome.workspace import run_concurrently, scratch_table

# Dimension of the feature vectors archived by earlier experiments.
ARCHIVE_WIDTH = 64


def filter_valid_vectors(
    vectors: DataFrame, n_features: int = ARCHIVE_WIDTH
) -> DataFrame:
    """Return the rows with exactly ``n_features`` features, all of them finite."""
    return vectors.filter(
        (F.array_size("features") == n_features) & all_finite("features")
    )


def examples(vectors: DataFrame, n_features: int = ARCHIVE_WIDTH) -> DataFrame:
    """Return the rows with a valid feature vector and a label of 0 or 1."""
    return filter_valid_vectors(vectors.filter(F.col("label").isin(0, 1)), n_features)


def verdict(n_features: int = ARCHIVE_WIDTH) -> Column:
    """Return ``ok`` for a valid example, otherwise the first validation check that the row fails."""
    return (
        F.when(F.col("features").isNull(), "no_features")
        .when(F.array_size("features") != n_features, "wrong_length")
        .when(~all_finite("features"), "bad_value")
        .when(F.col("label").isNull(), "no_label")
        .when(~F.col("label").isin(0, 1), "bad_label")
        .otherwise("ok")
    )


def quarantine_invalid_rows(
    table: Table, quarantine: Table, n_features: int = ARCHIVE_WIDTH
) -> None:
    """Move invalid rows to the quarantine table, along with their ``verdict``.

    The quarantine write runs first and is idempotent, so an interrupted run is safe to retry.
    """
    validated_df = table.read().withColumn("verdict", verdict(n_features))
    quarantine.append(
        quarantine.absent(validated_df.filter("verdict != 'ok'"), ["vector_id"])
    )
    table.overwrite(validated_df.filter("verdict = 'ok'").drop("verdict"))


def as_vectors(df: DataFrame) -> DataFrame:
    """Convert ``features`` from arrays or packed floats to Spark ML vectors."""

    @F.arrow_udf("array<float>")
    def unpack(packed: pa.Array) -> pa.Array:
        return to_lists(to_images(packed, (len(packed[0].as_buffer()),)).view("<f4"))

    match df.schema["features"].dataType:
        case ArrayType():
            return df.withColumn("features", array_to_vector("features"))
        case BinaryType():
            return df.withColumn("features", array_to_vector(unpack("features")))
    return df


def as_arrays(df: DataFrame) -> DataFrame:
    """Convert ``features`` from Spark ML vectors to float arrays."""
    return df.withColumn("features", vector_to_array("features", "float32"))


def feature_table(
    spark: SparkSession,
    path: str,
    network: Network,
    patch_size: int = PATCH,
    made_from: str | None = None,
) -> Table:
    """Return a table with row groups sized for the network's feature dimension."""
    return Table(
        spark,
        path,
        row_bytes=8 * count_features(network, patch_size),
        made_from=made_from,
    )


def store_features(
    points: DataFrame,
    slides: Slides,
    network: Network,
    table: Table,
    n_points: int | None = None,
) -> Table:
    """Extract features from the patch at each point and save them with ``write_features``."""
    n_points = points.count() if n_points is None else n_points
    features_df = slides.map_patches(points, make_feature_step(network))
    return write_features(features_df, n_points, table, slides.scale)


def write_features(df: DataFrame, n_rows: int, table: Table, scale: Scale) -> Table:
    """Overwrite the table with ``df``, storing features as vectors and avoiding small files.

    With short feature vectors, a patch extraction task produces too little data to fill a file, so
    the rows are repartitioned before writing and compaction becomes a no-op.
    """
    if (
        table.row_bytes * PIXELS_PER_TASK // scale.patch_size**2
        < TARGET_FILE_BYTES // 2
    ):
        df = df.repartition(1 + n_rows * table.row_bytes // (2 * TARGET_FILE_BYTES))
    Document(table.spark, f"{table.path}/_scale").write(scale._asdict())
    return compact(table.overwrite(as_vectors(df)))


def get_patch_scale(table: Table) -> Scale:
    """Return the patch size and zoom level used to extract the table's features."""
    return Scale(**Document(table.spark, f"{table.path}/_scale").read() or {})


def with_checksums(df: DataFrame) -> DataFrame:
    """Replace ``features`` with their sum and their position-weighted sum."""
    weighted = F.transform("features", lambda x, i: x.cast("double") * (i + 1))
    checksums = {
        name: F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        for name, values in (("feature_sum", "features"), ("feature_moment", weighted))
    }
    return df.withColumns(checksums).drop("features")


def class_balance(vectors: DataFrame, n_features: int = ARCHIVE_WIDTH) -> DataFrame:
    """Count rows, valid examples, positives and slides per experiment and overall.

    ``ratio`` is the fraction of valid examples that are positive, rounded to one decimal place.
    """
    is_valid = verdict(n_features) == "ok"
    per_slide_df = vectors.groupBy("experiment", "pid").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_valid).alias("n_patches"),
        F.count_if(is_valid & (F.col("label") == 1)).alias("n_positive"),
    )
    totals = [
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_rows", "n_patches", "n_positive")
        ],
        F.count_distinct(F.when(F.col("n_patches") > 0, F.col("pid"))).alias(
            "n_slides"
        ),
    ]
    per_experiment_df = per_slide_df.groupBy(
        F.lit("experiment").alias("scope"), "experiment"
    ).agg(*totals)
    overall_df = per_slide_df.agg(*totals).select(F.lit("all"), F.lit(""), "*")
    # Round half up with integer arithmetic, since floating-point error could round a tie down.
    ratio_tenths = F.expr("(20 * n_positive + n_patches) DIV nullif(2 * n_patches, 0)")
    return per_experiment_df.union(overall_df).withColumn("ratio", ratio_tenths / 10)


def profile_features(labelled_df: DataFrame) -> DataFrame:
    """Compute summary statistics for each feature within each class."""
    exploded_df = labelled_df.select(
        "label",
        F.posexplode(F.col("features").cast("array<double>")).alias(
            "feature_no", "value"
        ),
    )
    return exploded_df.groupBy("label", "feature_no").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("value") == 0).alias("n_zero"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


class MergedExperiments:
    """Maintains the latest example and the experiment count for each patch in ``patches``.

    Patch-to-experiment membership is stored in the separate ``members`` table to avoid an
    unbounded array column.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.patches = Table(spark, f"{folder}/patches")
        self.members = Table(spark, f"{folder}/members")

    def merge(self, labelled_df: DataFrame, load_name: str) -> None:
        """Upsert examples from any experiments. ``members`` is written last, so retries are safe."""
        member_key = [*CENTER_KEY, "experiment"]
        order_by = ["stored_at", "vector_id"]
        new_members_df = self.members.absent(
            labelled_df.select(*member_key).distinct(), member_key
        )
        # New membership rows only add to the count: with a null timestamp they are never the latest.
        updates_df = labelled_df.unionByName(
            new_members_df.withColumn("n_experiments", F.lit(1)),
            allowMissingColumns=True,
        )

        def get_latest_examples(rows: DataFrame) -> DataFrame:
            return get_latest_records(
                rows,
                CENTER_KEY,
                order_by,
                n_experiments=F.sum("n_experiments").cast("int"),
            )

        upsert(self.patches, updates_df, CENTER_KEY, get_latest_examples, load_name)
        self.members.append(new_members_df, load_name)


class FeatureStore:
    """Incrementally loaded store of the features and current label of every annotated patch.

    Features are large and immutable, so they are append-only; labels are small and upserted.
    Relabelling a patch therefore never rewrites a feature array.
    """

    def __init__(self, spark: SparkSession, folder: str, network: Network):
        self.network = network
        self.features = feature_table(spark, f"{folder}/features", network)
        self.labels = Table(spark, f"{folder}/labels")

    def catch_up(
        self, points: DataFrame, loads: Sequence[LoadBatch], slides: Slides
    ) -> None:
        """Apply pending loads in order. Load conditions must filter on ``delivered_at``.

        Features for all new patches are extracted together to avoid one pass over the slides per
        load. Each patch is appended with the first load that references it.
        """
        tables = self.features, self.labels
        pending_loads = [
            load
            for load in loads
            if not all(table.contains(load.name) for table in tables)
        ]
        if not pending_loads:
            return
        incoming_df = points.filter(
            functools.reduce(operator.or_, [load.condition for load in pending_loads])
        )
        first_seen_df = incoming_df.groupBy(*CENTER_KEY).agg(
            F.min("delivered_at").alias("delivered_at")
        )
        new_points_df = self.features.absent(first_seen_df, CENTER_KEY)
        with scratch_table(
            points.sparkSession, row_bytes=self.features.row_bytes
        ) as scratch:
            features_df = scratch.overwrite(
                slides.map_patches(new_points_df, make_feature_step(self.network))
            ).read()
            for load_name, condition in pending_loads:
                self._apply(
                    features_df.filter(condition), points.filter(condition), load_name
                )

    def _apply(self, features_df: DataFrame, points: DataFrame, load_name: str) -> None:
        order_by = ["delivered_at", "line_id"]
        labels_df = points.select(
            *CENTER_KEY, "label", *order_by, utc_week("delivered_at").alias("cut_week")
        )

        def get_latest_labels(rows: DataFrame) -> DataFrame:
            return get_latest_records(
                rows, CENTER_KEY, order_by, cut_week=F.min("cut_week")
            )

        run_concurrently(
            points.sparkSession,
            [
                lambda: self.features.append(
                    features_df.drop("delivered_at"), load_name
                ),
                lambda: upsert(
                    self.labels, labels_df, CENTER_KEY, get_latest_labels, load_name
                ),
            ],
        )

    def read(self) -> DataFrame:
        """Return one row per patch with its label, first and latest load weeks, and features."""
        joined_df = self.labels.read().join(
            hint_shuffle_join(self.features.read()), list(CENTER_KEY)
        )
        label_week = utc_week("delivered_at").alias("label_week")
        return joined_df.select(
            *CENTER_KEY, "label", "cut_week", label_week, "features"
        )
