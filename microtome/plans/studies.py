"""Jobs that compare patch classifiers across model types, patch sizes and zoom levels."""

import functools
import itertools
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.functions.geometry import PATCH, Scale
from microtome.functions.vectors import sigmoid
from microtome.operators.annotations import ALL_LISTS, CENTER_KEY, TRAINING_LISTS
from microtome.operators.classifier import Classifier, ElasticNetParams, fit
from microtome.operators.evaluation import confusion_metrics, outcome
from microtome.operators.features import (
    ARCHIVE_WIDTH,
    as_vectors,
    examples,
    with_checksums,
)
from microtome.operators.networks import Network, count_features, make_feature_step
from microtome.operators.slide_sets import Slides
from microtome.operators.tuning import SPLIT_SEED, assign_split, training_set
from microtome.plans.inputs import resolve_slides, load_lab_network, read_listed_points
from microtome.sources.documents import write_report
from microtome.sources.lab import read_input
from microtome.sources.rows import create_small_df
from microtome.sources.table import Table
from microtome.workspace import resolve_output_folder, run_concurrently

# Estimator class and hyperparameters for each method. All are trained on standardised features.
_METHODS = {
    "logistic": (LogisticRegression, {"maxIter": 30, "regParam": 0.01}),
    "forest": (
        RandomForestClassifier,
        {"numTrees": 40, "maxDepth": 8, "seed": SPLIT_SEED},
    ),
    "network": (
        MultilayerPerceptronClassifier,
        {"layers": [ARCHIVE_WIDTH, 8, 2], "maxIter": 15, "seed": SPLIT_SEED},
    ),
}
_COMPARISON_SCHEMA = "method string, vector_id bigint, label int, n_examples bigint, p double, loss double"
_METHOD_TRIALS_SCHEMA = (
    "method string, settings map<string, string>, loss double, location string,"
    " finished_at timestamp"
)
_SCALE_TRIALS_SCHEMA = (
    "patch_size int, zoom_level int, n_train bigint, auc double, location string"
)


def classifier_method_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare logistic regression, a random forest and a neural network on held-out patches.

    Each model is fitted on the 70% training split and saved under ``models`` as a Spark ML pipeline
    that takes ``features`` vectors. Returns the reloaded models' predictions on the 30% test split,
    with each method's loss (the negative AUC of its 0/1 predictions). Hyperparameters and losses
    are appended to ``trials``. Returns an empty DataFrame if the training split lacks either class.
    """
    folder = resolve_output_folder(spark, "classifier_method_comparison", out_dir)
    labelled_df = as_vectors(examples(read_input(spark, data_dir, "patch_vectors")))
    train_df, test_df = (
        labelled_df.filter(assign_split() == split).select(
            "vector_id", "label", "features"
        )
        for split in ("train", "test")
    )
    n_examples = F.lit(labelled_df.count()).cast("long").alias("n_examples")

    def run_method_trial(method: str, df: DataFrame) -> tuple[dict, DataFrame]:
        estimator_cls, params = _METHODS[method]
        scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled")
        pipeline = Pipeline(
            stages=[scaler, estimator_cls(featuresCol="scaled", **params)]
        )
        model_path = f"{folder}/models/{method}-{uuid.uuid4().hex[:12]}"
        pipeline.fit(df).save(model_path)
        p = vector_to_array("probability")[1].alias("p")
        predictions = PipelineModel.load(model_path).transform(test_df)
        scored_df = predictions.select(
            F.lit(method).alias("method"), "vector_id", "label", n_examples, p
        )
        auc = _compute_hard_auc(scored_df)
        trial = {
            "method": method,
            "loss": None if auc is None else -auc,
            "location": model_path,
        }
        trial["settings"] = {name: str(value) for name, value in params.items()}
        return trial, scored_df.withColumn("loss", F.lit(trial["loss"]).cast("double"))

    with training_set(train_df, order_by="vector_id") as dataset:
        if not dataset.has_both_classes:
            return create_small_df(spark, [], _COMPARISON_SCHEMA)
        tasks = [
            functools.partial(run_method_trial, method, dataset.rows)
            for method in _METHODS
        ]
        trials, scored_dfs = zip(*run_concurrently(spark, tasks, dataset.at_once))
    trial_records = [trial | {"finished_at": datetime.now(UTC)} for trial in trials]
    Table(spark, f"{folder}/trials").append(
        create_small_df(spark, trial_records, _METHOD_TRIALS_SCHEMA)
    )
    write_report(
        spark,
        folder,
        "best_method",
        **min(trials, key=lambda trial: trial["loss"] or 0),
    )
    return _write_and_reload(scored_dfs, f"{folder}/predictions")


def patch_scale_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slides: Slides | None = None,
    network: Network | None = None,
    patch_sizes: Sequence[int] | None = None,
    top_level: int = 2,
) -> DataFrame:
    """Grid-search patch size and zoom level, by default over sizes 224 and 299 and levels 0 to 2.

    A single pass over the slides writes ``features`` for all combinations, partitioned by
    ``setting`` (e.g. ``224_0``). One classifier per setting is fitted on the training points and
    saved under ``models``. Returns the reloaded models' ``p`` for the validation points, or null if
    the training data lacked a class. The AUC of each model's 0/1 predictions goes to ``settings``.
    """
    folder = resolve_output_folder(spark, "patch_scale_study", out_dir)
    slides = resolve_slides(spark, data_dir, slides, folder)
    network = network or load_lab_network(spark, data_dir)
    sizes = sorted(set(patch_sizes or (224, PATCH)))
    levels = list(range(top_level + 1))
    is_train = F.col("list_name").isin(*TRAINING_LISTS).alias("trains")
    patch_specs = (
        read_listed_points(spark, data_dir, slides, ALL_LISTS)
        .select(
            "line_id",
            *CENTER_KEY,
            "label",
            is_train,
            F.explode(F.lit(sizes)).alias("patch_size"),
        )
        .withColumn("zoom_level", F.explode(F.lit(levels)))
        .withColumn("setting", F.concat_ws("_", *Scale._fields))
    )
    row_bytes = 4 * count_features(network, sizes[-1])
    features = Table(
        spark, f"{folder}/features", partition_by="setting", row_bytes=row_bytes
    )
    features.overwrite(slides.map_patches(patch_specs, make_feature_step(network)))

    scales = itertools.starmap(Scale, itertools.product(sizes, levels))
    tasks = [
        functools.partial(_run_scale_trial, scale, features, folder) for scale in scales
    ]
    trials, scored_dfs = zip(*run_concurrently(spark, tasks))
    Table(spark, f"{folder}/settings").overwrite(
        create_small_df(spark, trials, _SCALE_TRIALS_SCHEMA)
    )
    write_report(
        spark,
        folder,
        "best_setting",
        **max(trials, key=lambda trial: trial["auc"] or 0),
    )
    return _write_and_reload(scored_dfs, f"{folder}/predictions")


def _run_scale_trial(
    scale: Scale, features: Table, folder: str
) -> tuple[dict, DataFrame]:
    spark = features.spark
    setting = f"{scale.patch_size}_{scale.zoom_level}"
    df = features.read(setting)
    model_path = None
    p = F.lit(None).cast("double")
    with training_set(
        as_vectors(df.filter("trains").select("label", "features"))
    ) as dataset:
        if dataset.has_both_classes:
            classifier = Classifier.from_model(
                fit(dataset.rows, ElasticNetParams()), scale
            )
            model_path = classifier.save(spark, f"{folder}/models/{setting}")
            p = sigmoid(Classifier.load(spark, model_path).margin())
    n_train = F.lit(dataset.n_examples).cast("long").alias("n_train")
    scored_df = with_checksums(df.filter("NOT trains").withColumn("p", p))
    trial = {
        "n_train": dataset.n_examples,
        "auc": model_path and _compute_hard_auc(scored_df),
    }
    columns = *Scale._fields, "line_id", "label", n_train, "feature_sum", "p"
    return scale._asdict() | trial | {"location": model_path}, scored_df.select(
        *columns
    )


def _compute_hard_auc(scored_df: DataFrame) -> float | None:
    outcomes_df = scored_df.withColumn("margin", F.col("p") - 0.5).withColumn(
        "outcome", outcome()
    )
    return confusion_metrics(outcomes_df).select("auc").first().auc


def _write_and_reload(dfs: Sequence[DataFrame], path: str) -> DataFrame:
    combined_df = functools.reduce(DataFrame.union, dfs)
    return Table(combined_df.sparkSession, path).overwrite(combined_df).read()
